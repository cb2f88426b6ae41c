"""CSV exports of any number, cut and column order against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import pytest
from shoplens.session import layer_path
from shoplens.sources.csv_tables import read_csv_text, read_exported_table
from shoplens.sources.tables import SHOP_TABLES, drop_position, read_table


@pytest.fixture
def small_splits(spark):
    """Files cut into splits of 200 bytes, so that records lie across many of them."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_equal_the_csv_module(spark, tmp_path, small_splits, line_end):
    # Fields made up for the test: quotes, separators and line breaks in every place.
    rnd, want = random.Random(3), []
    parts = ["a", ",", '"', "\n", "\r", "\r\n", " ", "é", "\n\n\n", 'b"c', "x" * 90]
    for number in range(6):
        names = rnd.sample(["one", "two", "three, or \"so\""], 3)
        with open(tmp_path / f"part-{number}.csv", "w", encoding="utf-8", newline="") as out:
            out.write("\ufeff" if number % 2 else "")
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerow(names)
            for row in range(rnd.randint(0, 60)):
                fields = ["".join(rnd.choices(parts, k=rnd.randint(0, 6))) for _ in names]
                writer.writerow(fields)
                want.append(dict(zip(names, fields)) | {"at": (number, row)})
    got = read_csv_text(spark, f"file://{tmp_path}").collect()
    assert len({row._src_file for row in got}) > 3
    got.sort(key=lambda row: (row._src_file, row._src_row))
    columns = ["one", "two", "three, or \"so\""]
    assert [[row[c] or "" for c in columns] for row in got] == [[row[c] for c in columns] for row in want]


def test_stray_quotes_stay_text(spark, tmp_path, small_splits):
    lines = ["id,name"] + [f'{at},5" pipe {at}' if at % 3 else f'{at},"long\n""{at}"" tail"'
                           for at in range(80)]
    (tmp_path / "items.csv").write_text("\n".join(lines))
    got = {row.id: row.name for row in read_csv_text(spark, f"file://{tmp_path}/items.csv").collect()}
    assert got == {str(at): f'5" pipe {at}' if at % 3 else f'long\n"{at}" tail' for at in range(80)}


@pytest.mark.parametrize("name, scans", [("plain", 1), ('"quoted, ""so"""', 1), ('"two\nlines"', 2)])
def test_text_is_read_again_only_for_records_longer_than_a_line(spark, tmp_path, small_splits, name, scans):
    (tmp_path / "items.csv").write_text("id,name\n" + "".join(f"{at},{name}\n" for at in range(80)))
    read = read_csv_text(spark, f"file://{tmp_path}/items.csv")
    assert read._jdf.queryExecution().executedPlan().toString().count("FileScan text") == scans
    want = name.removeprefix('"').removesuffix('"').replace('""', '"')
    assert sorted((int(row.id), row.name) for row in read.collect()) == [(at, want) for at in range(80)]


def test_numbers_and_times_may_carry_spaces(spark, tmp_path):
    # Made up for the test: each way in which a number, a time or a missing value may be written.
    (tmp_path / "browses.csv").write_text(
        "id,user_id,product_id,duration,created_at\n"
        ' 1 ,+2,3.0, 4.5 , 2024-05-01 10:00:00 \n"5",, ,"",""\n-6, 7.00 ,"8 ",1e3,2024-05-01\n')
    got = read_exported_table(spark, f"file://{tmp_path}/browses.csv", "browses").orderBy("_src_row")
    at = dt.datetime(2024, 5, 1, 10)
    assert [tuple(row)[:5] for row in got.collect()] == [
        (1, 2, 3, 4.5, at), (5, None, None, None, None), (-6, 7, 8, 1000.0, at.replace(hour=0))]


def export(spark, data, folder, files):
    """Write each table as CSV files with columns in another order per file."""
    rnd = random.Random(files)
    for table in SHOP_TABLES:
        os.makedirs(f"{folder}/{table}.csv")
        df = drop_position(read_table(spark, data, table).orderBy("_src_file", "_src_row"))
        rows = df.collect()
        step = -(-len(rows) // files)
        for number in range(files):
            names = rnd.sample(df.columns, len(df.columns))
            with open(f"{folder}/{table}.csv/{number:03}.csv", "w", encoding="utf-8", newline="") as out:
                out.write(",".join(names) + "\n")
                for row in rows[number * step:(number + 1) * step]:
                    out.write(",".join(field(row[name]) for name in names) + "\n")


def field(value) -> str:
    if value is None or value != value:
        return ""
    if isinstance(value, str):
        plain = value and not any(c in value for c in ',"\r\n')
        return value if plain else '"' + value.replace('"', '""') + '"'
    return repr(value) if isinstance(value, float) else str(value)
