"""Headed CSV exports of the shop tables, read in parallel whatever their size.

A quoted field may hold line breaks, so where a record starts depends on all quotes
before it. Each split of a file is first read for both cases, starting outside and
starting inside a quoted field; a small table with one row per split then tells which
case holds. Records within one line, nearly all, stay where they were read. Only the
lines of longer records are gathered.

Every file starts with a header, and columns are found by its names, so files may differ
in the order of their columns. Rows keep their place in file order.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import checkpoint_dir, layer_path
from shoplens.sources.csv_lines import (BOM, ENDS_IN_QUOTES, MISSING_TOKENS, REPLACEMENT,
                                        parse_integer)
from shoplens.sources.layers import write_layer
from shoplens.sources.tables import (ORDER_COLS, SHOP_SCHEMAS, SHOP_TABLES, MissingTableError,
                                     check_columns)

# An unquoted empty field is null, a quoted one ("") the empty string; two code points
# that are no characters keep the two apart.
_FIELD_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "nullValue": "\uffff\ufffe",
                  "emptyValue": "", "mode": "PERMISSIVE"}


def _inside_after(start: bool, outside: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Whether each line ends inside quotes, when the first starts so (``start``) or not.

    ``outside`` and ``inside`` say it for each line on its own. A line either ends alike
    in both cases, or leaves the state as it was, or turns it over.
    """
    turns = np.cumsum(outside & ~inside)
    known = np.maximum.accumulate(np.where(outside == inside, np.arange(len(outside)), -1))
    return np.where(known >= 0, outside[known] ^ ((turns - turns[known]) % 2 == 1),
                    start ^ (turns % 2 == 1))


_FOLLOWED = ("line bigint, start_outside bigint, start_inside bigint, open_outside boolean, "
             "open_inside boolean")


def _follow(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Per line of a split: its number, and for both cases in which the split may start,
    the line where its record starts (-1: before the split) and whether it ends in quotes."""
    split, lines, state, starts = None, 0, [False, True], [-1, -1]
    for keys, outside, inside in batches:
        keys, parts = keys.to_numpy(), []
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            if split != keys[low]:
                split, lines, state, starts = keys[low], 0, [False, True], [-1, -1]
            number = lines + np.arange(high - low)
            part = {"line": number}
            for case, name in enumerate(("outside", "inside")):
                after = _inside_after(state[case], outside.to_numpy(bool)[low:high],
                                      inside.to_numpy(bool)[low:high])
                begins = ~np.concatenate(([state[case]], after[:-1]))
                start = np.maximum.accumulate(np.where(begins, number, starts[case]))
                part |= {f"start_{name}": start, f"open_{name}": after}
                state[case], starts[case] = bool(after[-1]), int(start[-1])
            lines += high - low
            parts.append(pd.DataFrame(part))
        columns = ["line", "start_outside", "start_inside", "open_outside", "open_inside"]
        yield pd.concat(parts)[columns] if parts else pd.DataFrame(columns=columns)


def _chain_splits(splits: pd.DataFrame) -> pd.DataFrame:
    """For the splits of one file: does each start inside quotes, and in which record? Does it
    hold lines of records longer than a line?"""
    inside, split, line, rows = False, None, None, []
    splits = splits.sort_values("_split")
    header = (splits["first"].iloc[0] or "").removeprefix(BOM).removesuffix("\r")
    names = next(csv.reader([header]), [])
    for one in splits.itertuples(index=False):
        longer = one.longer_inside if inside else one.longer_outside
        rows.append((one.key, inside, longer, split, line, names))
        last = one.last_inside if inside else one.last_outside
        inside = one.ends_inside if inside else one.ends_outside
        if last >= 0:
            split, line = one[0], last
    return pd.DataFrame(rows, columns=["key", "inside", "longer", "from_split", "from_line", "names"]).astype(
        {"from_split": "Int64", "from_line": "Int64"})


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All records of a headed CSV file or folder as text columns named by the headers.

    Text stays exact: nothing is trimmed, and line breaks inside quotes are kept. A
    column that a file lacks is null there. Files are read in name order;
    ``_src_file`` and ``_src_row`` give each record's place. A header is one line.
    """
    checkpoint_dir(spark)
    try:
        text = spark.read.option("lineSep", "\n").text(path)
    except Exception as exc:  # the analyzer reports a missing path this way
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"missing CSV export: {path}") from exc
        raise
    line = F.col("value")
    quoted = line.contains('"')
    lines = text.select(
        "value", F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.file_block_start").alias("_split")).withColumn(
        "key", F.xxhash64("_src_file", "_split"))
    followed = lines.withColumn("at", F.pandas_udf(_follow, _FOLLOWED).asNondeterministic()(
        "key", F.when(quoted, line.rlike(ENDS_IN_QUOTES)).otherwise(False),
        F.when(quoted, F.concat(F.lit('"'), line).rlike(ENDS_IN_QUOTES)).otherwise(True)))

    def longer_than_line(case: str) -> Column:
        return (F.col(f"at.start_{case}") != F.col("at.line")) | F.col(f"at.open_{case}")

    # One row per split, about a millionth of the data.
    splits = followed.groupBy("_src_file", "_split", "key").agg(
        F.min_by("value", "at.line").alias("first"),
        F.max("at.start_outside").alias("last_outside"), F.max("at.start_inside").alias("last_inside"),
        F.max_by("at.open_outside", "at.line").alias("ends_outside"),
        F.max_by("at.open_inside", "at.line").alias("ends_inside"),
        *(F.bool_or(longer_than_line(case)).alias(f"longer_{case}") for case in ("outside", "inside")))
    chained = splits.groupBy("_src_file").applyInPandas(
        lambda file: _chain_splits(file.drop(columns="_src_file")),
        "key bigint, inside boolean, longer boolean, from_split bigint, from_line bigint, "
        "names array<string>"
    ).checkpoint()
    width, names, any_longer = chained.agg(F.max(F.size("names")), F.array_sort(F.array_distinct(
        F.flatten(F.collect_set("names")))), F.bool_or("longer")).first()
    if not names:
        raise MissingTableError(f"no CSV file with a header: {path}")

    def case(name: str) -> Column:
        return F.when(F.col("inside"), F.col(f"at.{name}_inside")).otherwise(F.col(f"at.{name}_outside"))

    placed = followed.join(F.broadcast(chained), "key").select(
        "_src_file", "_split", F.col("at.line").alias("line"), "value", "names", "from_split",
        "from_line", case("start").alias("start"), case("open").alias("open"))
    before = F.col("start") < 0
    # Lines are a byte long at least, so this number rises through a file.
    row = (2 * F.when(before, F.col("from_split")).otherwise(F.col("_split"))
           + F.when(before, F.col("from_line")).otherwise(F.col("start")))
    placed = placed.withColumn("_src_row", row)
    within_line = (F.col("start") == F.col("line")) & ~F.col("open")
    records = placed.where(within_line).select("_src_file", "_src_row", "names", "value")
    if any_longer:  # else the files need not be read again for them
        longer = placed.where(~within_line).groupBy("_src_file", "_src_row").agg(
            F.first("names").alias("names"),
            F.array_sort(F.collect_list(F.struct("_split", "line", "value"))).alias("parts"))
        records = records.unionByName(longer.select(
            "_src_file", "_src_row", "names", F.array_join("parts.value", "\n").alias("value")))

    fields = F.from_csv(F.regexp_replace("value", r"\r\z", ""),
                        ", ".join(f"f{at} string" for at in range(width)), _FIELD_OPTIONS)
    parsed = (records.where((F.col("_src_row") > 0) & ~F.col("value").isin("", "\r"))
              .select(*ORDER_COLS, "names", fields.alias("fields"))
              .select(*ORDER_COLS, "names", F.array(*(f"fields.f{at}" for at in range(width)))
                      .alias("fields")))
    return parsed.select(*(F.get("fields", F.array_position("names", F.lit(name)) - 1).alias(name)
                           for name in names), *ORDER_COLS)


def _exactly_typed(c: Column, dtype: T.DataType) -> Column:
    """The trimmed value in its declared type; text that is no such value raises an error."""
    if isinstance(dtype, T.StringType):
        return c
    return F.coalesce(parse_integer(c), c.cast(dtype)) if isinstance(dtype, T.LongType) else c.cast(dtype)


def read_exported_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One shop table from its CSV export, with declared types, exact text and file order.

    Unquoted empty fields are null. A number or time that cannot be read is an error.
    """
    text = read_csv_text(spark, path)
    types = {field.name: field.dataType for field in SHOP_SCHEMAS[name].fields}
    check_columns(text.columns, name, path)
    # Trimmed in a step of its own, as a number's text is looked at several times.
    trimmed = text.withColumns({column: F.nullif(F.trim(column), F.lit("")) for column, dtype in types.items()
                                if not isinstance(dtype, T.StringType)})
    return trimmed.select(*(_exactly_typed(F.col(column), types[column]).alias(column) for column in types),
                          *ORDER_COLS)


def import_csv_exports(spark: SparkSession, csv_dir: str, root: str | None = None) -> str:
    """Read ``csv_dir/<table>.csv`` (files or folders) of all shop tables into a data folder.

    The folder returned serves every job that takes one, with rows in the order of
    the exports.
    """
    folder = layer_path(spark, "imported", root=root, data_dir=csv_dir)
    for name in SHOP_TABLES:
        write_layer(read_exported_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name),
                    f"{folder}/{name}.parquet", keep_position=True)
    return folder


def _leniently_typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return parse_integer(c)
    if isinstance(dtype, T.DoubleType):
        return F.trim(c).try_cast("double")
    if isinstance(dtype, T.TimestampNTZType):
        return F.trim(c).try_cast("timestamp_ntz")
    return c


def read_csv_table(spark: SparkSession, path: str, name: str, tolerant: bool = False) -> DataFrame:
    """One shop table from hand-made CSV files (a file, folder or glob) with declared types.

    Empty, 'NA' and 'null' are missing, integers may carry spaces or a zero fraction, and
    numbers or times that cannot be read become null. The tolerant form also removes
    U+FEFF and U+FFFD (undecodable bytes) from text.
    """
    text = read_csv_text(spark, path)
    check_columns(text.columns, name, path)
    cols = []
    for f in SHOP_SCHEMAS[name].fields:
        v = F.col(f.name)
        if tolerant:
            v = F.regexp_replace(v, f"[{BOM}{REPLACEMENT}]", "")
        v = F.when(v.isin(*MISSING_TOKENS), F.lit(None)).otherwise(v)
        cols.append(_leniently_typed(v, f.dataType).cast(f.dataType).alias(f.name))
    return text.select(*cols)
