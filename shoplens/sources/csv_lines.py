"""User CSV exports delivered as a table of text lines.

Each ``file_name`` is one CSV file; its text is the lines joined by line
breaks in ``line_no`` order. A quoted field may hold a line break, so a record
continues while a line ends inside a quoted field; only a quote at the start of a
field opens one. Records are reassembled with blocked running values per file, so
even one huge file spreads over many tasks, then parsed by Spark's own CSV
parser (``from_csv``) as text, and typed by the export's rules: empty, 'NA'
and 'null' are missing, and integers may carry spaces or a zero fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.prefix import running_max, running_sum
from shoplens.session import apply_job_settings
from shoplens.sources.tables import read_table

USER_EXPORT_COLUMNS = ["id", "gender", "age", "city", "tags"]
INTEGER_COLUMNS = ["id", "gender", "age"]
# Field values that stand for a missing value in the export.
MISSING_TOKENS = ["", "NA", "null"]
# A byte-order mark and the replacement character of an undecodable byte.
BOM = "\ufeff"
REPLACEMENT = "\ufffd"


# A line that starts at a field and ends inside a quoted one: whole fields, each with
# its comma, then an opening quote that nothing closes.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
ENDS_IN_QUOTES = rf'^(?:(?:{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+{_QUOTED}$'


def assemble_records(lines: DataFrame) -> DataFrame:
    """(file_name, record_no, record) with the header record removed.

    ``record_no`` counts the records after the header from 1. A leading
    byte-order mark of the file is not part of the header.
    """
    # Where a line ends, given that it starts outside or inside a quoted field.
    from_outside = F.col("line").rlike(ENDS_IN_QUOTES).cast("long")
    from_inside = F.concat(F.lit('"'), "line").rlike(ENDS_IN_QUOTES).cast("long")
    base = lines.dropDuplicates(["file_name", "line_no"]).select(
        "file_name", "line_no", "line", from_outside.alias("_out"), from_inside.alias("_in"))
    # Some lines turn the state over, others end in one state whatever came before. The
    # state is thus that of the last such line, turned over as often as lines since do.
    turned = running_sum(base.withColumn("_turns", (F.col("_out") > F.col("_in")).cast("long")),
                         "file_name", "line_no", "_turns", "_turned")
    fixed = turned.withColumn("_fixed", F.when(
        F.col("_out") == F.col("_in"),
        F.col("line_no") * 2 + (F.col("_out") + F.col("_turned")) % 2).otherwise(0))
    known = running_max(fixed, "file_name", "line_no", "_fixed", "_last", inclusive=False)
    inside = (F.col("_last") + F.col("_turned") - F.col("_turns")) % 2
    starts = known.withColumn("_starts", (inside == 0).cast("long"))
    parts = running_sum(starts, "file_name", "line_no", "_starts", "_rec")
    records = (parts.groupBy("file_name", "_rec")
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
               .select("file_name", "_rec",
                       F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
                       .alias("record")))
    return (records.where(F.col("_rec") > 1)
            .select("file_name", (F.col("_rec") - 1).cast("bigint").alias("record_no"), "record"))


def parse_integer(c: Column) -> Column:
    """Whole numbers with optional surrounding spaces and a zero fraction; else null."""
    t = F.trim(c)
    ok = t.rlike(r"^[+-]?[0-9]+(\.0+)?$")
    return F.when(ok, F.regexp_replace(t, r"\.0+$", "").cast("decimal(38,0)").cast("bigint"))


def parse_users(records: DataFrame, strip_chars: str = "") -> DataFrame:
    """Parse assembled records into typed user rows."""
    schema = ", ".join(f"`{c}` STRING" for c in USER_EXPORT_COLUMNS)
    opts = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "emptyValue": "",
            "mode": "PERMISSIVE"}
    parsed = records.select("file_name", "record_no",
                            F.from_csv("record", schema, opts).alias("_r"))
    cols = {}
    for c in USER_EXPORT_COLUMNS:
        v = F.col("_r").getField(c)
        if strip_chars:
            v = F.regexp_replace(v, f"[{strip_chars}]", "")
        v = F.when(v.isin(*MISSING_TOKENS), F.lit(None)).otherwise(v)
        cols[c] = parse_integer(v) if c in INTEGER_COLUMNS else v
    return parsed.select("file_name", "record_no", *[cols[c].alias(c) for c in USER_EXPORT_COLUMNS])


def csv_scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user records of every export file, repeats kept, numbered per file."""
    apply_job_settings(spark)
    lines = read_table(spark, data_dir, "user_file_lines", with_position=False)
    lines = lines.withColumn("line", F.when(F.col("line_no") == 1,
                                            F.regexp_replace("line", f"^{BOM}", ""))
                             .otherwise(F.col("line")))
    return parse_users(assemble_records(lines))


def csv_scan_tolerant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`csv_scan_users`, removing every U+FEFF and U+FFFD from the values."""
    apply_job_settings(spark)
    lines = read_table(spark, data_dir, "user_file_lines", with_position=False)
    lines = lines.withColumn("line", F.when(F.col("line_no") == 1,
                                            F.regexp_replace("line", f"^{BOM}", ""))
                             .otherwise(F.col("line")))
    return parse_users(assemble_records(lines), strip_chars=BOM + REPLACEMENT)
