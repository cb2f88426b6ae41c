"""Declared schemas and readers of the raw shop tables.

Each table is one Parquet file or a folder of files at ``{data_dir}/{name}.parquet``.
Readers keep the row position so "first record in file order" stays exact on
any number of files and partitions: ``_src_file`` is the file path and
``_src_row`` the 0-based row index inside it (Parquet ``_metadata.row_index``).
Several files are ordered by path, then row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLS = ("_src_file", "_src_row")

SHOP_SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("gender", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_path", T.StringType()),
        T.StructField("category_l1", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales", T.LongType()),
        T.StructField("tags", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]),
    "browses": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "purchases": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "user_file_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "tag_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("freq", T.LongType()),
        T.StructField("pos", T.StringType()),
    ]),
}

SHOP_TABLES = ("users", "products", "browses", "purchases")
# Columns that join the tables; every export must have them.
KEY_COLUMNS = ("id", "user_id", "product_id")


class MissingTableError(FileNotFoundError):
    """A required raw table is absent."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def declared_columns(name: str) -> list[str]:
    return [f.name for f in SHOP_SCHEMAS[name].fields]


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a table without the row-position bookkeeping."""
    return [c for c in df.columns if c not in ORDER_COLS]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, so rules treat it as missing."""
    doubles = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def check_columns(present: list[str], name: str, path: str, partial: bool = False) -> None:
    """Raise an error naming declared columns that a table lacks; only keys if ``partial``."""
    declared = [c for c in declared_columns(name) if not partial or c in KEY_COLUMNS]
    missing = [c for c in declared if c not in present]
    if missing:
        raise ValueError(f"table {name} at {path} lacks {'key' if partial else 'declared'} "
                         f"columns {missing}")


def _conform(df: DataFrame, name: str, path: str, partial: bool) -> DataFrame:
    schema = SHOP_SCHEMAS.get(name)
    if schema is None:
        return df
    check_columns(df.columns, name, path, partial)
    casts = {}
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        actual = df.schema[field.name].dataType
        if actual != field.dataType:
            casts[field.name] = F.col(field.name).cast(field.dataType)
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, name: str, *,
               with_position: bool = True, nan_as_null: bool = False,
               partial: bool = False) -> DataFrame:
    """Read one raw table with its declared column types.

    Declared columns come first in declared order; unknown extra columns pass
    through after them. A missing table raises :class:`MissingTableError`
    naming it. A ``partial`` table may lack any declared column but its keys. An imported
    table brings its row positions along.
    """
    path = table_path(data_dir, name)
    try:
        raw = spark.read.parquet(path)
    except Exception as exc:  # the analyzer reports a missing path this way
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"missing table '{name}': {path}") from exc
        raise
    imported = ORDER_COLS[0] in raw.columns
    if imported and not with_position:
        raw = drop_position(raw)
    df = _conform(raw, name, path, partial)
    if name in SHOP_SCHEMAS:
        declared = [c for c in declared_columns(name) if c in df.columns]
        df = df.select(*declared, *[c for c in df.columns if c not in declared])
    if nan_as_null:
        df = nan_to_null(df)
    if with_position and not imported:
        df = df.withColumns({
            "_src_file": F.col("_metadata.file_path"),
            "_src_row": F.col("_metadata.row_index"),
        })
    return df


def read_shop_tables(spark: SparkSession, data_dir: str, **kwargs) -> dict[str, DataFrame]:
    """The four raw shop tables by name; fails on the first missing one."""
    return {name: read_table(spark, data_dir, name, **kwargs) for name in SHOP_TABLES}


def position_order() -> list[Column]:
    """Sort expressions for file order."""
    return [F.col(c).asc() for c in ORDER_COLS]


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ORDER_COLS if c in df.columns])


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw tables and report (table, row_count, column_count).

    NaN becomes null on entry. Row counts come from one aggregation per table,
    which Parquet answers from footers where it can.
    """
    tables = read_shop_tables(spark, data_dir, with_position=False, nan_as_null=True)
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
