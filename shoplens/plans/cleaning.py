"""Named jobs of the raw and clean layers: loading, profiling, cleaning, time parts."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timefeatures import add_time_parts
from shoplens.operators.cleaning import PACKAGE_RULES, cleaning_audit
from shoplens.operators.quarantine import removed_records
from shoplens.plans.base import clean_table, raw_table
from shoplens.session import apply_job_settings, layer_path
from shoplens.sources import tables as tbl
from shoplens.sources.layers import files_state, mark_complete, write_layer


def clean_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the package rule: first record per id, gender and age present, age 0..120."""
    return clean_table(spark, data_dir, "users", "package")


def clean_users_notebook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the notebook rule: first record per id, age present and 0..100."""
    return clean_table(spark, data_dir, "users", "notebook")


def clean_products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by the package rule: first record per id, price > 0, name and tags present."""
    return clean_table(spark, data_dir, "products", "package")


def clean_products_notebook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by the notebook rule: first record per id, price > 0, sales >= 0."""
    return clean_table(spark, data_dir, "products", "notebook")


def clean_browses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browses with both keys and duration >= 0; repeated events stay."""
    return clean_table(spark, data_dir, "browses", "package")


def clean_browses_notebook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browses with keys and time, one row per group of fully equal rows."""
    return clean_table(spark, data_dir, "browses", "notebook")


def clean_purchases_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by the package rule: first record per id, amount >= 0, quantity > 0, keys."""
    return clean_table(spark, data_dir, "purchases", "package")


def clean_purchases_guide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by the guide rule: positive amount and quantity, keys, whole-row dedupe."""
    return clean_table(spark, data_dir, "purchases", "guide")


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the four raw tables; a missing table is an error."""
    apply_job_settings(spark)
    return tbl.load_dataset(spark, data_dir)


def order_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday 0), month and date of every purchase row."""
    df = tbl.read_table(spark, data_dir, "purchases", with_position=False)
    return add_time_parts(df.select("id", "created_at"), "created_at", "order")


def browse_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and month of every browse event."""
    df = tbl.read_table(spark, data_dir, "browses", with_position=False)
    return add_time_parts(df.select("id", "created_at"), "created_at", "browse", ("hour", "month"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in file order with their 1-based position."""
    head = df.orderBy(*tbl.position_order()).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(*tbl.position_order())
    return head.withColumn("row_no", F.row_number().over(w).cast("int"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five purchase rows in file order, as a check before cleaning."""
    df = raw_table(spark, data_dir, "purchases")
    cols = tbl.declared_columns("purchases")
    return preview(df, 5).select("row_no", *cols)


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: position, type, row count and missing count (null or NaN).

    One aggregation pass over the table, whatever its width.
    """
    cols = [f for f in df.schema.fields if not f.name.startswith("_src_")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(cols):
        miss = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(cols)],
        "table string, column_name string, position int, data_type string")
    nulls = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"_m{i}").alias("null_count"))
        for i in range(len(cols))])).alias("_c")).select(
        F.col("_rows").alias("row_count"), "_c.position", "_c.null_count")
    return meta.join(F.broadcast(nulls), "position").select(
        "table", "column_name", "position", "data_type", "row_count", "null_count")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw shop table; writes a preview of each table's first five rows."""
    out = None
    for name, first_rows in table_previews(spark, data_dir).items():
        write_layer(first_rows, layer_path(spark, "preview", name, data_dir=data_dir))
        part = profile(raw_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def table_previews(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """First five rows of each raw table in file order."""
    return {name: preview(raw_table(spark, data_dir, name)).drop(*tbl.ORDER_COLS)
            for name in tbl.SHOP_TABLES}


def write_clean_layer(spark: SparkSession, data_dir: str, clean_root: str,
                      rules: dict | None = None) -> dict[str, str]:
    """Clean the four raw tables and write one Parquet folder each, overwriting."""
    rules = rules or PACKAGE_RULES
    paths = {}
    for name in tbl.SHOP_TABLES:
        clean = rules[name](raw_table(spark, data_dir, name))
        paths[name] = write_layer(clean, f"{clean_root}/{name}")
    return paths


def clean_layer_store(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Folder of all versions of the clean layer, the same in every session."""
    return layer_path(spark, "clean", root=root, data_dir=data_dir, lasting=True)


def raw_state(spark: SparkSession, data_dir: str) -> str | None:
    """The state of the raw tables' files; None if a table is gone."""
    return files_state(spark, [tbl.table_path(data_dir, name) for name in tbl.SHOP_TABLES])


def publish_clean_layer(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Write a new version of the clean layer and record it once all tables are there.

    A stopped run leaves no record, so its tables are never mixed with others'. The
    version's name ends with the state of the raw files from before they were read.
    """
    store = clean_layer_store(spark, data_dir, root)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{raw_state(spark, data_dir)}"
    write_clean_layer(spark, data_dir, f"{store}/{version}")
    mark_complete(spark, store, version)
    return f"{store}/{version}"


def cleaning_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean the raw tables by the package rules, write the clean layer, return the audit.

    The audit counts the raw tables and the written clean folders, so it never
    recomputes the cleaning.
    """
    apply_job_settings(spark)
    clean_root = publish_clean_layer(spark, data_dir, root)
    counts = [(name, tbl.read_table(spark, data_dir, name, with_position=False),
               spark.read.parquet(f"{clean_root}/{name}")) for name in tbl.SHOP_TABLES]
    return cleaning_audit(counts)


def quarantine_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Set aside every record that package cleaning removes, for its owner to correct.

    Writes the removed rows of each table with all their columns and the reason;
    returns table, id and reason of all of them.
    """
    out = None
    for name in tbl.SHOP_TABLES:
        path = layer_path(spark, "quarantine", name, root=root, data_dir=data_dir)
        write_layer(removed_records(raw_table(spark, data_dir, name), name), path)
        part = spark.read.parquet(path).select(F.lit(name).alias("table"), "id", "reason")
        out = part if out is None else out.unionByName(part)
    return out
