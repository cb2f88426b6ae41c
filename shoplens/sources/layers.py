"""Writing and re-reading the clean, feature and model-output layers.

A layer is one Parquet folder per table, written with ``mode("overwrite")``.
Spark's commit protocol publishes a folder only when its job succeeds, so a
stopped or failed write never leaves partial rows behind that a later read
would see; rerunning replaces the folder as a whole. Reading a layer back
restores declared types and cuts the lineage of everything computed before it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import ORDER_COLS


# Least and greatest values and value sizes let a reader skip parts of a Parquet file.
# Keeping them costs time for every value written, most of all for text.
NO_STATISTICS = {"parquet.column.statistics.enabled": "false",
                 "parquet.size.statistics.enabled": "false"}


def write_layer(df: DataFrame, path: str, fmt: str = "parquet",
                keep_position: bool = False, statistics: bool = True) -> str:
    """Write a table to ``path``, replacing what was there; returns the path.

    Without ``statistics`` it is written faster; use that for very long tables that are read whole.
    """
    if not keep_position:
        df = df.drop(*[c for c in ORDER_COLS if c in df.columns])
    writer = df.write.mode("overwrite").options(**{} if statistics else NO_STATISTICS)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("escape", '"') \
              .option("ignoreLeadingWhiteSpace", False) \
              .option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended well."""
    fs, marker = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def mark_complete(spark: SparkSession, store: str, version: str) -> None:
    """Record that all tables of ``store/version`` are written."""
    fs, path = _file_system(spark, f"{store}/_complete/{version}")
    fs.create(path, True).close()


def latest_complete(spark: SparkSession, store: str, state: str | None = None) -> str | None:
    """The folder of the newest complete version of a layer, if there is one.

    With ``state``, only versions made from raw files in that state count.
    """
    fs, path = _file_system(spark, f"{store}/_complete")
    versions = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    versions = [name for name in versions if state is None or name.endswith(f"-{state}")]
    return f"{store}/{max(versions)}" if versions else None


def files_state(spark: SparkSession, paths: list[str]) -> str | None:
    """A digest of the names, sizes and times of all files below ``paths``; None if one is gone."""
    listed = []
    for path in paths:
        fs, where = _file_system(spark, path)
        if not fs.exists(where):
            return None
        single = fs.getFileStatus(where).isFile()
        files = iter(fs.listStatus(where)) if single else _all_files(fs, where)
        listed += [f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files]
    return hashlib.sha256("\n".join(sorted(listed)).encode()).hexdigest()[:16]


def _all_files(fs, folder):
    files = fs.listFiles(folder, True)
    while files.hasNext():
        yield files.next()


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where
