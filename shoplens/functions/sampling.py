"""Exact-size, repeatable samples and splits.

A row's place in the sample order is a seeded 64-bit hash of its key, so the
same seed and rows give the same choice however the data is split into files
or partitions. The cut-off is found without sorting the table: rows are
counted per hash prefix (at most 2^20 buckets), running counts locate the
bucket holding the cut-off, and only that bucket's few rows are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_SHIFT = 44  # 64-bit hash >> 44 leaves 2^20 prefixes


def _size(n: Column, fraction: float, rounding: str) -> Column:
    exact = F.lit(float(fraction)) * n.cast("double")
    if rounding == "half_even":
        return F.bround(exact, 0).cast("bigint")
    if rounding == "ceil":
        return F.ceil(exact).cast("bigint")
    raise ValueError(f"unknown rounding {rounding}")


def hash_rank_flag(df: DataFrame, fraction: float, seed: int, key: str,
                   rounding: str = "half_even", flag: str = "_in_sample") -> DataFrame:
    """Flag exactly size(fraction * n) rows with the smallest seeded hash of ``key``."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    tagged = df.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", PREFIX_SHIFT))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per prefix, so at most 2^20 rows whatever the table size.
    running = counts.withColumn(
        "_before", F.sum("_cnt").over(Window.orderBy("_bucket")) - F.col("_cnt"))
    total = counts.agg(F.sum("_cnt").alias("_n")).select(_size(F.col("_n"), fraction, rounding)
                                                         .alias("_m"))
    inside = (F.col("_before") < F.col("_m")) & (F.col("_m") <= F.col("_before") + F.col("_cnt"))
    # Exactly one row: the prefix holding the cut-off and how many of its rows to
    # take; both null for an empty sample.
    cut = (running.crossJoin(F.broadcast(total))
           .agg(F.min(F.when(inside, F.col("_bucket"))).alias("_cut_bucket"),
                F.min(F.when(inside, F.col("_m") - F.col("_before"))).alias("_take")))
    with_cut = tagged.crossJoin(F.broadcast(cut))
    w = Window.partitionBy("_bucket").orderBy("_h", key)
    boundary = (with_cut.where(F.col("_bucket") == F.col("_cut_bucket"))
                .withColumn("_r", F.row_number().over(w))
                .withColumn(flag, F.col("_r") <= F.col("_take")).drop("_r"))
    others = (with_cut.where(~F.coalesce(F.col("_bucket") == F.col("_cut_bucket"), F.lit(False)))
              .withColumn(flag, F.coalesce(F.col("_bucket") < F.col("_cut_bucket"), F.lit(False))))
    return boundary.unionByName(others).drop("_cut_bucket", "_take", "_h", "_bucket")


def exact_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Exactly round(fraction * n) rows (halves to even), without replacement."""
    return hash_rank_flag(df, fraction, seed, key).where(F.col("_in_sample")).drop("_in_sample")


def exact_split(df: DataFrame, test_fraction: float, seed: int, key: str,
                flag: str = "is_test") -> DataFrame:
    """Flag exactly ceil(test_fraction * n) rows as test; the rest are fit rows."""
    return hash_rank_flag(df, test_fraction, seed, key, rounding="ceil", flag=flag)
