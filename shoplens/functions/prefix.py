"""Running sums and maxima along an ordered key without one task per group.

A running value per group over a window puts a whole group into one task. Here
rows are cut into fixed blocks of the order key: block results are combined per
group first (one row per block), each block starts from the result of the blocks
before it, and the window inside a block covers at most ``block`` rows. The
result equals the plain window's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, group: str, order: str, value: str, out: str,
                block: int = 65536, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of ``group`` up to ``order``.

    ``order`` must be an integer key unique within a group. With
    ``inclusive=False`` the current row is left out.
    """
    return _running(df, group, order, value, out, block, inclusive, F.sum, lambda a, b: a + b)


def running_max(df: DataFrame, group: str, order: str, value: str, out: str,
                block: int = 65536, inclusive: bool = True) -> DataFrame:
    """As :func:`running_sum` for the maximum of non-negative values; 0 before the first."""
    return _running(df, group, order, value, out, block, inclusive, F.max, F.greatest)


def _running(df, group, order, value, out, block, inclusive, aggregate, combine) -> DataFrame:
    def so_far(column: str, window, last: int):
        return F.coalesce(aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, last)), F.lit(0))

    tagged = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    blocks = tagged.groupBy(group, "_blk").agg(aggregate(value).alias("_blk_value"))
    offsets = blocks.select(group, "_blk", so_far(
        "_blk_value", Window.partitionBy(group).orderBy("_blk"), -1).alias("_blk_off"))
    inner = so_far(value, Window.partitionBy(group, "_blk").orderBy(order), 0 if inclusive else -1)
    return (tagged.join(offsets, [group, "_blk"])
            .withColumn(out, combine(F.col("_blk_off"), inner)).drop("_blk", "_blk_off"))
