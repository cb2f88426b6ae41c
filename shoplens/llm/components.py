"""Connected components of a link table, computed in shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node in a link table, the smallest node it is connected with.

    ``links`` has two integer columns, ``left`` and ``right``, in any order and
    without nulls; the result has ``node`` and ``root`` and leaves the roots out.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    components and never add links, while all paths shrink to stars. Each round is
    kept in the shared checkpoint folder, so a lost executor costs one round.
    """
    checkpoint_dir(links.sparkSession)
    down = links.select(F.greatest("left", "right").alias("node"),
                        F.least("left", "right").alias("root")).where("node > root").distinct()
    state = None
    while True:
        down = _small_star(_large_star(down)).checkpoint()
        reached = down.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20)"))
                           ).first()
        if reached == state:
            return down
        state = reached


def _large_star(down: DataFrame) -> DataFrame:
    both = down.union(down.select("root", "node")).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    return (both.join(least, "node").where("next > node")
            .select(F.col("next").alias("node"), F.least("least", "node").alias("root"))
            .distinct())


def _small_star(down: DataFrame) -> DataFrame:
    least = down.groupBy("node").agg(F.min("root").alias("least"))
    handed_on = (down.join(least, "node").where("root > least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return handed_on.union(least).distinct()
