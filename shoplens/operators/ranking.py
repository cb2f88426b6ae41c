"""Ranking and order statistics that stay distributed.

Spark's unpartitioned windows (``row_number() OVER (ORDER BY ...)``) and the
exact ``percentile`` aggregate pull a whole column into one task. The helpers
here avoid both:

* :func:`top_k` keeps the k best rows with a bounded top-k (no full sort).
* :func:`global_rank` numbers every row of a large table through a
  range-partitioned sort plus per-partition offsets.
* :func:`exact_quantiles` finds interpolated quantiles exactly by narrowing the range
  of values with bounded-memory sketches until few values are left.
* :func:`counted_quantiles` does the same from distinct values and their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with 1-based ranks.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged at the end, so
    no task ever holds more than k rows per partition. The final numbering
    runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group by ``order``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number every row 1..n by a total order, without a single-task window.

    The rows are range-partitioned and sorted, tagged with their partition and
    position, then checkpointed so the sort is never recomputed differently.
    Per-partition counts (one row per partition) give each partition's offset.
    ``order`` must be a total order (end with a unique key) for repeatable ranks.
    """
    spark = df.sparkSession
    from shoplens.session import checkpoint_dir
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_rank_tag", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    tagged = tagged.withColumns({
        "_rank_part": F.shiftright(F.col("_rank_tag"), 33),
        "_rank_pos": F.col("_rank_tag").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    sizes = tagged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = sizes.select(
        "_rank_part",
        (F.sum("_rank_n").over(Window.orderBy("_rank_part")) - F.col("_rank_n"))
        .alias("_rank_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_rank_part")
    return (ranked.withColumn(rank_col, (F.col("_rank_offset") + F.col("_rank_pos") + 1)
                              .cast("int"))
                  .drop("_rank_tag", "_rank_part", "_rank_pos", "_rank_offset"))


# A sketch tells the values at this many equal steps of rank, each to a twentieth of a step.
SKETCH_STEPS = 1_000
SKETCH_ACCURACY = 20 * SKETCH_STEPS


def _sketch(value: Column) -> Column:
    steps = [at / SKETCH_STEPS for at in range(SKETCH_STEPS + 1)]
    return F.percentile_approx(value, steps, SKETCH_ACCURACY)


def _bracket(edges: Sequence[float], place: int, count: int, low: float | None,
             high: float | None) -> tuple[float | None, float | None, int]:
    """Bounds of the value at ``place`` among ``count`` sketched ones, and how many lie between."""
    step = place / count * SKETCH_STEPS
    below, above = int(step) - 1, int(step) + 3
    between = (above - below + 1) * count // SKETCH_STEPS + 1
    return (edges[below] if below >= 0 else low,
            edges[above] if above <= SKETCH_STEPS else high, between)


def _look_inside(values: DataFrame, brackets: DataFrame) -> DataFrame:
    """Per bracket (_g, place, low, high, is_small): how many values lie below it, on its lower
    bound and inside, and those inside: all of them, sorted, if it is small, else a sketch."""
    value = F.col("_v")
    inside = (F.col("low").isNull() | (value > F.col("low"))) & (
        F.col("high").isNull() | (value < F.col("high")))
    return (values.join(F.broadcast(brackets), "_g")
            .where(F.col("high").isNull() | (value < F.col("high"))).groupBy("_g", "place")
            .agg(F.count_if(value < F.col("low")).alias("below"),
                 F.count_if(value == F.col("low")).alias("at_low"), F.count_if(inside).alias("inside"),
                 F.sort_array(F.collect_list(F.when(inside & F.col("is_small"), value))).alias("held"),
                 _sketch(F.when(inside & ~F.col("is_small"), value)).alias("edges")))


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str,
                    probs: Sequence[float], held: int = 10_000) -> DataFrame:
    """Interpolated quantiles per group, exact, in bounded memory per task.

    For n values the quantile q sits between the order statistics at ranks
    floor(q(n-1)) and ceil(q(n-1)) (0-based), interpolated linearly. A sketch of the values
    brackets each of the two; the values inside the bracket are sketched again, and so on,
    until at most ``held`` lie inside and are looked at one by one. Each pass leaves less than
    a hundredth of the values, so five passes do for 10^12. Groups and probabilities must be
    few, as they travel through the driver. Returns (group, q, quantile); nulls are ignored,
    a group without values gives null.
    """
    spark = long_df.sparkSession
    groups = long_df.select(F.col(group_col).alias("_g")).schema[0].dataType.simpleString()
    values = long_df.select(F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("_v"))
    sizes = values.groupBy("_g").agg(F.count("_v").alias("n"), _sketch(F.col("_v")).alias("edges")).collect()
    brackets, found = {}, {}
    for group in sizes:
        for place in {round_rank(q * (group.n - 1)) for q in probs if group.n
                      for round_rank in (math.floor, math.ceil)}:
            brackets[group._g, place] = ((None, None, group.n) if group.n <= held else
                                         _bracket(group.edges, place, group.n, None, None))
    while brackets:
        rows = [(*key, low, high, between <= held) for key, (low, high, between) in brackets.items()]
        open_brackets, brackets = brackets, {}
        # A bracket that no row answers for has nothing below its upper bound.
        found |= {key: high for key, (_, high, _) in open_brackets.items()}
        for row in _look_inside(values.where(F.col("_v").isNotNull()), spark.createDataFrame(
                rows, f"_g {groups}, place bigint, low double, high double, is_small boolean")).collect():
            key, place = (row._g, row.place), row.place - row.below - row.at_low
            low, high, between = open_brackets[key]
            if place < 0:
                found[key] = low
            elif place < row.inside and between <= held:
                found[key] = row.held[place]
            elif place < row.inside:
                brackets[key] = _bracket(row.edges, place, row.inside, low, high)

    def quantile(group, n: int, q: float) -> float | None:
        rank = q * (n - 1)
        if not n:
            return None
        lower, upper = found[group, math.floor(rank)], found[group, math.ceil(rank)]
        return lower + (upper - lower) * (rank - math.floor(rank))

    return spark.createDataFrame([(group._g, float(q), quantile(group._g, group.n, q))
                                  for group in sizes for q in probs],
                                 f"`{group_col}` {groups}, q double, quantile double")


def counted_quantiles(counted: DataFrame, group_col: str, value_col: str, count_col: str,
                      probs: Sequence[float]) -> DataFrame:
    """Quantiles as in :func:`exact_quantiles`, from distinct values and how often each occurs.

    The values are sorted over all tasks. The counts of the parts tell which ones hold the
    wanted places, and only those are counted through. Returns (group, q, quantile).
    """
    n = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (counted.where(F.col(value_col).isNotNull())
             .select(F.col(group_col).alias("_g"), F.col(value_col).alias("_v"), F.col(count_col).alias("_n"))
             .repartitionByRange(n, "_g", "_v").withColumn("_part", F.spark_partition_id()).checkpoint())
    group = Window.partitionBy("_g")
    sizes = parts.groupBy("_g", "_part").agg(F.sum("_n").alias("_held")).withColumns({
        "_before": F.sum("_held").over(group.orderBy("_part")) - F.col("_held"),
        "_last": F.sum("_held").over(group) - 1})
    rank = F.col("q") * F.col("_last")
    places = (sizes.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs])))
              .withColumn("_place", F.explode(F.array_distinct(F.array(F.floor(rank), F.ceil(rank)))))
              .withColumns({"_place": F.col("_place") - F.col("_before"), "_rest": rank - F.floor(rank)})
              .where((F.col("_place") >= 0) & (F.col("_place") < F.col("_held")))
              .select("_g", "_part", "q", "_place", "_rest"))
    up_to = F.sum("_n").over(Window.partitionBy("_g", "_part").orderBy("_v"))
    found = (parts.join(F.broadcast(places.select("_g", "_part").distinct()), ["_g", "_part"])
             .withColumn("_up_to", up_to).join(F.broadcast(places), ["_g", "_part"])
             .where((F.col("_place") < F.col("_up_to")) & (F.col("_place") >= F.col("_up_to") - F.col("_n"))))
    low, high = F.min("_v"), F.max("_v")
    return found.groupBy(F.col("_g").alias(group_col), "q").agg(
        (low + (high - low) * F.first("_rest")).alias("quantile"))
