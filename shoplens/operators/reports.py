"""Report tables over the wide order table.

Every report is a grouped aggregate with map-side partial aggregation, so even
a category or hour holding a third of all orders is pre-summed inside each
task before the shuffle. Shares divide by a one-row total attached with a
broadcast cross join. Rankings keep only their top rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.ranking import counted_quantiles, top_k
from shoplens.session import checkpoint_dir

NUMERIC_WIDE_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "total_amount", "order_hour",
    "order_weekday", "order_month", "gender", "age", "category_id", "price", "sales",
    "browse_count", "avg_duration",
]


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns of a table, ids included, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)
            and not f.name.startswith("_")]


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (broadcast of a single row)."""
    return df.crossJoin(F.broadcast(total))


def category_counts(wide: DataFrame, key: str = "category_path") -> DataFrame:
    """Orders per non-null category key, compared exactly."""
    return (wide.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.count(F.lit(1)).alias("orders")))


def category_top(wide: DataFrame, n: int = 15, key: str = "category_path") -> DataFrame:
    """The n keys with most orders; ties to the key first by code points."""
    counts = category_counts(wide, key)
    ranked = top_k(counts, n, [F.col("orders").desc(), F.col(key).asc()])
    return ranked.select("rank", key, "orders")


def category_share(wide: DataFrame) -> DataFrame:
    """Orders and percent share per category id over rows with category and name."""
    base = wide.where(F.col("category_id").isNotNull() & F.col("name").isNotNull())
    counts = base.groupBy("category_id").agg(F.count(F.lit(1)).alias("orders"))
    total = counts.agg(F.sum("orders").alias("_total"))
    return (attach_total(counts, total)
            .select("category_id", "orders",
                    (F.col("orders") * 100.0 / F.col("_total")).alias("share_pct")))


def category_extremes(share: DataFrame) -> DataFrame:
    """Number of categories, total orders, hottest and coldest (ties to lowest id)."""
    hot = F.min(F.struct((-F.col("orders")).alias("k"), F.col("category_id").alias("id")))
    cold = F.min(F.struct(F.col("orders").alias("k"), F.col("category_id").alias("id")))
    agg = share.agg(F.count(F.lit(1)).alias("categories"),
                    F.sum("orders").alias("total_orders"),
                    hot.alias("_hot"), cold.alias("_cold"))
    return agg.select(
        "categories", F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("_hot.id").alias("hottest_category_id"),
        (-F.col("_hot.k")).alias("hottest_orders"),
        F.col("_cold.id").alias("coldest_category_id"),
        F.col("_cold.k").alias("coldest_orders"))


def hourly_orders(wide: DataFrame, hour_col: str = "order_hour",
                  count_col: str | None = None) -> DataFrame:
    """Orders per observed hour; ``count_col`` counts its non-null values instead of rows."""
    counter = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    return (wide.where(F.col(hour_col).isNotNull())
                .groupBy(F.col(hour_col).cast("int").alias("order_hour"))
                .agg(counter.alias("orders")))


def hourly_orders_dense(hourly: DataFrame) -> DataFrame:
    """All 24 hours, 0 where none; the hourly side has at most 24 rows."""
    hours = hourly.sparkSession.range(24).select(F.col("id").cast("int").alias("order_hour"))
    return (hours.join(F.broadcast(hourly), "order_hour", "left")
                 .select("order_hour", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def peak_hour(dense: DataFrame) -> DataFrame:
    """The busiest hour and its count; the earliest hour wins a tie."""
    return (dense.orderBy(F.col("orders").desc(), F.col("order_hour").asc())
                 .limit(1).select("order_hour", "orders"))


def category_cross(wide: DataFrame, n: int = 10) -> DataFrame:
    """Top n category paths by orders with mean price and mean quantity."""
    agg = (wide.where(F.col("category_path").isNotNull())
               .groupBy("category_path")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.avg("price").alias("avg_price"),
                    F.avg("quantity").alias("avg_quantity")))
    ranked = top_k(agg, n, [F.col("orders").desc(), F.col("category_path").asc()])
    return ranked.select("rank", "category_path", "orders", "avg_price", "avg_quantity")


def category_revenue(orders: DataFrame) -> DataFrame:
    """Orders, units, revenue and their means per top-level category."""
    return (orders.where(F.col("category_l1").isNotNull()).groupBy("category_l1")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                 F.avg("quantity").alias("mean_quantity"), F.sum("total_amount").alias("revenue"),
                 F.avg("total_amount").alias("mean_amount")))


def category_pivot(wide: DataFrame, values: Sequence[str] = ("quantity",),
                   key: str = "category_id") -> DataFrame:
    """Count, sum and mean of each value column per non-null key."""
    aggs = []
    for v in values:
        aggs += [F.count(v).alias(f"count_{v}"), F.sum(v).alias(f"sum_{v}"),
                 F.avg(v).alias(f"mean_{v}")]
    return wide.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def order_time_span(purchases: DataFrame) -> DataFrame:
    """All order rows and the first and last non-null order time."""
    return purchases.agg(F.count(F.lit(1)).alias("order_rows"),
                         F.min("created_at").alias("first_order_at"),
                         F.max("created_at").alias("last_order_at"))


def distinct_counts(purchases: DataFrame) -> DataFrame:
    """Exact distinct buyers, products and buyer-product pairs.

    Each count is a two-level aggregate (distinct keys, then count), planned as
    one expand-and-aggregate job with map-side pre-aggregation.
    """
    return purchases.agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(F.when(F.col("user_id").isNotNull() & F.col("product_id").isNotNull(),
                                F.struct("user_id", "product_id"))).alias("pairs"))


def distinct_counts_approx(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct_counts; fixed-size sketches, deterministic."""
    pair = F.when(F.col("user_id").isNotNull() & F.col("product_id").isNotNull(),
                  F.xxhash64("user_id", "product_id"))
    return purchases.agg(
        F.approx_count_distinct("user_id", rsd).alias("buyers"),
        F.approx_count_distinct("product_id", rsd).alias("products"),
        F.approx_count_distinct(pair, rsd).alias("pairs"))


def _counted_moments(counted: DataFrame) -> DataFrame:
    """count, mean, sample std, min and max per column from values that occur ``n`` times each."""
    sums = counted.groupBy("column_name").agg(
        F.sum("n").alias("count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    distance = F.col("value") - F.col("mean")
    squares = (counted.join(F.broadcast(sums.select("column_name", "mean")), "column_name")  # few columns
               .groupBy("column_name").agg(F.sum(distance * distance * F.col("n")).alias("_squares")))
    return sums.join(squares, "column_name").withColumn(
        "std", F.sqrt(F.try_divide("_squares", F.col("count") - 1))).drop("_squares")


def describe_numeric(wide: DataFrame, columns: Sequence[str] | None = None,
                     exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    The columns are unpivoted to (column_name, value) inside each task. For exact quartiles
    equal values are counted first, so a table that repeats its values in very many rows is
    read once; the approximate form reads the quartiles from a sketch.
    """
    cols = list(columns) if columns is not None else numeric_columns(wide)
    long = wide.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    probs = [0.25, 0.5, 0.75]
    if exact:
        checkpoint_dir(wide.sparkSession)
        counted = (long.where(F.col("value").isNotNull()).groupBy("column_name", "value")
                   .agg(F.count(F.lit(1)).alias("n")).checkpoint())
        moments = _counted_moments(counted)
        quart = (counted_quantiles(counted, "column_name", "value", "n", probs)
                 .groupBy("column_name").agg(*[F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(name)
                                               for p, name in zip(probs, ["p25", "p50", "p75"])]))
    else:
        moments = long.groupBy("column_name").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
            F.max("value").alias("max"))
        quart = (long.where(F.col("value").isNotNull()).groupBy("column_name")
                     .agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
                     .select("column_name", F.col("_q")[0].alias("p25"),
                             F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))
    names = wide.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                              "column_name string, _pos int")
    out = (names.join(moments, "column_name", "left").join(quart, "column_name", "left")
                .orderBy("_pos"))
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def category_monthly_sales(wide: DataFrame) -> DataFrame:
    """Orders, units and revenue per category path and order month.

    Rows without a category path or order month are left out.
    """
    return (wide.where(F.col("category_path").isNotNull() & F.col("order_month").isNotNull())
            .groupBy("category_path", "order_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("total_amount").alias("revenue")))


def repeat_buyers(purchases: DataFrame) -> DataFrame:
    """Per product: buyers, buyers with two or more orders, and their share.

    Orders are first counted per (product, buyer), a map-side pre-aggregated
    step, so a best seller never sends its order rows to one task.
    """
    per_pair = (purchases.groupBy("product_id", "user_id")
                .agg(F.count(F.lit(1)).alias("_orders")))
    return (per_pair.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))
