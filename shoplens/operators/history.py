"""What was known about a buyer, a product and the two together when an order was placed.

The rows of best sellers and busy buyers are cut into hours, so that none of them has to
fit one task. Their values are combined by hour first; an order then starts from the result
of the hours before its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timefeatures import elapsed_days

HOUR_MICROS = 3_600_000_000


# Part of a table's rows from which on a buyer or product is cut into hours.
BUSY_SHARE = 0.001


def busy_keys(*tables: DataFrame) -> dict[str, list[int]]:
    """All buyers and products with over ``BUSY_SHARE`` of a table's rows, and maybe some others.

    They number a thousand per table at most, however large it is.
    """
    found = {"user_id": set(), "product_id": set()}
    for table in tables:
        frequent = table.stat.freqItems([*found], BUSY_SHARE).first()
        for column, keys in found.items():
            keys.update(key for key in frequent[f"{column}_freqItems"] if key is not None)
    return {column: sorted(keys) for column, keys in found.items()}


def add_earlier(events: DataFrame, keys: Sequence[str],
                values: dict[str, tuple[str, Callable[[str], Column]]],
                past: DataFrame, busy: dict[str, list[int]]) -> DataFrame:
    """Add aggregates over the events of the same keys with a strictly lower ``at``.

    ``values`` maps each new column to its source column and ``F.sum`` or ``F.max``; it is
    null without earlier values. ``at`` holds microseconds. ``past`` has the same events with
    the source columns alone, so that what was added to ``events`` is not worked out again.
    Events without a key are left out.
    """
    is_busy, known = F.lit(True), F.lit(True)
    for key in keys:
        is_busy, known = is_busy & F.col(key).isin(busy[key]), known & F.col(key).isNotNull()
    hour = F.floor(F.col("at") / HOUR_MICROS)
    hours = past.where(is_busy).groupBy(*keys, hour.alias("_hour")).agg(
        *[combine(source).alias(f"_of_{name}") for name, (source, combine) in values.items()])
    passed = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(*keys, "_hour", *[
        combine(f"_of_{name}").over(passed).alias(f"_to_{name}")
        for name, (_, combine) in values.items()])
    # All events of other keys lie in one part, without an hour.
    timed = events.where(known).withColumn("_hour", F.when(is_busy, hour))
    this_part = Window.partitionBy(*keys, "_hour").orderBy("at").rangeBetween(
        Window.unboundedPreceding, -1)
    within = {name: combine(source).over(this_part) for name, (source, combine) in values.items()}
    joined = timed.withColumns({f"_in_{name}": value for name, value in within.items()}).join(
        before, [*keys, "_hour"], "left")
    both = {name: (F.greatest(f"_to_{name}", f"_in_{name}") if combine is F.max else
                   F.coalesce(F.col(f"_to_{name}") + F.col(f"_in_{name}"), f"_to_{name}", f"_in_{name}"))
            for name, (_, combine) in values.items()}
    return joined.withColumns(both).select(*events.columns, *values)


def point_in_time_features(purchases: DataFrame, browses: DataFrame,
                           busy: dict[str, list[int]] | None = None) -> DataFrame:
    """One row per clean order with a time: earlier orders and views of its buyer and product.

    Nothing that happens at the time of the order or later changes its row. Numbers and
    sums are 0 where nothing came before; days and mean duration are null there.
    ``busy`` (from :func:`busy_keys`) may come from a cheaper source than the clean tables,
    such as the raw ones: it only decides which keys are spread.
    """
    busy = busy or busy_keys(purchases, browses)
    timed = F.col("created_at").isNotNull()
    micros = F.unix_micros(F.col("created_at").cast("timestamp")).alias("at")
    orders = purchases.where(timed).select(
        F.col("id").alias("order_id"), "user_id", "product_id", "created_at", "quantity", "total_amount",
        F.lit(1).alias("order"), micros)
    placed = add_earlier(orders, ["user_id"], {
        "buyer_orders": ("order", F.sum), "buyer_spent": ("total_amount", F.sum),
        "last_order": ("created_at", F.max)}, orders, busy)
    placed = add_earlier(placed, ["product_id"], {"product_orders": ("order", F.sum)}, orders, busy)
    views = browses.where(timed).select("user_id", "product_id", "duration", F.lit(1).alias("view"), micros)
    placed = add_earlier(placed.unionByName(views, allowMissingColumns=True), ["user_id", "product_id"], {
        "pair_views": ("view", F.sum), "viewed": ("duration", F.sum)},
        orders.unionByName(views, allowMissingColumns=True), busy).where("order = 1")
    none = F.lit(0).cast("bigint")
    return placed.select(
        "order_id", "user_id", "product_id", "created_at", "quantity",
        F.coalesce("buyer_orders", none).alias("buyer_orders"),
        F.coalesce("buyer_spent", F.lit(0.0)).alias("buyer_spent"),
        elapsed_days(F.col("last_order"), F.col("created_at")).alias("days_since_order"),
        F.coalesce("product_orders", none).alias("product_orders"),
        F.coalesce("pair_views", none).alias("pair_views"),
        (F.col("viewed") / F.col("pair_views")).alias("pair_duration"))
