"""Visits: a user's page views cut at long pauses, with the orders they led to.

Views and orders form one timeline per user. What has to be carried along it (the
last view, the last visit's start) is worked out day by day and then across days,
so that even the busiest account never has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30


def _carry(events: DataFrame, value: Column, out: str, last: int = 0) -> DataFrame:
    """Add the largest ``value`` of the user up to this event, or before it for ``last=-1``."""
    marked = events.withColumn("_value", value)
    days = marked.groupBy("user_id", "day").agg(F.max("_value").alias("_day_value"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("user_id", "day").orderBy("at", "is_order")
    # Views at the same time count together, whichever of them is read first.
    same_day = (same_day.rowsBetween(Window.unboundedPreceding, last) if last
                else same_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before = days.select("user_id", "day", F.max("_day_value").over(earlier).alias("_before"))
    return (marked.join(before, ["user_id", "day"])
            .withColumn(out, F.coalesce(F.max("_value").over(same_day), "_before"))
            .drop("_value", "_before"))


def browse_sessions(browses: DataFrame, purchases: DataFrame,
                    pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit with its views, products, dwell time and orders.

    A view more than ``pause_minutes`` after the user's last one starts a visit. An
    order counts for a visit up to that long after its last view. Views without a
    time are left out; equal rows are one view that was delivered again.
    """
    timed = F.col("created_at").isNotNull()
    views = browses.where(timed).distinct().select(
        "user_id", F.col("created_at").alias("at"), F.lit(False).alias("is_order"),
        "product_id", "duration")
    orders = purchases.where(timed).select(
        "user_id", F.col("created_at").alias("at"), F.lit(True).alias("is_order"))
    events = views.unionByName(orders, allowMissingColumns=True).withColumn(
        "day", F.to_date("at"))

    view_time = F.when(~F.col("is_order"), F.col("at"))
    recent = F.col("at") <= F.col("last_view") + F.expr(f"interval {int(pause_minutes)} minutes")
    seen = _carry(events, view_time, "last_view", last=-1).withColumn(
        "recent", F.coalesce(recent, F.lit(False)))
    starts = F.when(~F.col("is_order") & ~F.col("recent"), F.col("at"))
    placed = _carry(seen, starts, "started_at").where(~F.col("is_order") | F.col("recent"))
    return placed.groupBy("user_id", "started_at").agg(
        F.max(view_time).alias("ended_at"), F.count_if(~F.col("is_order")).alias("views"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("products"),
        F.sum("duration").alias("dwell_seconds"), F.count_if("is_order").alias("orders"))
