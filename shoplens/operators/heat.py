"""Product heat scores.

The package score weighs units, orders, dwell time and price without
normalising the terms; the notebook score weighs rows, units and revenue at
the order-by-browse grain. Both are grouped aggregates per product with
map-side pre-aggregation, so the best seller's share never reaches a single
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_rank, top_k, top_k_per_group

# Package heat weights: units, orders, mean dwell time, and the price reciprocal term.
HEAT_WEIGHTS = {"units": 0.3, "orders": 0.4, "duration": 0.1, "price": 0.2}

# Notebook heat weights: rows ("views"), units and revenue.
REVENUE_HEAT_WEIGHTS = {"views": 0.2, "units": 0.5, "revenue": 0.3}

def heat_order() -> list:
    """Heat descending, null heat last, ties to the lower product id."""
    return [F.col("heat").desc_nulls_last(), F.col("product_id").asc()]


def product_heat_scores(wide: DataFrame, weights: dict | None = None) -> DataFrame:
    """Per product: units, orders, mean price, mean dwell time and the heat score.

    A product without a clean listing has a null mean price and so a null heat.
    """
    w = weights or HEAT_WEIGHTS
    agg = wide.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("orders"),
        F.avg("price").alias("avg_price"), F.avg("avg_duration").alias("avg_duration"))
    heat = (F.lit(w["units"]) * F.col("units") + F.lit(w["orders"]) * F.col("orders")
            + F.lit(w["duration"]) * F.coalesce(F.col("avg_duration"), F.lit(0.0))
            + F.lit(w["price"]) / (F.col("avg_price") + 1))
    return agg.withColumn("heat", heat)


def product_heat(wide: DataFrame) -> DataFrame:
    """Every ordered product ranked by heat, null heat last, ties to the lower id."""
    ranked = global_rank(product_heat_scores(wide), heat_order())
    return ranked.select("product_id", "units", "orders", "avg_price", "avg_duration",
                         "heat", "rank")


def product_heat_top(wide: DataFrame, n: int = 10) -> DataFrame:
    """The n hottest products (a bounded top-n, no full ranking)."""
    return top_k(product_heat_scores(wide), n, heat_order()).select(
        "rank", "product_id", "units", "orders", "avg_price", "avg_duration", "heat")


def top_products_per_category(heat: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The n hottest products of each category path of their clean listing."""
    paths = products.select(F.col("id").alias("product_id"), "category_path")
    scored = (heat.where(F.col("heat").isNotNull())
                  .join(paths, "product_id")
                  .where(F.col("category_path").isNotNull()))
    ranked = top_k_per_group(scored, ["category_path"], n,
                             [F.col("heat").desc(), F.col("product_id").asc()])
    return ranked.select("category_path", "rank", "product_id", "heat")


def product_heat_revenue(purchases: DataFrame, browses: DataFrame, n: int = 10,
                         weights: dict | None = None) -> DataFrame:
    """Notebook heat at the order-by-browse grain, where an order counts once per matching view.

    Orders and views are added up per buyer and product before they meet, so the rows
    of that grain are never made. NaN amounts are missing ones.
    """
    w = weights or REVENUE_HEAT_WEIGHTS
    pair = ["user_id", "product_id"]
    orders = purchases.where(F.col("product_id").isNotNull()).groupBy(*pair).agg(
        F.count("user_id").alias("views"), F.sum("quantity").alias("units"),
        F.sum(F.nanvl("total_amount", F.lit(None).cast("double"))).alias("revenue"))
    copies = F.coalesce("copies", F.lit(1))
    agg = (orders.join(browses.groupBy(*pair).agg(F.count(F.lit(1)).alias("copies")), pair, "left")
           .groupBy("product_id")
           .agg(F.sum(F.col("views") * copies).alias("views"),
                F.coalesce(F.sum(F.col("units") * copies), F.lit(0)).cast("bigint").alias("units"),
                F.coalesce(F.sum(F.col("revenue") * copies), F.lit(0.0)).alias("revenue")))
    scored = agg.withColumn("heat", F.lit(w["views"]) * F.col("views")
                            + F.lit(w["units"]) * F.col("units")
                            + F.lit(w["revenue"]) * F.col("revenue"))
    return top_k(scored, n, [F.col("heat").desc(), F.col("product_id").asc()]).select(
        "rank", "product_id", "views", "units", "revenue", "heat")
