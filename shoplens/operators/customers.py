"""What customers are worth: revenue of first and returning orders, and one profile per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cold_start import favourite_categories
from shoplens.operators.ranking import top_k_per_group


def repeat_visit_revenue(purchases: DataFrame) -> DataFrame:
    """Orders, buyers and revenue of buyers' first, second and later orders: three rows.

    Only two orders of each buyer are ranked, by time and id; the later ones are what
    remains of the buyer's totals. Orders without a time are left out.
    """
    orders = purchases.where(F.col("created_at").isNotNull()).select(
        "user_id", "created_at", "id", "total_amount")
    amount = F.col("total_amount")
    heads = top_k_per_group(orders, ["user_id"], 2, [F.col("created_at"), F.col("id")]).groupBy("user_id").agg(
        F.sum(F.when(F.col("rank") == 1, amount)).alias("first"),
        F.sum(F.when(F.col("rank") == 2, amount)).alias("second"))
    buyers = orders.groupBy("user_id").agg(F.count("*").alias("n"), F.sum(amount).alias("spent")).join(
        heads, "user_id")
    later = F.col("n") > 2
    rest = F.col("spent") - F.col("first") - F.col("second")
    totals = buyers.agg(
        F.count("*").alias("n1"), F.sum("first").alias("r1"),
        F.count_if(F.col("n") > 1).alias("n2"), F.sum("second").alias("r2"),
        F.count_if(later).alias("n3"), F.sum(F.when(later, rest)).alias("r3"),
        F.coalesce(F.sum(F.when(later, F.col("n") - 2)), F.lit(0)).alias("orders3"))

    def row(position: str, orders: str, buyers: str, revenue: str):
        return F.struct(F.lit(position).alias("order_position"), F.col(orders).alias("orders"),
                        F.col(buyers).alias("buyers"),
                        F.coalesce(revenue, F.lit(0.0)).alias("revenue"))

    everything = sum((F.coalesce(name, F.lit(0.0)) for name in ("r2", "r3")), F.coalesce("r1", F.lit(0.0)))
    rows = totals.select(everything.alias("everything"), F.inline(F.array(
        row("first", "n1", "n1", "r1"), row("second", "n2", "n2", "r2"), row("later", "orders3", "n3", "r3"))))
    return rows.select("order_position", "orders", "buyers", "revenue",
                       F.try_divide("revenue", "buyers").alias("revenue_per_buyer"),
                       F.try_divide(100 * F.col("revenue"), "everything").alias("revenue_pct"))


def customer_profiles(users: DataFrame, products: DataFrame, browses: DataFrame, purchases: DataFrame,
                      segments: DataFrame) -> DataFrame:
    """One row per clean user: who they are, what they order and view, and their segment.

    Orders and views are added up per user before they are joined. Numbers are 0 and
    times, category and segment null where a user has none.
    """
    bought = purchases.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("spent"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))
    favourites = favourite_categories(purchases.select("user_id", "product_id"), products).select(
        "user_id", F.col("category_path").alias("favourite_category"))
    viewed = browses.groupBy("user_id", "product_id").agg(F.count("*").alias("views")).groupBy("user_id").agg(
        F.sum("views").alias("views"), F.count("*").alias("products_viewed"))
    joined = users.select(F.col("id").alias("user_id"), F.col("created_at").alias("registered_at"),
                          "gender", "age", "city")
    for part in (bought, favourites, viewed, segments.select("user_id", "user_segment")):
        joined = joined.join(part, "user_id", "left")
    return joined.fillna(0, ["orders", "units", "spent", "views", "products_viewed"]).select(
        "user_id", "gender", "age", "city", "registered_at", "orders", "units", "spent", "first_order_at",
        "last_order_at", "favourite_category", "views", "products_viewed", "user_segment")
