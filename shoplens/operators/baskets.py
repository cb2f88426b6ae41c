"""Products bought together: pairs counted over the baskets of each buyer and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_k_per_group
from shoplens.operators.skew import salted_left_join
from shoplens.session import checkpoint_dir

# A task pairs at most so many products of a basket with the basket's others.
BASKET_BLOCK = 256


def daily_baskets(purchases: DataFrame) -> DataFrame:
    """Distinct products that a buyer ordered on one calendar day, as written."""
    return (purchases.where(F.col("created_at").isNotNull())
            .select("user_id", F.to_date("created_at").alias("day"), "product_id").distinct())


def pair_counts(baskets: DataFrame) -> DataFrame:
    """(product_id, companion_id, together) of every two products in a basket, lower id first.

    A reseller's basket of thousands of products is dealt over many tasks, and pairs are
    added up in each before they are shuffled.
    """
    basket = ["user_id", "day"]
    sizes = baskets.groupBy(*basket).agg(F.count("*").alias("items")).where("items > 1")
    dealt = baskets.join(sizes, basket).withColumn(
        "blocks", F.ceil(F.col("items") / BASKET_BLOCK).cast("int"))
    lower = dealt.select(*basket, "product_id",
                         F.pmod(F.xxhash64("product_id"), "blocks").cast("int").alias("block"))
    higher = dealt.select(*basket, F.col("product_id").alias("companion_id"),
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return (lower.join(higher, [*basket, "block"]).where("product_id < companion_id")
            .groupBy("product_id", "companion_id").agg(F.count("*").alias("together")))


def bought_together(purchases: DataFrame, n: int = 5) -> DataFrame:
    """The n products most often in one basket with each product, ties to the lower id.

    ``confidence`` is the share of the product's baskets that hold the companion, ``lift``
    how much more that is than the companion's share of all baskets.
    """
    checkpoint_dir(purchases.sparkSession)
    baskets = daily_baskets(purchases).checkpoint()
    pairs = pair_counts(baskets)
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "together"))
    ranked = top_k_per_group(both, ["product_id"], n,
                             [F.col("together").desc(), F.col("companion_id").asc()])
    held = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    others = held.select(F.col("product_id").alias("_companion"), F.col("baskets").alias("_of_companion"))
    total = baskets.select("user_id", "day").distinct().agg(F.count("*").alias("_all"))  # one row
    joined = salted_left_join(ranked.join(held, "product_id"), others, "companion_id", "_companion",
                              "product_id").crossJoin(F.broadcast(total))
    confidence = F.col("together") / F.col("baskets")
    return joined.select("product_id", "rank", "companion_id", "together", confidence.alias("confidence"),
                         (confidence / (F.col("_of_companion") / F.col("_all"))).alias("lift"))
