"""Products for users who look around but never ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.heat import heat_order
from shoplens.operators.ranking import top_k, top_k_per_group
from shoplens.operators.skew import salted_left_join


def favourite_categories(views: DataFrame, listings: DataFrame) -> DataFrame:
    """(user_id, category_path): the category each user viewed most, ties to the first path.

    Views of products without a listing or category do not count; a user with no other
    views has a null category.
    """
    per_product = views.groupBy("user_id", "product_id").agg(F.count("*").alias("views"))
    paths = listings.select(F.col("id").alias("listing_id"), "category_path")
    counted = (salted_left_join(per_product, paths, "product_id", "listing_id", "user_id")
               .groupBy("user_id", "category_path").agg(F.sum("views").alias("views")))
    known = F.col("category_path").isNotNull()
    first = top_k_per_group(counted, ["user_id"], 1, [
        known.desc(), F.col("views").desc(), F.col("category_path").asc()])
    return first.select("user_id", "category_path")


def category_lists(heat: DataFrame, listings: DataFrame, n: int = 5) -> DataFrame:
    """Per category (and for null) n products: its own hottest, then the hottest of all others.

    Of the hottest 2n - 1 products overall at least n are left when a category's own, fewer
    than n, are taken out; so nothing more is needed to fill any list up.
    """
    paths = listings.select(F.col("id").alias("product_id"), "category_path")
    candidates = heat.where(F.col("heat").isNotNull()).select("product_id", "heat").join(
        paths, "product_id", "left")
    own = top_k_per_group(candidates.where(F.col("category_path").isNotNull()), ["category_path"], n,
                          heat_order())
    overall = top_k(candidates, 2 * n - 1, heat_order()).select(
        "product_id", "heat", F.col("category_path").alias("_path"))
    categories = paths.select("category_path").distinct().unionByName(
        heat.sparkSession.createDataFrame([(None,)], "category_path string")).distinct()
    others = categories.crossJoin(F.broadcast(overall)).where(
        ~F.coalesce(F.col("category_path") == F.col("_path"), F.lit(False)))
    filled = own.select("category_path", "product_id", "heat", F.lit(True).alias("from_favourite")
                        ).unionByName(others.select("category_path", "product_id", "heat",
                                                    F.lit(False).alias("from_favourite")))
    ranked = top_k_per_group(filled, ["category_path"], n, [F.desc("from_favourite"), *heat_order()])
    return ranked.groupBy("category_path").agg(F.sort_array(F.collect_list(
        F.struct("rank", "product_id", "from_favourite"))).alias("products"))


def cold_start_recommend(browses: DataFrame, purchases: DataFrame, listings: DataFrame, heat: DataFrame,
                         n: int = 5) -> DataFrame:
    """n products for every user with clean views but no order row.

    The list of a category is made once and handed to all users who like it best.
    """
    buyers = purchases.select("user_id").distinct()
    views = browses.select("user_id", "product_id").join(buyers, "user_id", "left_anti")
    # A leading mark keeps users without a category apart from those of an empty one.
    marked = F.coalesce(F.concat(F.lit("/"), "category_path"), F.lit("-"))
    favourites = favourite_categories(views, listings).select("user_id", marked.alias("_path"))
    lists = category_lists(heat, listings, n).select(marked.alias("_of"), "products")
    return salted_left_join(favourites, lists, "_path", "_of", "user_id").select(
        "user_id", F.inline("products")).select("user_id", "rank", "product_id", "from_favourite")
