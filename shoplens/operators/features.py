"""Wide feature tables.

``wide_table`` is the order-grain table: exactly one row per clean purchase,
with time parts, the buyer's profile, the product's listing and the pair's
browse statistics. ``wide_table_events`` is the notebook grain: one row per
purchase and matching browse.

The facts stay on the left of every join. Buyer and product joins are
salted for hot keys (:mod:`shoplens.operators.skew`): a best seller's or a
busy account's orders spread over many tasks, and only that key's single
dimension row is copied. Browse statistics are aggregated before the join
(map-side partial aggregation), so the hot product's tenth of all views never
crosses the network row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timefeatures import add_time_parts
from shoplens.operators.skew import hot_keys, many_to_many_left_join, salted_left_join

WIDE_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "total_amount", "status",
    "created_at", "order_hour", "order_weekday", "order_month", "order_date",
    "gender", "age", "city", "tags_user", "name", "category_id", "category_path",
    "price", "sales", "tags_prod", "browse_count", "avg_duration",
]


def hot_order_keys(orders: DataFrame, hot_share: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """(hot buyers and products, hot buyer-product pairs) of the orders.

    The first table serves the buyer and product joins (``_key_col`` names the
    column), the second the browse statistics join on the pair.
    """
    n = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = orders.select("user_id", "product_id", pair_key("user_id", "product_id"))
    return (hot_keys(keyed, ["user_id", "product_id"], hot_share, n),
            hot_keys(keyed, ["_pair"], hot_share, n))


def pair_key(user: str, product: str, name: str = "_pair"):
    """(buyer, product) as one join key; null when either part is missing."""
    return F.when(F.col(user).isNotNull() & F.col(product).isNotNull(),
                  F.struct(F.col(user).alias("u"), F.col(product).alias("p"))).alias(name)


def browse_stats(clean_browses: DataFrame) -> DataFrame:
    """Browse count and mean dwell time per (user_id, product_id); time is ignored."""
    return (clean_browses.groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("browse_count"),
                 F.avg("duration").alias("avg_duration")))


def wide_table(purchases: DataFrame, users: DataFrame | None, products: DataFrame | None,
               browses: DataFrame | None, hot: tuple[DataFrame, DataFrame] | None = None
               ) -> DataFrame:
    """Order-grain wide table from clean tables; row count = clean purchases.

    No join adds or drops orders, so a table given as None is left out together
    with its columns: a report pays only for the tables it reads.

    ``hot`` (the pair of tables from :func:`hot_order_keys`) may come from a cheaper source than
    the clean orders, such as the raw purchase scan: it only sizes the salting.
    """
    orders = add_time_parts(
        purchases.select(F.col("id").alias("order_id"), "user_id", "product_id",
                         "quantity", "total_amount", "status", "created_at"),
        "created_at", "order")
    hot_cols, hot_pairs = hot if hot is not None else hot_order_keys(orders)
    wide = orders
    if users is not None:
        user_dim = users.select(F.col("id").alias("_user_key"), "gender", "age", "city",
                                F.col("tags").alias("tags_user"))
        wide = salted_left_join(wide, user_dim, "user_id", "_user_key", "order_id", hot_cols)
    if products is not None:
        product_dim = products.select(F.col("id").alias("_product_key"), "name",
                                      "category_id", "category_path", "price", "sales",
                                      F.col("tags").alias("tags_prod"))
        wide = salted_left_join(wide, product_dim, "product_id", "_product_key", "order_id",
                                hot_cols)
    if browses is not None:
        # Joined on the (buyer, product) pair, salted like the dimensions in case one
        # busy account keeps buying the best seller.
        stats = browse_stats(browses).withColumnsRenamed(
            {"user_id": "_bs_user", "product_id": "_bs_product"})
        stats = stats.withColumn("_bs_pair", pair_key("_bs_user", "_bs_product", "_bs_pair"))
        wide = wide.withColumn("_pair", pair_key("user_id", "product_id"))
        wide = salted_left_join(wide, stats, "_pair", "_bs_pair", "order_id", hot_pairs)
    return wide.select(*[c for c in WIDE_COLUMNS if c in wide.columns])


EVENTS_COLUMNS = [
    "user_id", "product_id", "quantity", "total_amount", "status", "created_at",
    "order_hour", "order_month", "gender", "age", "city", "user_tags", "registered_at",
    "name", "category_id", "category_path", "category_l1", "price", "sales",
    "product_tags", "listed_at", "duration", "browse_time", "browse_hour",
]


def _those_present(df: DataFrame, **names: str) -> list[Column]:
    """The columns that ``df`` has, each under its new name."""
    return [F.col(old).alias(new) for old, new in names.items() if old in df.columns]


def wide_table_events(purchases: DataFrame, users: DataFrame, products: DataFrame,
                      browses: DataFrame, with_ids: bool = False,
                      hot: DataFrame | None = None) -> DataFrame:
    """Notebook grain: one row per purchase row and matching browse.

    A purchase without a matching browse gives one row with null browse
    columns; null keys never match. With ``with_ids`` the purchase id
    (``order_id``) and matched browse id (``browse_id``) lead the columns. Columns that
    a clean table lacks, other than ids, are left out.

    The browse join multiplies rows per (user, product) pair. Both sides are
    shuffled on the pair, and pairs that join into very many rows are cut into cells.
    """
    orders = purchases.select(F.col("id").alias("order_id"), "user_id", "product_id", *_those_present(
        purchases, quantity="quantity", total_amount="total_amount", status="status",
        created_at="created_at"))
    if "created_at" in orders.columns:
        orders = add_time_parts(orders, "created_at", "order", ("hour", "month"))
    user_dim = users.select(F.col("id").alias("_user_key"), *_those_present(
        users, gender="gender", age="age", city="city", tags="user_tags", created_at="registered_at"))
    product_dim = products.select(F.col("id").alias("_product_key"), *_those_present(
        products, name="name", category_id="category_id", category_path="category_path",
        category_l1="category_l1", price="price", sales="sales", tags="product_tags",
        listed_at="listed_at"))
    events = browses.select(
        F.col("id").alias("browse_id"), F.col("user_id").alias("_b_user"),
        F.col("product_id").alias("_b_product"),
        *_those_present(browses, duration="duration", created_at="browse_time"))
    if "browse_time" in events.columns:
        events = add_time_parts(events, "browse_time", "browse", ("hour",))
    keyed = orders.withColumn("_pair", pair_key("user_id", "product_id"))
    hot_cols, _ = hot if hot is not None else hot_order_keys(orders)
    wide = salted_left_join(keyed, user_dim, "user_id", "_user_key", "order_id", hot_cols)
    wide = salted_left_join(wide, product_dim, "product_id", "_product_key", "order_id",
                            hot_cols)
    wide = many_to_many_left_join(
        wide, events.withColumn("_b_pair", pair_key("_b_user", "_b_product", "_b_pair")),
        "_pair", "_b_pair", "order_id", "browse_id")
    cols = (["order_id", "browse_id"] if with_ids else []) + EVENTS_COLUMNS
    return wide.select(*[c for c in cols if c in wide.columns])
