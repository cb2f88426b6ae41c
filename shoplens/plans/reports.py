"""Named report jobs over the order-grain wide table and raw purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import reports as rep
from shoplens.operators import visits
from shoplens.operators.skew import salted_left_join
from shoplens.plans.base import clean_table, order_wide_table
from shoplens.sources.tables import read_table


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per category path of the wide table."""
    return rep.category_counts(order_wide_table(spark, data_dir, ("products",)))


def category_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen category paths with the most orders."""
    return rep.category_top(order_wide_table(spark, data_dir, ("products",)), 15)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and percent share per category id."""
    return rep.category_share(order_wide_table(spark, data_dir, ("products",)))


def category_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category count, total orders, hottest and coldest category."""
    return rep.category_extremes(category_share(spark, data_dir))


def hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per observed hour of day."""
    return rep.hourly_orders(order_wide_table(spark, data_dir, ()))


def hourly_orders_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders for all 24 hours, zero where none."""
    return rep.hourly_orders_dense(hourly_orders(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour and its order count."""
    return rep.peak_hour(hourly_orders_dense(spark, data_dir))


def category_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten category paths with mean price and quantity."""
    return rep.category_cross(order_wide_table(spark, data_dir, ("products",)), 10)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue of clean orders per top-level category."""
    listings = clean_table(spark, data_dir, "products").select(
        F.col("id").alias("listing_id"), "category_l1")
    orders = salted_left_join(clean_table(spark, data_dir, "purchases"), listings,
                              "product_id", "listing_id", "id")
    return rep.category_revenue(orders)


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of quantity per category id."""
    return rep.category_pivot(order_wide_table(spark, data_dir, ("products",)))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of the wide table's numeric columns."""
    return rep.describe_numeric(order_wide_table(spark, data_dir), rep.NUMERIC_WIDE_COLUMNS)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for very large tables."""
    return rep.describe_numeric(order_wide_table(spark, data_dir), rep.NUMERIC_WIDE_COLUMNS,
                                exact=False)


def order_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows and the first and last order time."""
    return rep.order_time_span(read_table(spark, data_dir, "purchases", with_position=False))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers, products and pairs in raw orders."""
    return rep.distinct_counts(read_table(spark, data_dir, "purchases", with_position=False))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers, products and pairs in raw orders."""
    return rep.distinct_counts_approx(read_table(spark, data_dir, "purchases",
                                                 with_position=False))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per category path and month of the wide table."""
    return rep.category_monthly_sales(order_wide_table(spark, data_dir, ("products",)))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product over clean orders: buyers, repeat buyers and the repeat share."""
    return rep.repeat_buyers(clean_table(spark, data_dir, "purchases"))


def browse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user over clean page views, with the orders they led to."""
    return visits.browse_sessions(clean_table(spark, data_dir, "browses"),
                                  clean_table(spark, data_dir, "purchases"))
