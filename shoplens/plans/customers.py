"""Named jobs on customers over time: profiles, returning buyers, and features as of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import customers, history
from shoplens.plans.base import clean_table, clean_tables
from shoplens.plans.models import rfm_segmentation
from shoplens.session import layer_path
from shoplens.sources.layers import write_layer
from shoplens.sources.tables import read_table


def repeat_visit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of buyers' first, second and later orders, to see what returning buyers are worth."""
    return customers.repeat_visit_revenue(clean_table(spark, data_dir, "purchases"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with what was known when it was placed, to train models without hindsight."""
    raw = [read_table(spark, data_dir, name, with_position=False) for name in ("purchases", "browses")]
    return history.point_in_time_features(clean_table(spark, data_dir, "purchases"),
                                          clean_table(spark, data_dir, "browses"), history.busy_keys(*raw))


def customer_profile_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one profile per user from all four tables, with the user's value segment."""
    profiles = customers.customer_profiles(**clean_tables(spark, data_dir),
                                           segments=rfm_segmentation(spark, data_dir, root))
    path = layer_path(spark, "model_output", "customer_profiles", root=root, data_dir=data_dir)
    write_layer(profiles, path)
    return spark.read.parquet(path)
