"""Shared building blocks of the named jobs: raw, clean and wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.cleaning import GUIDE_RULES, NOTEBOOK_RULES, PACKAGE_RULES
from shoplens.operators.features import hot_order_keys, wide_table, wide_table_events
from shoplens.session import apply_job_settings
from shoplens.sources.tables import SHOP_TABLES, drop_position, read_table

RULE_SETS = {"package": PACKAGE_RULES, "notebook": NOTEBOOK_RULES, "guide": GUIDE_RULES}


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with its row position, ready for file-order rules."""
    apply_job_settings(spark)
    return read_table(spark, data_dir, name)


def clean_table(spark: SparkSession, data_dir: str, name: str,
                rules: str = "package") -> DataFrame:
    """A table cleaned by one rule set; position columns removed."""
    return drop_position(RULE_SETS[rules][name](raw_table(spark, data_dir, name)))


def clean_tables(spark: SparkSession, data_dir: str, rules: str = "package") -> dict[str, DataFrame]:
    return {name: clean_table(spark, data_dir, name, rules) for name in SHOP_TABLES}


def hot_purchase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot buyers and products counted on the raw purchase scan (two columns)."""
    raw = read_table(spark, data_dir, "purchases", with_position=False)
    return hot_order_keys(raw.select("user_id", "product_id"))


def order_wide_table(spark: SparkSession, data_dir: str,
                     joined: tuple[str, ...] = ("users", "products", "browses")) -> DataFrame:
    """The order-grain wide table built lazily from the raw tables.

    ``joined`` names the tables whose columns are needed; others are not read.
    """
    t = {name: clean_table(spark, data_dir, name) if name in ("purchases", *joined) else None
         for name in SHOP_TABLES}
    return wide_table(t["purchases"], t["users"], t["products"], t["browses"],
                      hot_purchase_keys(spark, data_dir))


def events_wide_table(spark: SparkSession, data_dir: str, rules: str = "notebook",
                      with_ids: bool = False) -> DataFrame:
    """The order-by-matching-browse wide table under notebook or guide rules."""
    t = clean_tables(spark, data_dir, rules)
    return wide_table_events(t["purchases"], t["users"], t["products"], t["browses"],
                             with_ids=with_ids, hot=hot_purchase_keys(spark, data_dir))
