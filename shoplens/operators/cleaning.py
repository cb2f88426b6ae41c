"""Cleaning rules for the raw shop tables.

Two primitives do the work: :func:`first_per_key` keeps each key's first record
in file order, and :func:`distinct_rows` drops rows repeated in every column.
Validity filters run after the dedupe, so an invalid first record removes its
key even when a later record would pass.

Three rule sets exist: the package rules (``clean_users`` ...), the notebook
rules (``*_notebook``) and the guide rules (``*_guide``). Values are never
trimmed or recased; NaN in a double column fails every numeric rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import ORDER_COLS, data_columns


def present(name: str) -> Column:
    """Non-null and, for doubles, not NaN."""
    return F.col(name).isNotNull() & ~F.isnan(F.col(name))


def first_per_key(df: DataFrame, keys: Sequence[str] = ("id",),
                  order: Sequence[str] = ORDER_COLS) -> DataFrame:
    """Keep the first row of each key by ``order`` (file order by default).

    One shuffle by key. Spark's group-limit optimisation keeps only the first
    row per key inside each map task before the exchange, so re-delivered
    records are dropped map-side where they sit close together.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("_pos_in_key", F.row_number().over(w))
              .where(F.col("_pos_in_key") == 1)
              .drop("_pos_in_key"))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal in every data column; null equals null, NaN equals NaN."""
    cols = list(cols) if cols is not None else data_columns(df)
    return df.dropDuplicates(cols)


# Columns that the notebook rules look at after the first record of each id is found. A
# table that lacks one of them skips the rule.
NOTEBOOK_CHECKS = {"users": ("age",), "products": ("price", "sales"), "browses": ("created_at",)}


def absent_columns(df: DataFrame, table: str) -> list[str]:
    """Columns of the table's notebook rule that it lacks."""
    return [c for c in NOTEBOOK_CHECKS.get(table, ()) if c not in df.columns]


def clean_users(users: DataFrame, min_age: int = 0, max_age: int = 120) -> DataFrame:
    """Package rule: first record per id, then gender and age present, age in range."""
    first = first_per_key(users, ["id"])
    return first.where(F.col("gender").isNotNull() & F.col("age").isNotNull()
                       & F.col("age").between(min_age, max_age))


def clean_users_notebook(users: DataFrame, min_age: int = 0, max_age: int = 100) -> DataFrame:
    """Notebook rule: first record per id, then age present and within 0..100."""
    first = first_per_key(users, ["id"])
    if absent_columns(users, "users"):
        return first
    return first.where(F.col("age").isNotNull() & F.col("age").between(min_age, max_age))


def clean_products(products: DataFrame) -> DataFrame:
    """Package rule: first record per id, then price > 0 and name and tags present."""
    first = first_per_key(products, ["id"])
    return first.where(present("price") & (F.col("price") > 0)
                       & F.col("name").isNotNull() & F.col("tags").isNotNull())


def clean_products_notebook(products: DataFrame) -> DataFrame:
    """Notebook rule: first record per id, then price > 0 and sales >= 0."""
    first = first_per_key(products, ["id"])
    if absent_columns(products, "products"):
        return first
    return first.where(present("price") & (F.col("price") > 0)
                       & F.col("sales").isNotNull() & (F.col("sales") >= 0))


def valid_browse(duration_rule: bool = True) -> Column:
    rule = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    if duration_rule:
        rule = rule & present("duration") & (F.col("duration") >= 0)
    return rule


def clean_browses(browses: DataFrame) -> DataFrame:
    """Package rule: both keys present and duration >= 0; repeated rows stay.

    A row-local filter, so it needs no shuffle and no state.
    """
    return browses.where(valid_browse())


def clean_browses_notebook(browses: DataFrame) -> DataFrame:
    """Notebook rule: keys and time present, then one row per fully equal group."""
    kept = browses.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    if not absent_columns(browses, "browses"):
        kept = kept.where(F.col("created_at").isNotNull())
    return distinct_rows(kept)


def valid_purchase() -> Column:
    return (present("total_amount") & (F.col("total_amount") >= 0)
            & F.col("quantity").isNotNull() & (F.col("quantity") > 0)
            & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Package rule: first record per id, then amount >= 0, quantity > 0, both keys."""
    return first_per_key(purchases, ["id"]).where(valid_purchase())


def clean_purchases_guide(purchases: DataFrame) -> DataFrame:
    """Guide rule: keys, amount and quantity present and positive; whole-row dedupe."""
    kept = purchases.where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        & present("total_amount") & (F.col("total_amount") > 0)
        & F.col("quantity").isNotNull() & (F.col("quantity") > 0))
    return distinct_rows(kept)


PACKAGE_RULES = {
    "users": clean_users,
    "products": clean_products,
    "browses": clean_browses,
    "purchases": clean_purchases,
}

NOTEBOOK_RULES = {
    "users": clean_users_notebook,
    "products": clean_products_notebook,
    "browses": clean_browses_notebook,
    "purchases": lambda df: df,
}

GUIDE_RULES = {
    "users": clean_users_notebook,
    "products": clean_products_notebook,
    "browses": clean_browses_notebook,
    "purchases": clean_purchases_guide,
}


def cleaning_audit(counts: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Rows before, after and removed per table, with the removed percentage.

    ``counts`` holds (table, raw, clean). Each side is counted by one global
    aggregate; the percent is 0 for an empty input.
    """
    parts = []
    for name, raw, clean in counts:
        before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
        after = clean.agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(before.crossJoin(after).select(F.lit(name).alias("table"),
                                                    "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    removed = F.col("rows_before") - F.col("rows_after")
    return out.select(
        "table", "rows_before", "rows_after", removed.alias("rows_removed"),
        F.when(F.col("rows_before") == 0, F.lit(0.0))
         .otherwise(removed * 100.0 / F.col("rows_before")).alias("removed_pct"))
