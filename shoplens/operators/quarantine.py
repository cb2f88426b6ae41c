"""Raw records that cleaning removes, each with the first reason that applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import present
from shoplens.sources.tables import ORDER_COLS

# Per table: the columns that must hold a value, and what these values must satisfy.
CHECKS: dict[str, tuple[list[str], str]] = {
    "users": (["gender", "age"], "age between 0 and 120"),
    "products": (["price", "name", "tags"], "price > 0"),
    "browses": (["user_id", "product_id", "duration"], "duration >= 0"),
    "purchases": (["user_id", "product_id", "quantity", "total_amount"],
                  "quantity > 0 and total_amount >= 0"),
}


def removed_records(raw: DataFrame, table: str) -> DataFrame:
    """The rows that package cleaning removes from a raw table, with ``reason``.

    repeated_id: not the first record of its id in file order (browses may repeat);
    missing_value: null or NaN where a rule looks; invalid_value: out of range.
    """
    needed, valid = CHECKS[table]
    doubles = {name for name, kind in raw.dtypes if kind == "double"}
    missing = F.lit(False)
    for name in needed:
        missing = missing | ~(present(name) if name in doubles else F.col(name).isNotNull())
    reason: Column = F.when(missing, "missing_value").when(~F.expr(valid), "invalid_value")
    if table != "browses":
        place = F.row_number().over(Window.partitionBy("id").orderBy(*ORDER_COLS))
        raw = raw.withColumn("_place", place)
        reason = F.when(F.col("_place") > 1, "repeated_id").otherwise(reason)
    return raw.withColumn("reason", reason).where("reason is not null").drop("_place", *ORDER_COLS)
