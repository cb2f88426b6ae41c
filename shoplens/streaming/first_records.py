"""Keep-the-first-record merges for data arriving in batches.

The stored state is every id seen so far with its first delivered record and
whether that record passed the cleaning rule. A batch contributes only ids
never seen before (first record within the batch by file order); a later
record never replaces or revives an id. The clean table is the valid part of
the state. Batches are merged through :class:`BatchStore`, so merging the
same batch again changes nothing and a restart resumes after the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import first_per_key
from shoplens.sources.tables import ORDER_COLS, data_columns
from shoplens.streaming.batch_store import BatchStore


def _ddl(df: DataFrame, cols: list[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols)


def merge_first_records(store: BatchStore, batch: DataFrame, batch_id: int,
                        rule: Callable[[], Column], key: str = "id") -> None:
    """Merge one batch (with position columns) into the store of first records."""
    if store.is_committed(batch_id):
        return
    cols = data_columns(batch)
    first = first_per_key(batch, [key], ORDER_COLS).select(*cols)
    seen = store.read("state", _ddl(batch, cols) + ", _valid boolean").select(key)
    fresh = first.join(seen, key, "left_anti").withColumn("_valid", F.coalesce(rule(), F.lit(False)))
    store.write(batch_id, {"state": fresh})


def clean_state(store: BatchStore, schema_df: DataFrame) -> DataFrame:
    """The stored clean table: first records that passed the rule."""
    cols = data_columns(schema_df)
    return store.read("state", _ddl(schema_df, cols) + ", _valid boolean") \
                .where(F.col("_valid")).select(*cols)
