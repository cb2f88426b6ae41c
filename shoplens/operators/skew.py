"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a best seller or a
very busy account could leave one task with a third of the fact table. The
fact's keys are counted first (a map-side pre-aggregated count); keys above
``hot_share`` of all rows are hot, at most ``1 / hot_share`` of them. Each hot
key gets as many salts as its rows fill average partitions. A fact row's salt
is a hash of its row id, so a retried task computes the same salt; the hot
keys' dimension rows (one per key) are copied once per salt. One shuffle join
on (key, salt) then spreads every hot key over many tasks, while cold keys
keep salt 0 and join as usual. Rows without a key match nothing and are dealt
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def hot_keys(fact: DataFrame, keys: list[str], hot_share: float, partitions: int,
             max_salts: int = 4096) -> DataFrame:
    """(_key_col, _hot_key, _salts): per key column, keys above ``hot_share`` of the rows.

    One aggregate pass counts every key column at once; each column has at most
    ``1 / hot_share`` hot keys.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("c"), F.col(k).alias("v"))
                                for k in keys]))
    counts = (fact.select(pairs.alias("_p")).where(F.col("_p.v").isNotNull())
              .groupBy(F.col("_p.c").alias("_key_col"), F.col("_p.v").alias("_hot_key"))
              .agg(F.count(F.lit(1)).alias("_n")))
    total = fact.agg(F.count(F.lit(1)).alias("_total"))
    salts = F.least(F.lit(max_salts),
                    F.ceil(F.col("_n") * F.lit(partitions) / F.col("_total")).cast("int"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("_n") > F.col("_total") * F.lit(hot_share))
            .select("_key_col", "_hot_key", F.greatest(salts, F.lit(1)).alias("_salts")))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame's result."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcastable(df: DataFrame) -> bool:
    """True when the size estimate is within the session's broadcast threshold."""
    # The session's typed setting, whatever unit it was written in.
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return 0 < estimated_bytes(df) <= limit


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                     row_id: str, hot: DataFrame | None = None, hot_share: float = 0.001,
                     partitions: int | None = None, force: bool = False) -> DataFrame:
    """``fact LEFT JOIN dim ON fact_key = dim_key`` with hot keys salted.

    With one row per key in ``dim`` (a cleaned dimension) the copied hot rows
    number at most ``max_salts / hot_share``; ``row_id`` is a
    deterministic fact column (such as the order id) that picks the salt.
    ``hot`` may be computed once upstream by :func:`hot_keys` (joins that keep
    every fact row keep the hot keys too). Column names of the two sides must
    differ. A dimension whose size estimate fits the broadcast threshold is
    joined plainly: Spark broadcasts it, and a broadcast join keeps hot keys in
    the fact's own tasks anyway (``force`` salts regardless).
    """
    if not force and broadcastable(dim):
        return fact.join(dim, F.col(fact_key) == F.col(dim_key), "left")
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot is None:
        hot = hot_keys(fact, [fact_key], hot_share, n)
    hot = F.broadcast(hot.where(F.col("_key_col") == F.lit(fact_key))
                      .select("_hot_key", "_salts"))
    salted_fact = (fact.join(hot, F.col(fact_key) == F.col("_hot_key"), "left")
                   .withColumn("_salt", F.when(
                       F.col("_salts").isNotNull() | F.col(fact_key).isNull(),
                       F.pmod(F.xxhash64(F.col(row_id)), F.coalesce("_salts", F.lit(n)))
                       .cast("int")).otherwise(F.lit(0)))
                   .drop("_hot_key", "_salts"))
    salted_dim = (dim.join(hot, F.col(dim_key) == F.col("_hot_key"), "left")
                  .withColumn("_dim_salt", F.explode(F.when(
                      F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_hot_key", "_salts"))
    joined = salted_fact.join(salted_dim, (F.col(fact_key) == F.col(dim_key))
                              & (F.col("_salt") == F.col("_dim_salt")), "left")
    return joined.drop("_salt", "_dim_salt")


# Joined rows of one key that a single task may make.
CELL_ROWS = 1_000_000


def heavy_pairs(fact: DataFrame, events: DataFrame, fact_key: str, event_key: str,
                cell_rows: int = CELL_ROWS) -> DataFrame:
    """(_heavy_key, _fact_cells, _event_cells): keys that join into more than ``cell_rows`` rows.

    Their joined rows form a grid of fact rows by events. It is cut along both sides, so
    that either is copied about as often; the keys are few, as each fills a whole cell.
    """
    facts = (fact.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("_heavy_key"))
             .agg(F.count(F.lit(1)).alias("_facts")))
    seen = (events.where(F.col(event_key).isNotNull()).groupBy(F.col(event_key).alias("_seen_key"))
            .agg(F.count(F.lit(1)).alias("_events")))
    cells = F.col("_facts") * F.coalesce("_events", F.lit(1)) / F.lit(cell_rows)
    fact_cells = F.ceil(F.sqrt(cells * F.col("_facts") / F.coalesce("_events", F.lit(1)))).cast("int")
    return (facts.join(seen, F.col("_heavy_key") == F.col("_seen_key"), "left").where(cells > 1)
            .select("_heavy_key", fact_cells.alias("_fact_cells"),
                    F.ceil(cells / fact_cells).cast("int").alias("_event_cells")))


def many_to_many_left_join(fact: DataFrame, events: DataFrame, fact_key: str, event_key: str,
                           fact_id: str, event_id: str, cell_rows: int = CELL_ROWS,
                           force: bool = False) -> DataFrame:
    """``fact LEFT JOIN events ON fact_key = event_key`` where a key may repeat on both sides.

    A key with few rows on each side can still join into most of the result. The rows of
    such keys are dealt into cells by hashes of the two ids, and each cell is joined on its own.
    """
    if not force and broadcastable(events):
        return fact.join(events, F.col(fact_key) == F.col(event_key), "left")
    checkpoint_dir(fact.sparkSession)
    heavy = F.broadcast(heavy_pairs(fact.select(fact_key), events.select(event_key),
                                    fact_key, event_key, cell_rows).checkpoint())

    def cell(row_id: str, count: str | Column):
        return F.coalesce(F.pmod(F.xxhash64(row_id), count), F.lit(0)).cast("int")

    def copies(count: str):
        return F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(1)) - 1))

    # Rows without a key match nothing and are dealt over all tasks.
    dealt_facts = (fact.join(heavy, F.col(fact_key) == F.col("_heavy_key"), "left")
                   .withColumn("_row", F.when(F.col(fact_key).isNull(), cell(fact_id, F.lit(4096)))
                               .otherwise(cell(fact_id, "_fact_cells")))
                   .withColumn("_is_copied", F.coalesce(F.col("_event_cells") > 1, F.lit(False)))
                   .withColumn("_column", copies("_event_cells"))
                   .drop("_heavy_key", "_fact_cells", "_event_cells"))
    dealt_events = (events.where(F.col(event_key).isNotNull())
                    .join(heavy, F.col(event_key) == F.col("_heavy_key"), "left")
                    .withColumn("_event_column", cell(event_id, "_event_cells"))
                    .withColumn("_event_row", copies("_fact_cells"))
                    .drop("_heavy_key", "_fact_cells", "_event_cells"))
    joined = dealt_facts.join(dealt_events, (F.col(fact_key) == F.col(event_key))
                              & (F.col("_row") == F.col("_event_row"))
                              & (F.col("_column") == F.col("_event_column")), "left")
    # A copied row has its matches in some cells; an empty cell adds no row.
    return joined.where(~F.col("_is_copied") | F.col(event_key).isNotNull()).drop(
        "_row", "_column", "_event_row", "_event_column", "_is_copied")
