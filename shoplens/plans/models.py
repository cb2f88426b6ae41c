"""Named model jobs: segmentation, heat, quantity forest and recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import forest as fr
from shoplens.operators import heat as ht
from shoplens.operators import recommend as rc
from shoplens.operators import rfm
from shoplens.plans.base import clean_table, order_wide_table
from shoplens.session import apply_job_settings, checkpoint_dir, layer_path
from shoplens.sources.layers import write_layer
from shoplens.sources.tables import read_table

log = logging.getLogger(__name__)


def _raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, "purchases", with_position=False)


# ---- segmentation ---------------------------------------------------------

def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency days, order rows and units per buyer over raw orders."""
    return rfm.rfm_metrics(_raw_purchases(spark, data_dir))


def rfm_metrics_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, clean order rows and money spent per buyer over guide-clean orders."""
    apply_job_settings(spark)
    clean = clean_table(spark, data_dir, "purchases", "guide")
    return rfm.rfm_metrics(clean, "total_amount", "double", fill_zero=False)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and mean, median and max of recency, frequency and units."""
    return rfm.rfm_summary(rfm_metrics(spark, data_dir))


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of recency, frequency and units per buyer."""
    m = rfm_metrics(spark, data_dir).where(F.col("recency").isNotNull())
    return rfm.standardize(m)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters on standardised RFM, best of ten seeded starts."""
    z = standardize_rfm(spark, data_dir)
    return rfm.kmeans_clusters(z, ["recency_z", "frequency_z", "monetary_z"], k=4, starts=10)


def segment_buyers(metrics: DataFrame, starts: int = 10) -> DataFrame:
    """Standardise, cluster and name the segments of an RFM table."""
    m = metrics.where(F.col("recency").isNotNull())
    z = rfm.standardize(m)
    clusters = rfm.kmeans_clusters(z, ["recency_z", "frequency_z", "monetary_z"], k=4,
                                   starts=starts)
    joined = m.join(clusters.select("user_id", "cluster"), "user_id")
    return rfm.label_clusters(joined).select("user_id", "recency", "frequency", "monetary",
                                             "cluster", "user_segment")


def rfm_segmentation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Segment every buyer over raw orders; write the table and the report of its segments."""
    seg = segment_buyers(rfm_metrics(spark, data_dir))
    path = layer_path(spark, "model_output", "rfm_segmentation", root=root, data_dir=data_dir)
    write_layer(seg, path)
    out = spark.read.parquet(path)
    write_layer(rfm.segment_report(out), f"{path}_report")
    return out


def rfm_segmentation_guide(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Segment buyers by recency, frequency and spend over guide-clean orders."""
    seg = segment_buyers(rfm_metrics_spend(spark, data_dir))
    path = layer_path(spark, "model_output", "rfm_segmentation_guide", root=root, data_dir=data_dir)
    write_layer(seg, path)
    return spark.read.parquet(path)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and mean RFM of each segment."""
    return rfm.segment_report(rfm_segmentation(spark, data_dir))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per segment and category path with in-segment shares."""
    return rfm.segment_category_mix(order_wide_table(spark, data_dir, ("products",)),
                                    rfm_segmentation(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most ordered (clean orders) by each buyer segment."""
    return rfm.segment_top_products(clean_table(spark, data_dir, "purchases"),
                                    rfm_segmentation(spark, data_dir), 5)


# ---- product heat -----------------------------------------------------------

HEAT_TABLES = ("products", "browses")


def product_heat(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every ordered product ranked by the package heat score; the ranking is written."""
    ranked = ht.product_heat(order_wide_table(spark, data_dir, HEAT_TABLES))
    path = layer_path(spark, "model_output", "product_heat", root=root, data_dir=data_dir)
    write_layer(ranked.orderBy("rank"), path)
    return spark.read.parquet(path)


def product_heat_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest products."""
    return ht.product_heat_top(order_wide_table(spark, data_dir, HEAT_TABLES), 10)


def product_heat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook heat: top ten by rows, units and revenue at order-by-browse grain."""
    return ht.product_heat_revenue(clean_table(spark, data_dir, "purchases", "notebook"),
                                   clean_table(spark, data_dir, "browses", "notebook"), 10)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hottest products of each category path."""
    heat = ht.product_heat_scores(order_wide_table(spark, data_dir, HEAT_TABLES))
    return ht.top_products_per_category(heat, clean_table(spark, data_dir, "products"), 3)


# ---- quantity forest --------------------------------------------------------

def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable ten percent sample of eligible wide orders with filled features."""
    return fr.training_features(order_wide_table(spark, data_dir))


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size repeatable ten percent sample of clean orders."""
    from shoplens.functions.sampling import exact_sample
    return exact_sample(clean_table(spark, data_dir, "purchases"), 0.1, fr.SAMPLE_SEED, "id")


def _checkpointed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return training_features(spark, data_dir).checkpoint(eager=True)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint repeatable 80/20 split of the training sample."""
    return fr.train_test_split(_checkpointed_features(spark, data_dir))


def _fit_and_hold_out(features: DataFrame):
    return fr.forest_holdout(features, fr.train_test_split(features))


def _holdout(spark: SparkSession, data_dir: str):
    return _fit_and_hold_out(_checkpointed_features(spark, data_dir))


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quantity predictions of the seeded 100-tree forest."""
    preds, _ = _holdout(spark, data_dir)
    return preds


def forest_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook forest on hour and price, scored on its own rows."""
    preds, _ = fr.forest_in_sample(order_wide_table(spark, data_dir))
    return preds


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, MAE and MSE of the held-out predictions."""
    preds, _ = _holdout(spark, data_dir)
    return fr.regression_metrics(preds)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature of the held-out forest."""
    _, model = _holdout(spark, data_dir)
    return fr.feature_importance(model, fr.FOREST_FEATURES, spark)


SALES_COLUMNS = ("order_id", "product_id", "quantity", "price", "avg_duration", "order_hour", "age", "gender")


def sales_prediction(spark: SparkSession, data_dir: str, wide: DataFrame | None = None) -> DataFrame:
    """Heat top ten, then the forest's metrics and importances, as one report table.

    Rows: section ('heat_top10', 'metric', 'importance'), name, value. ``wide`` is the
    order-grain wide table if it has been written already; otherwise it is built once.
    """
    checkpoint_dir(spark)
    if wide is None:
        wide = order_wide_table(spark, data_dir).select(*SALES_COLUMNS).checkpoint()
    top = ht.product_heat_top(wide, 10)
    preds, model = _fit_and_hold_out(fr.training_features(wide).checkpoint())
    metrics = fr.regression_metrics(preds)
    imp = fr.feature_importance(model, fr.FOREST_FEATURES, spark)
    parts = [
        top.select(F.lit("heat_top10").alias("section"),
                   F.col("product_id").cast("string").alias("name"), F.col("heat").alias("value"),
                   F.col("rank").alias("position")),
        metrics.select(F.lit("metric").alias("section"), F.explode(F.array(
            *[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in ("r2", "mae", "mse")]
        )).alias("m")).select("section", "m.name", "m.value", F.lit(None).cast("int").alias("position")),
        imp.select(F.lit("importance").alias("section"), F.col("feature").alias("name"),
                   F.col("importance").alias("value"), F.lit(None).cast("int").alias("position")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- recommendations --------------------------------------------------------

COHORT_SIZE = 2000


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 buyers with the most raw order rows."""
    return rc.active_users(_raw_purchases(spark, data_dir), COHORT_SIZE)


def _cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_purchases(spark, data_dir)
    return rc.in_cohort(raw, rc.active_users(raw, COHORT_SIZE))


def interactions_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per buyer and product over raw orders."""
    return rc.interactions_count(_raw_purchases(spark, data_dir))


def interactions_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity per buyer and product over raw orders."""
    return rc.interactions_quantity(_raw_purchases(spark, data_dir))


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and density of the cohort's interaction matrix."""
    return rc.interaction_stats(_cohort_rows(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every two cohort buyers sharing a product."""
    return rc.pair_similarity(rc.interactions_count(_cohort_rows(spark, data_dir)))


def neighbors_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second to sixth most similar cohort buyers of each cohort buyer."""
    return rc.rank_neighbors(user_similarity(spark, data_dir), k=5, offset=1)


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar buyers of every buyer by mean-quantity vectors, all buyers."""
    return rc.top_neighbors(interactions_quantity(spark, data_dir), k=5)


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unowned products per cohort buyer from the five nearest cohort buyers."""
    rows = _cohort_rows(spark, data_dir)
    nb = rc.rank_neighbors(rc.pair_similarity(rc.interactions_count(rows)), k=5, offset=0)
    return rc.recommend_from_neighbors(nb, rows, 5, exclude_owned=True)


def _collaborative(spark: SparkSession, data_dir: str, target: int | None = None) -> DataFrame:
    rows = _cohort_rows(spark, data_dir)
    sim = rc.pair_similarity(rc.interactions_count(rows))
    if target is not None:
        # Only the target's similarities are needed; the filter reaches the
        # left side of the self-join, so no other user's pairs are formed.
        sim = sim.where(F.col("user_id") == F.lit(target))
    nb = rc.rank_neighbors(sim, k=5, offset=1)
    return rc.recommend_from_neighbors(nb, rows, 5, exclude_owned=True)


def collaborative_recommend(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Five unowned products for each cohort buyer from neighbours ranked 2 to 6.

    Writes the recommendations keyed by user_id, and beside them the interaction
    matrix's users, products, non-zero cells and density.
    """
    recs = _collaborative(spark, data_dir)
    path = layer_path(spark, "model_output", "recommendations", root=root, data_dir=data_dir)
    write_layer(interaction_stats(spark, data_dir), f"{path}_matrix")
    write_layer(recs, path)
    return spark.read.parquet(path)


def recommend_for_user(spark: SparkSession, data_dir: str, target_user_id: int | None = None,
                       root: str | None = None) -> DataFrame:
    """The package recommendation of one buyer, by default the lowest cohort user id.

    A buyer outside the cohort, or without candidates, gets no rows and a
    logged message; a CSV ``recommend_user_<id>.csv`` is written when rows exist.
    """
    raw = _raw_purchases(spark, data_dir)
    cohort = rc.active_users(raw, COHORT_SIZE)
    if target_user_id is None:
        first = cohort.agg(F.min("user_id")).first()[0]
        target_user_id = first
    if target_user_id is None:
        log.warning("no active users; nothing to recommend")
        return spark.createDataFrame([], "rank int, product_id bigint, recommend_score bigint")
    recs = (_collaborative(spark, data_dir, int(target_user_id))
            .where(F.col("user_id") == F.lit(target_user_id))
            .select("rank", "product_id", "recommend_score"))
    found = recs.collect()  # five rows at most
    recs = spark.createDataFrame(found, recs.schema)
    if not found:
        log.warning("user %s is not an active user; no recommendation", target_user_id)
        return recs
    path = layer_path(spark, "model_output", f"recommend_user_{target_user_id}.csv", root=root, data_dir=data_dir)
    recs.write.mode("overwrite").option("header", True).csv(path)
    return recs


def recommend_popular(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Notebook recommender: top five products of each buyer's five neighbours, owned kept."""
    raw = _raw_purchases(spark, data_dir)
    nb = rc.top_neighbors(rc.interactions_quantity(raw), k=5)
    recs = rc.recommend_from_neighbors(nb, raw, 5, exclude_owned=False)
    path = layer_path(spark, "model_output", "recommendations_popular", root=root, data_dir=data_dir)
    write_layer(recs, path)
    return spark.read.parquet(path)


def browse_to_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views, viewers, orders, buyers and the viewer-to-buyer share."""
    b = clean_table(spark, data_dir, "browses")
    p = clean_table(spark, data_dir, "purchases")
    bv = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"),
                                     F.count_distinct("user_id").alias("viewers"))
    po = p.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"),
                                     F.count_distinct("user_id").alias("buyers"))
    # Both sides are reduced to distinct (product, user) pairs before the join.
    both = (b.select("product_id", "user_id").distinct()
            .join(p.select("product_id", "user_id").distinct(), ["product_id", "user_id"])
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("viewer_buyers")))
    out = bv.join(po, "product_id", "full").join(both, "product_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "product_id", F.coalesce("views", zero).alias("views"),
        F.coalesce("viewers", zero).alias("viewers"), F.coalesce("orders", zero).alias("orders"),
        F.coalesce("buyers", zero).alias("buyers"),
        F.coalesce("viewer_buyers", zero).alias("viewer_buyers"),
        F.when(F.coalesce("viewers", zero) > 0,
               F.coalesce("viewer_buyers", zero) / F.col("viewers")).alias("conversion"))
