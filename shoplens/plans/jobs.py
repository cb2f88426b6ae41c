"""Pipeline entry points and smaller named jobs.

``report_job`` builds the wide table once (written to the feature layer, which
cuts its lineage) and computes every report from it. ``model_job`` runs the
three models in order and stops at the first failure. ``full_run`` runs
cleaning, features, reports and models in one session and reports status and
seconds per stage: a preprocessing failure stops the run, a report or model
failure does not.
"""

from __future__ import annotations

import logging
import time
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import reports as rep
from shoplens.operators import tags as tg
from shoplens.operators.cleaning import clean_users_notebook
from shoplens.operators.features import browse_stats as browse_stats_op
from shoplens.plans import cleaning, features, models
from shoplens.plans.base import clean_table, raw_table
from shoplens.plans.tags import segmented_items
from shoplens.session import apply_job_settings, layer_path
from shoplens.sources.csv_export import read_csv_export, write_csv_with_bom
from shoplens.sources.layers import write_layer
from shoplens.sources.tables import SHOP_SCHEMAS, drop_position

log = logging.getLogger(__name__)

STATUS_SCHEMA = "stage string, status string, seconds double, rows bigint, error string"


def browse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse count and mean dwell time per user and product over clean browses."""
    return browse_stats_op(clean_table(spark, data_dir, "browses"))


def clean_export_bom(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Notebook-clean users written as BOM-prefixed CSV, returned as read back."""
    users = drop_position(clean_users_notebook(raw_table(spark, data_dir, "users")))
    path = layer_path(spark, "export", "clean_users.csv", root=root, data_dir=data_dir)
    write_csv_with_bom(users, path)
    return read_csv_export(spark, path, SHOP_SCHEMAS["users"])


def _tag_terms(wide: DataFrame, dictionary_dir: str) -> DataFrame:
    items = tg.distinct_items(wide.where(F.col("tags_prod").isNotNull())
                              .select(F.col("tags_prod").alias("tags")).distinct())
    return tg.tag_term_weights(wide, segmented_items(wide.sparkSession, dictionary_dir, items), 100)


# Reports of a wide order table: the columns each one needs, and how it is made from the
# table and the folder of the tag dictionary.
REPORTS = {
    "describe_numeric": ((), lambda wide, words: rep.describe_numeric(wide)),
    "category_top": (("category_path",), lambda wide, words: rep.category_top(wide, 15)),
    "hourly_orders_dense": (("order_hour",), lambda wide, words: rep.hourly_orders_dense(
        rep.hourly_orders(wide))),
    "peak_hour": (("order_hour",), lambda wide, words: rep.peak_hour(
        rep.hourly_orders_dense(rep.hourly_orders(wide)))),
    "category_cross": (("category_path", "price", "quantity"),
                       lambda wide, words: rep.category_cross(wide, 10)),
    "tag_term_weights": (("tags_prod",), _tag_terms),
}


def write_reports(wide: DataFrame, dictionary_dir: str, folder: str) -> DataFrame:
    """Write every report whose columns ``wide`` has; returns (report, rows, path)."""
    spark, rows = wide.sparkSession, []
    for name, (needs, make) in REPORTS.items():
        if set(needs) <= set(wide.columns):
            path = write_layer(make(wide, dictionary_dir), f"{folder}/{name}")
            rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, rows bigint, path string")


def report_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every report table of the wide order table; returns (report, rows, path)."""
    apply_job_settings(spark)
    wide = features.feature_job(spark, data_dir, root=root)
    return write_reports(wide, data_dir, layer_path(spark, "reports", root=root, data_dir=data_dir))


def _run_stage(name: str, fn) -> tuple:
    start = time.time()
    try:
        result = fn()
        n = result.count() if isinstance(result, DataFrame) else None
        return (name, "ok", time.time() - start, n, None)
    except Exception as exc:
        log.error("stage %s failed: %s", name, exc)
        return (name, "failed", time.time() - start, None,
                "".join(traceback.format_exception_only(type(exc), exc)).strip())


def model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation, sales prediction and recommendation in order; stops at a failure."""
    apply_job_settings(spark)
    stages = [("rfm_segmentation", lambda: models.rfm_segmentation(spark, data_dir)),
              ("sales_prediction", lambda: models.sales_prediction(spark, data_dir)),
              ("collaborative_recommend", lambda: models.collaborative_recommend(spark, data_dir))]
    rows = []
    for name, fn in stages:
        rows.append(_run_stage(name, fn))
        if rows[-1][1] != "ok":
            break
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def full_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cleaning, features, reports and models in one session; status and seconds per stage.

    The raw tables are cleaned once; the wide table is made from the clean layer, and
    the reports and the sales forest read it as written. Without a clean layer or wide
    table the run ends; the later stages do not depend on each other.
    """
    apply_job_settings(spark)
    written = {}

    def build_features() -> DataFrame:
        written["wide"] = features.resume_feature_job(spark, data_dir, root)
        return written["wide"]

    def report() -> DataFrame:
        return write_reports(written["wide"], data_dir,
                             layer_path(spark, "reports", root=root, data_dir=data_dir))

    rows = []
    for name, fn in [("cleaning", lambda: cleaning.cleaning_job(spark, data_dir, root)),
                     ("features", build_features)]:
        rows.append(_run_stage(name, fn))
        if rows[-1][1] != "ok":
            return spark.createDataFrame(rows, STATUS_SCHEMA)
    for name, fn in [
            ("reports", report),
            ("rfm_segmentation", lambda: models.rfm_segmentation(spark, data_dir, root)),
            ("sales_prediction", lambda: models.sales_prediction(spark, data_dir, written["wide"])),
            ("collaborative_recommend", lambda: models.collaborative_recommend(spark, data_dir, root))]:
        rows.append(_run_stage(name, fn))
    total = sum(r[2] for r in rows)
    rows.append(("total", "ok" if all(r[1] == "ok" for r in rows) else "failed", total, None, None))
    return spark.createDataFrame(rows, STATUS_SCHEMA)
