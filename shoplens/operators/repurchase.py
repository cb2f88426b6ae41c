"""How likely each buyer is to order again soon, learned from what buyers did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.sampling import exact_split
from shoplens.functions.timefeatures import elapsed_days
from shoplens.session import checkpoint_dir

METRICS = ("recency", "frequency", "monetary")
TEST_SHARE = 0.2
SPLIT_SEED = 31


def buyer_metrics(orders: DataFrame, until: dt.datetime) -> DataFrame:
    """Days since the last order, number of orders and money spent, of the orders up to a time."""
    time = F.lit(until).cast("timestamp_ntz")
    return orders.where(F.col("created_at") <= time).groupBy("user_id").agg(
        elapsed_days(F.max("created_at"), time).alias("recency"), F.count("*").alias("frequency"),
        F.sum("total_amount").alias("monetary"))


def _with_features(metrics: DataFrame) -> DataFrame:
    logs = metrics.withColumns({f"_{name}": F.log1p(name) for name in METRICS})
    return VectorAssembler(inputCols=[f"_{name}" for name in METRICS], outputCol="_features").transform(logs)


def score(metrics: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """The metrics with the chance that the buyer orders again."""
    scored = model.transform(_with_features(metrics))
    return scored.select(*metrics.columns, vector_to_array("_chances")[1].alias("probability"))


def learn_repurchase(orders: DataFrame, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Buyers judged ``days`` before the latest order, and all buyers scored as of that order.

    ``orders`` are clean orders with a time. The first table has the metrics of that day,
    ``ordered_again``, ``is_test`` (a repeatable fifth, kept out of the learning) and
    ``probability``; the second the current metrics and ``probability``. At least one
    buyer must be left to learn from.
    """
    checkpoint_dir(orders.sparkSession)
    latest = orders.agg(F.max("created_at")).first()[0]
    cutoff = latest - dt.timedelta(days=days)
    later = orders.where(F.col("created_at") > F.lit(cutoff).cast("timestamp_ntz"))
    again = later.select("user_id").distinct().withColumn("ordered_again", F.lit(True))
    judged = buyer_metrics(orders, cutoff).join(again, "user_id", "left").withColumn(
        "ordered_again", F.coalesce("ordered_again", F.lit(False))).checkpoint()
    judged = judged.join(exact_split(judged.select("user_id"), TEST_SHARE, SPLIT_SEED, "user_id"), "user_id")
    model = LogisticRegression(featuresCol="_features", labelCol="_again", probabilityCol="_chances").fit(
        _with_features(judged.where("not is_test")).withColumn(
            "_again", F.col("ordered_again").cast("double")))
    return score(judged, model), score(buyer_metrics(orders, latest), model)
