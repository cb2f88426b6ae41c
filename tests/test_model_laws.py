"""Laws of the model jobs on the sf0.01 tables."""

from __future__ import annotations

import math
import random

import pytest

import brute
from shoplens.plans import models
from shoplens.plans.base import order_wide_table


@pytest.fixture(scope="module")
def segments(spark, sf001, tmp_path_factory):
    spark.conf.set("spark.shoplens.outputDir", "file://" + str(tmp_path_factory.mktemp("seg")))
    try:
        yield models.rfm_segmentation(spark, sf001).cache()
    finally:
        spark.conf.unset("spark.shoplens.outputDir")


def test_equal_metrics_share_a_cluster(segments):
    seen = {}
    for r in segments.collect():
        key = (r.recency, r.frequency, r.monetary)
        assert seen.setdefault(key, r.cluster) == r.cluster
