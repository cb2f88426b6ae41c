"""File-order jobs against a pandas brute force over the same tables (keep='first')."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

import brute
from conftest import assert_same_rows, pandas_rows, rows_of
from shoplens.plans import cleaning, models, reports

FOLDERS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_users_rules(spark, name):
    d = folder(name)
    u = brute.raw(d, "users")
    assert_same_rows(rows_of(cleaning.clean_users_table(spark, d).select("id", "age")),
                     pandas_rows(brute.clean_users(u)[["id", "age"]]))
    assert_same_rows(rows_of(cleaning.clean_users_notebook_table(spark, d).select("id", "age")),
                     pandas_rows(brute.clean_users(u, 100, False)[["id", "age"]]))


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_products_rules(spark, name):
    d = folder(name)
    p = brute.raw(d, "products")
    assert_same_rows(rows_of(cleaning.clean_products_table(spark, d).select("id", "price")),
                     pandas_rows(brute.clean_products(p)[["id", "price"]]))
    assert_same_rows(rows_of(cleaning.clean_products_notebook_table(spark, d).select("id", "sales")),
                     pandas_rows(brute.clean_products_notebook(p)[["id", "sales"]]))


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_purchases_first_record(spark, name):
    d = folder(name)
    o = brute.clean_purchases(brute.raw(d, "purchases"))
    got = cleaning.clean_purchases_table(spark, d).select("id", "quantity", "total_amount", "status")
    assert_same_rows(rows_of(got), pandas_rows(o[["id", "quantity", "total_amount", "status"]]))


def test_table_preview_is_file_order(spark, sf001):
    got = cleaning.table_preview(spark, sf001).orderBy("row_no").collect()
    head = brute.raw(sf001, "purchases").head(5)
    assert [r.row_no for r in got] == [1, 2, 3, 4, 5]
    assert [r.id for r in got] == list(head["id"])


def test_reports_match_brute_force(spark, sf001):
    w = brute.wide(sf001)
    cross = (w[w["category_path"].notna()].groupby("category_path")
             .agg(orders=("order_id", "size"), avg_price=("price", "mean"),
                  avg_quantity=("quantity", "mean")).reset_index()
             .sort_values(["orders", "category_path"], ascending=[False, True]).head(10))
    got = reports.category_cross(spark, sf001).orderBy("rank").collect()
    assert [r.category_path for r in got] == list(cross["category_path"])
    assert [r.orders for r in got] == list(cross["orders"])
    for r, p in zip(got, cross["avg_price"]):
        assert math.isclose(r.avg_price, p, rel_tol=1e-9)

    hours = w["order_hour"].dropna().astype(int).value_counts()
    dense = {r.order_hour: r.orders for r in reports.hourly_orders_dense(spark, sf001).collect()}
    assert sorted(dense) == list(range(24))
    assert all(dense[h] == int(hours.get(h, 0)) for h in range(24))
    peak = reports.peak_hour(spark, sf001).first()
    best = max(range(24), key=lambda h: (dense[h], -h))
    assert (peak.order_hour, peak.orders) == (best, dense[best])

    share = w[w["category_id"].notna() & w["name"].notna()].groupby("category_id").size()
    ext = reports.category_extremes(spark, sf001).first()
    assert ext.categories == len(share) and ext.total_orders == int(share.sum())
    hot = share[share == share.max()].index.min()
    cold = share[share == share.min()].index.min()
    assert (ext.hottest_category_id, ext.hottest_orders) == (int(hot), int(share.max()))
    assert (ext.coldest_category_id, ext.coldest_orders) == (int(cold), int(share.min()))


def test_describe_numeric_exact_quartiles(spark, sf001):
    w = brute.wide(sf001)
    got = {r.column_name: r for r in reports.describe_numeric(spark, sf001).collect()}
    for col in ["order_id", "quantity", "total_amount", "price", "age", "avg_duration"]:
        s = w[col].dropna().astype(float)
        r = got[col]
        assert r["count"] == len(s)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert math.isclose(r[name], s.quantile(q), rel_tol=1e-12, abs_tol=1e-9), (col, name)
        assert math.isclose(r["std"], s.std(), rel_tol=1e-9)


def test_product_heat_ranking(spark, sf001, tmp_path):
    h = brute.heat(brute.wide(sf001))
    spark.conf.set("spark.shoplens.outputDir", "file://" + str(tmp_path))
    try:
        got = models.product_heat(spark, sf001).orderBy("rank").collect()
    finally:
        spark.conf.unset("spark.shoplens.outputDir")
    assert [r.product_id for r in got] == list(h["product_id"])
    assert [r["rank"] for r in got] == list(range(1, len(h) + 1))
    top = models.product_heat_top10(spark, sf001).orderBy("rank").collect()
    assert [r.product_id for r in top] == list(h["product_id"].head(10))


def test_browse_to_order_conversion(spark, sf001):
    b = brute.clean_browses(brute.raw(sf001, "browses"))
    o = brute.clean_purchases(brute.raw(sf001, "purchases"))
    got = {r.product_id: r for r in models.browse_to_order_conversion(spark, sf001).collect()}
    ids = set(b["product_id"].astype(int)) | set(o["product_id"].astype(int))
    assert set(got) == ids
    for pid in list(ids)[:200]:
        bv, ov = b[b["product_id"] == pid], o[o["product_id"] == pid]
        both = set(bv["user_id"]) & set(ov["user_id"])
        r = got[pid]
        assert (r.views, r.viewers, r.orders, r.buyers, r.viewer_buyers) == (
            len(bv), bv["user_id"].nunique(), len(ov), ov["user_id"].nunique(), len(both))
        if r.viewers:
            assert math.isclose(r.conversion, len(both) / r.viewers)
        else:
            assert r.conversion is None


def test_exact_sample_sizes(spark, sf001):
    n = len(brute.clean_purchases(brute.raw(sf001, "purchases")))
    got = models.sample_orders(spark, sf001)
    ids = [r.id for r in got.collect()]
    assert len(ids) == round(0.1 * n) == len(set(ids))
    again = sorted(r.id for r in models.sample_orders(spark, sf001).collect())
    assert again == sorted(ids)


def test_cleaning_audit_laws(spark, sf0001, tmp_path):
    from shoplens.sources.layers import latest_complete
    spark.conf.set("spark.shoplens.outputDir", "file://" + str(tmp_path))
    try:
        audit = {r.table: r for r in cleaning.cleaning_job(spark, sf0001).collect()}
        again = {r.table: r for r in cleaning.cleaning_job(spark, sf0001).collect()}
        clean_root = latest_complete(spark, cleaning.clean_layer_store(spark, sf0001))
    finally:
        spark.conf.unset("spark.shoplens.outputDir")
    for name in ("users", "products", "browses", "purchases"):
        r = audit[name]
        n = len(brute.raw(sf0001, name))
        assert r.rows_before == n and r.rows_after <= n
        assert r.rows_removed == n - r.rows_after
        assert math.isclose(r.removed_pct, 100.0 * r.rows_removed / n)
        assert again[name].rows_after == r.rows_after
    # Cleaning the written clean layer again removes nothing.
    from shoplens.operators.cleaning import PACKAGE_RULES
    for name, rule in PACKAGE_RULES.items():
        layer = spark.read.parquet(f"{clean_root}/{name}")
        from pyspark.sql import functions as F
        layer = layer.withColumns({"_src_file": F.lit("x"),
                                   "_src_row": F.monotonically_increasing_id()})
        assert rule(layer).count() == layer.count()


def test_category_monthly_sales(spark, sf001):
    w = brute.wide(sf001)
    w = w[w["category_path"].notna() & w["order_month"].notna()]
    exp = w.groupby(["category_path", "order_month"]).agg(
        orders=("order_id", "size"), units=("quantity", "sum"),
        revenue=("total_amount", "sum")).reset_index()
    got = {(r.category_path, r.order_month): r for r in
           reports.category_monthly_sales(spark, sf001).collect()}
    assert len(got) == len(exp)
    for r in exp.itertuples(index=False):
        g = got[(r.category_path, int(r.order_month))]
        assert (g.orders, g.units) == (r.orders, r.units)
        assert math.isclose(g.revenue, r.revenue, rel_tol=1e-9)


def test_repeat_buyers(spark, sf001):
    o = brute.clean_purchases(brute.raw(sf001, "purchases"))
    per = o.groupby(["product_id", "user_id"]).size().reset_index(name="n")
    exp = per.groupby("product_id").agg(buyers=("n", "size"),
                                        repeat=("n", lambda s: int((s >= 2).sum())))
    got = {r.product_id: r for r in reports.repeat_buyers(spark, sf001).collect()}
    assert set(got) == set(int(p) for p in exp.index)
    for pid, r in exp.iterrows():
        g = got[int(pid)]
        assert (g.buyers, g.repeat_buyers) == (r["buyers"], r["repeat"])
        assert math.isclose(g.repeat_rate, r["repeat"] / r["buyers"])


def test_lasting_layers_lie_below_the_configured_checkpoint_folder():
    from types import SimpleNamespace

    from shoplens.session import lasting_root
    settings = {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: settings.get(key, default)))
    assert lasting_root(session) == "hdfs://shared/checkpoints/shoplens-layers"
