"""Hand-worked cases and invariants on small tables built here.

The shop rows below are made up for the tests: a few users, products, browses
and orders whose cleaning outcome is worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from shoplens.functions.sampling import exact_sample, exact_split
from shoplens.operators import cleaning as cl
from shoplens.operators import features as fe
from shoplens.operators import heat as ht
from shoplens.operators import reports as rep
from shoplens.operators.ranking import exact_quantiles, global_rank
from shoplens.sources.tables import SHOP_SCHEMAS


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


def with_pos(spark, name, rows):
    df = spark.createDataFrame(rows, SHOP_SCHEMAS[name])
    return (df.withColumn("_src_file", F.lit("f"))
              .withColumn("_src_row", F.monotonically_increasing_id()))


@pytest.fixture(scope="module")
def shop(spark):
    users = with_pos(spark, "users", [
        (1, 0, 25, "北京", "a", None), (1, 1, 30, "上海", "b", None),
        (2, 1, 150, "北京", "a", None), (2, 1, 40, "北京", "a", None),
        (3, None, 33, "上海", "b", None), (4, 0, 110, "北京", "a", None),
        (5, 1, None, "上海", "b", None), (6, 0, 0, "北京", "a", None)]).coalesce(1)
    products = with_pos(spark, "products", [
        (10, "cup", 1, "home/kitchen", None, 9.0, 5, "包邮,新品", "on", None),
        (11, "pen", 2, "office", None, 4.0, -1, "包邮", "on", None),
        (12, "bag", 1, "home/kitchen", None, 0.0, 3, "促销", "on", None),
        (13, "hat", 3, "wear", None, 19.0, 0, None, "off", None)]).coalesce(1)
    browses = with_pos(spark, "browses", [
        (1, 1, 10, 30.0, T("2024-01-01 10:00:00")), (2, 1, 10, 0.0, T("2024-01-01 11:00:00")),
        (2, 1, 10, 0.0, T("2024-01-01 11:00:00")), (3, 1, 10, -5.0, T("2024-01-01 12:00:00")),
        (4, None, 10, 7.0, T("2024-01-01 13:00:00")), (5, 4, 11, 8.0, None)]).coalesce(1)
    orders = with_pos(spark, "purchases", [
        (100, 1, 10, 2, 18.0, "paid", T("2024-01-01 23:00:00")),
        (100, 1, 10, 3, 27.0, "paid", T("2024-01-01 23:00:00")),
        (101, 4, 11, 1, 0.0, "paid", T("2024-01-02 01:00:00")),
        (102, 2, 12, 4, 40.0, "paid", T("2023-12-30 01:00:00")),
        (103, 6, 10, 0, 9.0, "paid", T("2023-12-31 12:00:00")),
        (104, None, 10, 1, 9.0, "paid", T("2024-01-01 08:00:00"))]).coalesce(1)
    return {"users": users, "products": products, "browses": browses, "purchases": orders}


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_cleaning_presets(shop):
    assert ids(cl.clean_users(shop["users"])) == [1, 4, 6]
    assert ids(cl.clean_users_notebook(shop["users"])) == [1, 3, 6]
    assert ids(cl.clean_products(shop["products"])) == [10, 11]
    assert ids(cl.clean_products_notebook(shop["products"])) == [10, 13]
    assert ids(cl.clean_browses(shop["browses"])) == [1, 2, 2, 5]
    assert ids(cl.clean_browses_notebook(shop["browses"])) == [1, 2, 3]
    kept = cl.clean_purchases(shop["purchases"]).collect()
    assert sorted((r.id, r.quantity) for r in kept) == [(100, 2), (101, 1), (102, 4)]
    assert ids(cl.clean_purchases_guide(shop["purchases"])) == [100, 100, 102]


def test_audit_counts(shop):
    audit = cl.cleaning_audit([("users", shop["users"], cl.clean_users(shop["users"]))]).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (8, 3, 5)
    assert math.isclose(audit.removed_pct, 62.5)


def clean(shop):
    return (cl.clean_purchases(shop["purchases"]), cl.clean_users(shop["users"]),
            cl.clean_products(shop["products"]), cl.clean_browses(shop["browses"]))


def test_wide_table_and_reports(shop):
    wide = fe.wide_table(*clean(shop))
    rows = {r.order_id: r for r in wide.collect()}
    assert sorted(rows) == [100, 101, 102]
    assert (rows[100].browse_count, rows[100].avg_duration) == (3, 10.0)
    assert (rows[101].browse_count, rows[101].avg_duration) == (1, 8.0)
    assert rows[102].browse_count is None and rows[102].avg_duration is None
    assert rows[100].order_weekday == 0 and rows[102].order_weekday == 5
    peak = rep.peak_hour(rep.hourly_orders_dense(rep.hourly_orders(wide))).first()
    assert (peak.order_hour, peak.orders) == (1, 2)
    heat = {r.product_id: r.heat for r in ht.product_heat(wide).collect()}
    assert math.isclose(heat[10], 0.3 * 2 + 0.4 + 0.1 * 10.0 + 0.2 / 10)
    assert math.isclose(heat[11], 0.3 + 0.4 + 0.8 + 0.2 / 5)
    assert heat[12] is None
    last = ht.product_heat(wide).orderBy(F.col("rank").desc()).first()
    assert last.product_id == 12


def test_notebook_grain(shop):
    t = {k: v for k, v in zip(["purchases", "users", "products", "browses"],
                               [shop["purchases"], cl.clean_users_notebook(shop["users"]),
                                cl.clean_products_notebook(shop["products"]),
                                cl.clean_browses_notebook(shop["browses"])])}
    wide = fe.wide_table_events(t["purchases"], t["users"], t["products"], t["browses"])
    assert wide.count() == 10


@pytest.mark.parametrize("n", [0, 1, 5, 25, 35, 1003])
def test_exact_sample_and_split_sizes(spark, n):
    df = spark.range(n).withColumnRenamed("id", "order_id").repartition(7)
    s = exact_sample(df, 0.1, 42, "order_id")
    assert s.count() == round(0.1 * n)
    same = exact_sample(df.repartition(3), 0.1, 42, "order_id")
    assert sorted(r.order_id for r in s.collect()) == sorted(r.order_id for r in same.collect())
    split = exact_split(df, 0.2, 7, "order_id").collect()
    assert len(split) == n
    assert sum(r.is_test for r in split) == math.ceil(0.2 * n)


def test_exact_quantiles_small_and_skewed(spark):
    vals = [(1.0,), (2.0,), (3.0,), (4.0,)] + [(5.0,)] * 50 + [(None,)]
    df = spark.createDataFrame(vals, "v double").withColumn("g", F.lit("x"))
    q = {r.q: r.quantile for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], 1000).collect()}
    import numpy as np
    arr = np.array([v[0] for v in vals if v[0] is not None])
    for p in (0.25, 0.5, 0.75):
        assert math.isclose(q[p], float(np.quantile(arr, p)))
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double") \
                 .withColumn("g", F.lit("x"))
    q2 = {r.q: r.quantile for r in exact_quantiles(small, "g", "v", [0.25, 0.5, 0.75]).collect()}
    assert q2 == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_exact_quantiles_large_group_uses_sketch_bracket(spark):
    import numpy as np
    df = spark.range(200_000).select((F.col("id") * 7 % 200_003).cast("double").alias("v"),
                                      F.lit("g").alias("g"))
    q = {r.q: r.quantile for r in exact_quantiles(df, "g", "v", [0.1, 0.5, 0.9], 1000).collect()}
    arr = np.array([(i * 7) % 200_003 for i in range(200_000)], dtype=float)
    for p in (0.1, 0.5, 0.9):
        assert math.isclose(q[p], float(np.quantile(arr, p)))


def test_quantiles_hold_a_fixed_number_of_values_at_any_size(spark, monkeypatch):
    import numpy as np
    from shoplens.operators import ranking
    most, look = [], ranking._look_inside

    def watched(*args):
        seen = look(*args).checkpoint()
        most.append(max(len(row.held) for row in seen.collect()))
        return seen

    monkeypatch.setattr(ranking, "_look_inside", watched)
    # Two thirds of the values are one number; the others spread over many magnitudes.
    for size in (20_000, 600_000):
        df = spark.range(size).selectExpr(
            "'x' as g", "if(id % 3 = 0, exp(id % 20011 / 700D), if(id = 1, null, 17D)) as v")
        values = np.array([row.v for row in df.collect() if row.v is not None])
        probs = [0.0, 0.02, 0.2, 0.5, 0.83, 0.95, 1.0]
        got = {row.q: row.quantile for row in exact_quantiles(df, "g", "v", probs, 100).collect()}
        for q in probs:
            assert math.isclose(got[q], float(np.quantile(values, q)), rel_tol=1e-12), q
    assert max(most) <= 100 and len(most) >= 3
    none = spark.createDataFrame([("y", None)], "g string, v double")
    assert [tuple(row) for row in exact_quantiles(none, "g", "v", [0.5]).collect()] == [("y", 0.5, None)]


def test_global_rank_matches_sort(spark):
    df = spark.range(5000).select(((F.col("id") * 37) % 101).alias("score"), "id").repartition(5)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()], num_partitions=4)
    got = [r.id for r in ranked.orderBy("rank").collect()]
    exp = [r.id for r in df.orderBy(F.col("score").desc(), F.col("id")).collect()]
    assert got == exp
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 5001))


def test_top_k_per_group_keeps_k(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    from shoplens.operators.ranking import top_k_per_group
    out = top_k_per_group(df, ["g"], 3, [F.col("id").desc()]).collect()
    assert sorted((r.g, r["rank"], r.id) for r in out) == sorted(
        (g, i + 1, v) for g in range(3)
        for i, v in enumerate(sorted([x for x in range(1000) if x % 3 == g], reverse=True)[:3]))


def test_salted_join_equals_plain_join(spark):
    from shoplens.operators.skew import hot_keys, salted_left_join
    # One key holds a third of the fact rows; some keys have no dimension row.
    fact = spark.range(3000).select(F.col("id").alias("order_id"),
                                    F.when(F.col("id") % 3 == 0, F.lit(7))
                                    .otherwise(F.col("id") % 50).alias("pid"))
    fact = fact.union(spark.createDataFrame([(99999, None)], "order_id bigint, pid bigint"))
    dim = spark.range(45).select(F.col("id").alias("_k"), (F.col("id") * 10).alias("v"))
    hot = {r._hot_key: r._salts for r in hot_keys(fact, ["pid"], 0.05, 8).collect()}
    assert 7 in hot and hot[7] >= 2
    got = sorted(tuple(r) for r in salted_left_join(fact, dim, "pid", "_k", "order_id",
                                                    hot_share=0.05, partitions=8, force=True)
                 .select("order_id", "pid", "v").collect())
    exp = sorted(tuple(r) for r in fact.join(dim, F.col("pid") == F.col("_k"), "left")
                 .select("order_id", "pid", "v").collect())
    assert got == exp


def test_salted_join_on_pair_key(spark):
    from shoplens.operators.features import pair_key
    from shoplens.operators.skew import hot_keys, salted_left_join
    # A made-up buyer-product pair that holds half of the orders, plus null keys.
    fact = spark.range(2000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 30).alias("u"),
        F.when(F.col("id") % 2 == 0, F.lit(5)).otherwise(F.col("id") % 7).alias("p"))
    fact = fact.union(spark.createDataFrame([(5000, None, 5)], "order_id bigint, u bigint, p bigint"))
    fact = fact.withColumn("_pair", pair_key("u", "p"))
    stats = (spark.range(30).crossJoin(spark.range(7).withColumnRenamed("id", "q"))
             .select(F.col("id").alias("su"), F.col("q").alias("sp"),
                     (F.col("id") * 100 + F.col("q")).alias("v"))
             .withColumn("_bs_pair", pair_key("su", "sp", "_bs_pair")))
    hot = hot_keys(fact, ["_pair"], 0.1, 8)
    got = sorted(tuple(r) for r in salted_left_join(fact, stats, "_pair", "_bs_pair", "order_id",
                                                    hot, partitions=8, force=True)
                 .select("order_id", "v").collect())
    exp = sorted(tuple(r) for r in fact.join(stats, (F.col("u") == F.col("su"))
                                             & (F.col("p") == F.col("sp")), "left")
                 .select("order_id", "v").collect())
    assert got == exp


def test_a_pair_with_many_joined_rows_is_cut_into_cells(spark):
    from shoplens.operators.skew import heavy_pairs, many_to_many_left_join
    # 20 orders and 300 views of key 1 make 6,000 rows; the others join into few or none.
    orders = spark.range(100).select("id", F.when(F.col("id") < 20, 1).when(F.col("id") < 90, F.col("id")).alias("k"))
    views = spark.range(340).select(F.col("id").alias("v"), F.when(F.col("id") < 300, 1).when(
        F.col("id") < 330, F.col("id") - 270).alias("vk"))
    (heavy,) = heavy_pairs(orders, views, "k", "vk", cell_rows=100).collect()
    assert heavy._heavy_key == 1 and heavy._fact_cells * heavy._event_cells >= 60
    assert 20 * heavy._event_cells + 300 * heavy._fact_cells < 2000
    plain = orders.join(views, F.col("k") == F.col("vk"), "left")
    for cell_rows in (2, 100, 10**6):
        cut = many_to_many_left_join(orders, views, "k", "vk", "id", "v", cell_rows, force=True)
        assert sorted(map(str, cut.collect())) == sorted(map(str, plain.collect()))


@pytest.mark.parametrize("threshold", ["64MB", "-1"])
def test_wide_tables_do_not_depend_on_the_broadcast_threshold(spark, odd, threshold):
    from shoplens.plans import base
    builds = [lambda: base.order_wide_table(spark, odd),
              lambda: base.events_wide_table(spark, odd, with_ids=True)]
    usual = [rows_of(build()) for build in builds]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        assert [rows_of(build()) for build in builds] == usual
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_orders_without_a_key_stay_and_spread(spark):
    from shoplens.operators.skew import salted_left_join
    fact = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, F.col("id")).alias("k"))
    dim = spark.range(0, 3000, 3).select(F.col("id").alias("dk"), F.lit("x").alias("v"))
    joined = salted_left_join(fact, dim, "k", "dk", "id", force=True, partitions=8)
    assert joined.count() == 3000 and joined.where("v is null").count() == 2000


def test_reports_read_only_the_tables_they_need(spark, odd):
    from shoplens.plans import reports

    def tables(df) -> set[str]:
        return {path.rsplit("/", 1)[1].removesuffix(".parquet") for path in df.inputFiles()}

    assert tables(reports.hourly_orders(spark, odd)) == {"purchases"}
    assert tables(reports.category_counts(spark, odd)) == {"purchases", "products"}


def test_jobs_write_their_reports(spark, odd):
    from shoplens.plans import cleaning, models
    from shoplens.session import layer_path
    cleaning.table_profile(spark, odd)
    for name in ("users", "products", "browses", "purchases"):
        first = spark.read.parquet(layer_path(spark, "preview", name, data_dir=odd))
        assert [r.row_no for r in first.orderBy("row_no").collect()] == [1, 2, 3, 4, 5]
    models.collaborative_recommend(spark, odd)
    matrix = spark.read.parquet(layer_path(spark, "model_output", "recommendations_matrix",
                                           data_dir=odd))
    assert rows_of(matrix) == rows_of(models.interaction_stats(spark, odd))
    segments = models.rfm_segmentation(spark, odd)
    report = spark.read.parquet(layer_path(spark, "model_output", "rfm_segmentation_report",
                                           data_dir=odd))
    sizes = {r.user_segment: r["count"] for r in segments.groupBy("user_segment").count().collect()}
    assert {r.user_segment: r.users for r in report.collect()} == sizes
