"""Profiles, returning buyers and features as of an order, against pandas and plain loops."""

from __future__ import annotations

import os

import brute
import pandas as pd
import pytest
from conftest import assert_same_rows, pandas_rows, rows_of

from shoplens.operators.customers import repeat_visit_revenue
from shoplens.operators.history import busy_keys, point_in_time_features
from shoplens.plans import customers


def clean(folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    return (data, brute.clean_purchases(brute.raw(data, "purchases")),
            brute.clean_browses(brute.raw(data, "browses")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeat_visit_revenue(spark, folder):
    data, orders, _ = clean(folder)
    orders = orders.dropna(subset=["created_at"]).sort_values(["created_at", "id"])
    place = orders.groupby("user_id").cumcount().clip(upper=2).map({0: "first", 1: "second", 2: "later"})
    want = orders.groupby(place).agg(orders=("id", "size"), buyers=("user_id", "nunique"),
                                     revenue=("total_amount", "sum")).reset_index(names="order_position")
    want["per_buyer"] = want["revenue"] / want["buyers"]
    want["pct"] = 100 * want["revenue"] / want["revenue"].sum()
    assert_same_rows(rows_of(customers.repeat_visit_revenue(spark, data)), pandas_rows(want))


def test_repeat_visit_revenue_without_orders(spark):
    none = spark.createDataFrame([], "id long, user_id long, total_amount double, created_at timestamp_ntz")
    assert rows_of(repeat_visit_revenue(none)) == [
        (place, 0, 0, 0.0, None, None) for place in ("first", "later", "second")]


def looked_up(orders, views):
    """Each order's features by going through all orders and views of its buyer or product."""
    by_user, by_product = dict(list(orders.groupby("user_id"))), dict(list(orders.groupby("product_id")))
    by_pair = dict(list(views.groupby(["user_id", "product_id"])))
    for row in orders.itertuples():
        own = by_user[row.user_id]
        own = own[own["created_at"] < row.created_at]
        sold = by_product[row.product_id]
        seen = by_pair.get((row.user_id, row.product_id), views.head(0))
        seen = seen[seen["created_at"] < row.created_at]
        yield (row.id, int(row.user_id), int(row.product_id), row.created_at.to_pydatetime(), int(row.quantity),
               len(own), round(float(own["total_amount"].sum()), 6),
               (row.created_at - own["created_at"].max()).days if len(own) else None,
               int((sold["created_at"] < row.created_at).sum()), len(seen),
               round(seen["duration"].mean(), 6) if len(seen) else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_point_in_time_features(spark, folder):
    data, orders, views = clean(folder)
    orders, views = (table.dropna(subset=["created_at"]) for table in (orders, views))
    assert_same_rows(rows_of(customers.point_in_time_features(spark, data)),
                     sorted(looked_up(orders, views), key=repr))


def test_features_with_ties_within_and_across_hours(spark):
    # Orders and views made up for the test: few buyers, products and times, so that many tie.
    times = pd.Timestamp("2024-03-09 22:59:58") + pd.to_timedelta([at * at for at in range(120)], unit="s")
    orders = pd.DataFrame({"id": range(360), "user_id": [n % 2 for n in range(360)],
                           "product_id": [n % 3 for n in range(360)], "quantity": 1, "total_amount": 0.5,
                           "created_at": [times[n * 7 % 120] for n in range(360)]})
    views = orders.assign(duration=orders["id"] * 1.0, created_at=[times[n * 11 % 120] for n in range(360)])
    got = point_in_time_features(
        spark.createDataFrame(orders).withColumn("created_at", orders_time()),
        spark.createDataFrame(views).withColumn("created_at", orders_time()))
    assert_same_rows(rows_of(got), sorted(looked_up(orders, views), key=repr))


EVENTS = ("id long, user_id long, product_id long, quantity long, total_amount double, duration double, "
          "created_at timestamp_ntz")


def test_each_kind_of_history_takes_one_shuffle(spark):
    none = spark.createDataFrame([], EVENTS)
    plan = point_in_time_features(none, none)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3


def test_features_do_not_depend_on_which_keys_are_busy(spark):
    # Orders made up for the test; each is also a view. Some lack a buyer or product.
    start = pd.Timestamp("2024-03-09 22:50:00")
    rows = [(n, n % 4 or None, n % 3 or None, 1, 0.5, float(n),
             (start + pd.Timedelta(minutes=n * 7 % 150)).to_pydatetime())
            for n in range(200)]
    events = spark.createDataFrame(rows, EVENTS)
    full = pd.DataFrame(rows, columns=events.columns).dropna()
    want = sorted(looked_up(full, full), key=repr)
    for busy in ({"user_id": [], "product_id": []}, {"user_id": [1, 9], "product_id": [2]}, busy_keys(events)):
        assert_same_rows(rows_of(point_in_time_features(events.dropna(), events, busy)), want)
        assert point_in_time_features(events, events, busy).count() == len(want)
    assert busy_keys(events, events.limit(0)) == {"user_id": [1, 2, 3], "product_id": [1, 2]}


def orders_time():
    from pyspark.sql import functions as F
    return F.col("created_at").cast("timestamp_ntz")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_profiles(spark, tmp_path, folder):
    data, orders, views = clean(folder)
    got = customers.customer_profile_job(spark, data, f"file://{tmp_path}").toPandas().set_index("user_id")
    users = brute.clean_users(brute.raw(data, "users")).set_index("id")
    assert got.index.is_unique and set(got.index) == set(users.index)
    paths = brute.clean_products(brute.raw(data, "products")).set_index("id")["category_path"]
    segments = spark.read.parquet(f"file://{tmp_path}/model_output/rfm_segmentation").toPandas()
    segments = segments.set_index("user_id")["user_segment"]
    ordered, viewed = dict(list(orders.groupby("user_id"))), dict(list(views.groupby("user_id")))
    for user, row in got.iterrows():
        own, seen = ordered.get(user, orders.head(0)), viewed.get(user, views.head(0))
        counts = own["product_id"].map(paths).dropna().value_counts()
        best = min(counts[counts == counts.max()].index) if len(counts) else None
        assert (row.orders, row.units, row.views, row.products_viewed, row.favourite_category,
                row.user_segment) == (len(own), own["quantity"].sum(), len(seen), seen["product_id"].nunique(),
                                      best, segments.get(user))
        assert abs(row.spent - own["total_amount"].sum()) < 1e-6
        for got_time, time in ((row.first_order_at, own["created_at"].min()),
                               (row.last_order_at, own["created_at"].max()),
                               (row.registered_at, users["created_at"][user])):
            assert got_time == time or pd.isna(got_time) and pd.isna(time)
