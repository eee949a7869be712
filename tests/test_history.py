"""Features and labels as they were known at a moment. All events here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.models.backtest import as_known_on, backtest, week_of
from basketry.operators import history, rfm
from basketry.plans import carts
from basketry.sources.tables import EVENTS_SCHEMA

START = dt.datetime(2019, 10, 1)


@pytest.fixture(scope="module")
def events(spark):
    """Three weeks of 40 shoppers; some sessions last for days and change hands."""
    def pick(seed, n):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))

    session, kind = pick(1, 90), pick(2, 10)
    product = pick(6, 8)
    rows = spark.range(1500).select(
        F.col("id").alias("event_id"), F.expr("timestamp_ntz'2019-10-01' + make_interval(0, 0, 0, int(id * 20 div 1500), int(pmod(xxhash64(id, 3), 24)), 0, 0)").alias("event_time"),
        F.when(kind < 5, "view").when(kind < 8, "cart").otherwise("purchase").alias("event_type"), product.alias("product_id"),
        (product * 100).alias("category_id"), F.when(product < 7, F.concat(F.lit("a.b"), product)).alias("category_code"), F.lit("acme").alias("brand"),
        (product + 1.5).alias("price"), F.when(pick(4, 20) == 0, pick(5, 40)).otherwise(session % 40).alias("user_id"), session.cast("string").alias("user_session"))
    table = spark.createDataFrame(rows.collect(), EVENTS_SCHEMA)
    return table.unionByName(table.where("event_id % 9 = 0"))


def features(spark, folder, table):
    table.write.mode("overwrite").parquet(f"{folder}/shop_events.parquet")
    return {r.event_id: r for r in carts.cart_features_at_cart_time(spark, str(folder)).collect()}


def test_later_events_change_only_the_label(spark, events, tmp_path):
    whole = features(spark, tmp_path / "whole", events)
    carted = {r.event_id: r.event_time for r in events.collect()}
    changed = 0
    bought = sorted((i for i in whole if whole[i].is_purchased), key=lambda i: (carted[i], i))
    for k, event_id in enumerate(bought[len(bought) // 8::len(bought) // 4]):
        at = carted[event_id]
        known = events.where((F.col("event_time") < F.lit(at)) | (F.col("event_time") == F.lit(at)) & (F.col("event_id") <= event_id))
        before, after = features(spark, tmp_path / str(k), known)[event_id], whole[event_id]
        assert before[:-1] == after[:-1]
        changed += before.is_purchased != after.is_purchased
    assert changed and {r.RFM_label for r in whole.values()} > {None, "Lost"}


def test_each_day_has_the_metrics_of_that_morning(events):
    unique = events.distinct()
    daily = history.daily_metrics(unique, dt.date(2019, 10, 25)).collect()
    for day in (2, 9, 17, 25):
        as_of = dt.datetime(2019, 10, day)
        wanted = rfm.rfm_metrics(rfm.session_orders(unique, as_of), as_of).collect()
        assert sorted(map(tuple, wanted)) == sorted(tuple(r)[1:] for r in daily if r.day == as_of.date())


def test_later_purchases_change_no_training_label(spark):
    monday = dt.date(2019, 10, 14)
    rows = [(1, dt.date(2019, 10, 9), dt.datetime(2019, 10, 13, 23), 1), (2, dt.date(2019, 10, 9), dt.datetime(2019, 10, 14), 1),
            (3, dt.date(2019, 10, 13), None, 0), (4, monday, dt.datetime(2019, 10, 30), 1), (5, dt.date(2019, 10, 21), None, 0)]
    table = spark.createDataFrame(rows, "event_id long, day date, bought_at timestamp_ntz, is_purchased int").withColumn("week_start", week_of("day"))
    got = {r.event_id: (r.split, r.is_purchased) for r in as_known_on(table, monday).collect()}
    assert got == {1: ("train", 1), 2: ("train", 0), 3: ("train", 0), 4: ("test", 1)}


def test_backtest_learns_from_past_weeks(spark, tmp_path):
    noise = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10))
    day = F.date_add(F.lit(dt.date(2019, 10, 7)), (F.col("id") % 21).cast("int"))
    # Cheap carts are bought at once. In the last week none is, so it has no AUC.
    bought = (F.col("price") < 5) & (noise > 0) & (day < F.lit(dt.date(2019, 10, 21)))
    table = spark.range(1200).withColumn("price", F.pmod(F.xxhash64("id"), F.lit(10)).cast("double")).select(
        F.col("id").alias("event_id"), F.lit("x").alias("brand"), "price", F.lit(1).alias("event_weekday"), F.lit("a").alias("category_code_level1"),
        F.lit(None).cast("string").alias("category_code_level2"), F.lit(3).cast("long").alias("activity_count"), F.lit("Lost").alias("RFM_label"),
        bought.cast("int").alias("is_purchased"), day.alias("day"), F.when(bought, day.cast("timestamp_ntz")).alias("bought_at"))
    table = table.withColumn("week_start", week_of("day"))
    got = {r.week_start.day: r for r in backtest(table, str(tmp_path)).collect()}
    assert sorted(got) == [14, 21] and got[14].auc > 0.9 and got[21].auc is None
    assert got[21].train_rows + got[21].test_rows == 1200 and got[21].test_purchased == 0 < got[21].train_purchased
    assert backtest(table.where("week_start = date'2019-10-07'"), str(tmp_path)).count() == 0
