"""Cart features from what was known when the item was carted.

``operators.carts`` describes a cart by its whole session and by the shopper's
segment after the month, both of which include the purchase to be predicted.
Here the activity ends with the cart event and the segment with the day before.

Input: events with one row per event id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import category_level, days_before, event_date, event_weekday, exact_money, hour_start
from basketry.operators.carts import FIRST_CART_COLUMNS, cart_groups
from basketry.operators.ranking import exact_quantiles
from basketry.operators.rfm import METRICS, QUARTILE_PROBS, cut_points, score_columns

CART_TIME_FEATURES = ["event_id", "brand", "price", "event_weekday", "category_code_level1", "category_code_level2",
                      "activity_count", "RFM_label"]


def carts_with_activity(events: DataFrame) -> DataFrame:
    """The cart groups of ``events``, each with ``activity_count``: the session's events up to the first cart event.

    Events are numbered within each hour of a session, and the hours before are added as totals. So a session that goes
    on for weeks is spread over many tasks, and only its hourly counts come together.
    """
    sessions = events.where(F.col("user_session").isNotNull()).withColumn("hour", hour_start())
    number = F.count("*").over(Window.partitionBy("user_session", "hour").orderBy("event_time", "event_id")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    groups = cart_groups(sessions.withColumn("number", number), [*FIRST_CART_COLUMNS, "complete", "hour", "number"])
    before = F.sum("events").over(Window.partitionBy("user_session").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = (sessions.groupBy("user_session", "hour").agg(F.count("*").alias("events"))
             .select("user_session", "hour", F.coalesce(before, F.lit(0)).alias("before")))
    return (groups.withColumn("hour", F.col("first.hour")).join(hours, ["user_session", "hour"])
            .withColumn("activity_count", F.col("before") + F.col("first.number")).drop("hour", "before"))


def order_history(events: DataFrame) -> DataFrame:
    """``(user_id, since, until, last_order, orders, spent)``: how users' orders changed from day to day.

    A session with purchases is an order, as in ``operators.rfm.session_orders``; it counts from the day after. If it buys
    again later, the old state ends and a new one begins, perhaps for another user. The days are the first one on which
    a state is known and, if it ends, the first one on which it isn't.
    """
    purchases = events.where((F.col("event_type") == "purchase") & F.col("user_session").isNotNull())
    daily = purchases.groupBy("user_session", event_date().alias("day")).agg(
        F.max("event_time").alias("last"), F.min("user_id").alias("user"), F.sum(exact_money("price")).alias("money"))
    session = Window.partitionBy("user_session").orderBy("day")
    so_far = session.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.select(
        F.min("user").over(so_far).alias("user_id"), F.date_add("day", 1).alias("since"),
        F.date_add(F.lead("day").over(session), 1).alias("until"), F.max("last").over(so_far).alias("last_order"),
        F.sum("money").over(so_far).alias("money"))
    return states.groupBy("user_id", "since", "until").agg(
        F.max("last_order").alias("last_order"), F.count("*").alias("orders"), F.sum("money").alias("spent"))


def daily_metrics(events: DataFrame, last_day: dt.date) -> DataFrame:
    """Recency, Frequency and Monetary of every buying user as of 00:00 of each ``day`` up to ``last_day``.

    Orders are first summed per user and period, so a user has at most a row per pair of days before these are spread.
    """
    end = F.coalesce(F.least(F.date_sub("until", 1), F.lit(last_day)), F.lit(last_day))
    known = order_history(events).where(F.col("since") <= end)
    days = known.withColumn("day", F.explode(F.sequence("since", end)))
    return days.groupBy("day", "user_id").agg(
        F.max("last_order").alias("last_order"), F.sum("orders").alias("Frequency"), F.sum("spent").alias("spent")).select(
        "day", "user_id", days_before("last_order", F.col("day").cast("timestamp_ntz")).alias("Recency"), "Frequency",
        F.col("spent").cast("double").alias("Monetary"))


def daily_cut_points(metrics: DataFrame) -> DataFrame:
    """The quartiles of each day's users, one row per day."""
    values = metrics.select(F.explode(F.array(*[
        F.struct(F.struct("day", F.lit(m).alias("metric")).alias("key"), F.col(m).cast("double").alias("value"))
        for m in METRICS])).alias("x")).select("x.*")
    found = exact_quantiles(values, "key", "value", QUARTILE_PROBS).groupBy("key").agg(*[
        F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(q) for p, q in zip(QUARTILE_PROBS, ["q25", "q50", "q75"], strict=True)])
    return cut_points(found.select("key.*", "q25", "q50", "q75"), ["day"])


def cart_time_features(groups: DataFrame, metrics: DataFrame, cuts: DataFrame) -> DataFrame:
    """One row per complete first cart event, with ``CART_TIME_FEATURES``, ``is_purchased``, ``day`` and ``bought_at``.

    ``groups`` come from ``carts_with_activity``, and the segment from the ``metrics`` and ``cuts`` of the cart's day.
    """
    carts = groups.where("first.complete").select(
        "first.event_id", "first.brand", "first.price", event_weekday(F.col("first.event_time")).cast("int").alias("event_weekday"),
        category_level(F.col("first.category_code"), 0).alias("category_code_level1"),
        category_level(F.col("first.category_code"), 1).alias("category_code_level2"), F.col("activity_count").cast("long").alias("activity_count"),
        "first.user_id", event_date(F.col("first.event_time")).alias("day"), "is_purchased", "bought_at")
    # Cut points have one row per calendar day.
    labelled = carts.join(metrics, ["day", "user_id"], "left").join(F.broadcast(cuts), "day", "left")
    segment = F.when(F.col("Recency").isNotNull(), score_columns()["RFM_label"]).alias("RFM_label")
    return labelled.select(*CART_TIME_FEATURES[:-1], segment, "is_purchased", "day", "bought_at")
