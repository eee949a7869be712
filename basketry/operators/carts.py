"""Labelled carts and session activity.

A *cart group* is a (user_session, product_id) pair with at least one cart
event. Its first cart event (smallest ``(event_time, event_id)``) describes
it, and it is labelled 1 when the same session bought the product at any
time. "Engaged" users are those whose first cart-or-purchase event has no
null column; only their events count towards session activity.

All functions take events that are already one row per ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import all_present, category_level, event_weekday
from basketry.sources.tables import EVENT_COLUMNS

CART_TYPES = ["cart", "purchase"]
# Columns of the first cart event that the feature tables use.
FIRST_CART_COLUMNS = ["event_id", "event_time", "brand", "price", "user_id", "category_code"]


def _first_row(columns: list[str], condition: Column) -> Column:
    """min over a struct led by (event_time, event_id): the first qualifying row's columns."""
    ordered = ["event_time", "event_id"] + [c for c in columns if c not in ("event_time", "event_id")]
    return F.min(F.when(condition, F.struct(*[F.col(c) for c in ordered])))


def cart_groups(events: DataFrame, first_columns: list[str]) -> DataFrame:
    """One row per carted (user_session, product_id): ``first`` (struct of the first
    cart event's ``first_columns``), ``is_purchased`` and ``bought_at``, the time of
    the first purchase.

    One aggregation replaces first-row deduplication plus a label window: the
    first cart row and the purchase flag are both per-group aggregates, so the
    events shuffle once, after map-side partial aggregation.
    """
    is_cart = F.col("event_type") == "cart"
    return (events
            .where(F.col("user_session").isNotNull() & F.col("event_type").isin(*CART_TYPES))
            .groupBy("user_session", "product_id")
            .agg(_first_row(first_columns, is_cart).alias("first"),
                 F.max((F.col("event_type") == "purchase").cast("int")).alias("is_purchased"),
                 F.min(F.when(F.col("event_type") == "purchase", F.col("event_time"))).alias("bought_at"))
            .where(F.col("first").isNotNull()))


def label_carts(events: DataFrame) -> DataFrame:
    """One labelled row per carted session-product, described by its first cart event."""
    groups = cart_groups(events, ["event_id", "event_time", "user_id", "price"])
    return groups.select("user_session", "product_id", "first.event_id", "first.event_time",
                         "first.user_id", "first.price", F.col("is_purchased").cast("int"))


def _is_complete(events: DataFrame) -> Column:
    """The flag ``complete`` where events carry it in place of some columns, or else a test of all columns."""
    return F.col("complete") if "complete" in events.columns else all_present([c for c in EVENT_COLUMNS if c in events.columns])


def engaged_users(events: DataFrame) -> DataFrame:
    """Users whose first cart-or-purchase event has no null column (one row per user)."""
    complete = _is_complete(events)
    firsts = (events.where(F.col("event_type").isin(*CART_TYPES))
              .groupBy("user_id")
              .agg(F.min(F.struct(F.col("event_time"), F.col("event_id"), complete.alias("complete")))
                   .alias("first")))
    return firsts.where(F.col("first.complete")).select("user_id")


def buying_or_carting_users(events: DataFrame) -> DataFrame:
    """Users with any cart or purchase event (one row per user)."""
    return events.where(F.col("event_type").isin(*CART_TYPES)).select("user_id").distinct()


def session_activity(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events per non-null session, counting only events of ``users``.

    Events are first counted per (session, user), which collapses long sessions
    and very active users before any join; only those counts meet the user
    table.
    """
    per_user = (events.where(F.col("user_session").isNotNull())
                .groupBy("user_session", "user_id").agg(F.count("*").alias("_n")))
    return (per_user.join(users, "user_id", "left_semi")
            .groupBy("user_session").agg(F.sum("_n").alias("activity_count")))


def engaged_user_events(events: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """All events of engaged users, unchanged.

    ``users`` are found in ``events`` unless they are given. As a stored table,
    they let adaptive execution choose the join by their measured size and
    split the events of a very active user over several tasks, which it can't
    do while the join also has to find the users.
    """
    users = engaged_users(events) if users is None else users
    return events.join(users, "user_id", "left_semi").select(*events.columns)


def _feature_columns(groups: DataFrame, activity: DataFrame) -> DataFrame:
    first_time = F.col("first.event_time")
    return (groups.join(activity, "user_session", "left")
            .select(F.col("first.event_id").alias("event_id"),
                    F.col("first.brand").alias("brand"),
                    F.col("first.price").alias("price"),
                    event_weekday(first_time).cast("int").alias("event_weekday"),
                    category_level(F.col("first.category_code"), 0).alias("category_code_level1"),
                    category_level(F.col("first.category_code"), 1).alias("category_code_level2"),
                    F.coalesce(F.col("activity_count"), F.lit(0)).cast("long").alias("activity_count"),
                    F.col("first.user_id").alias("user_id"),
                    F.col("is_purchased").cast("int").alias("is_purchased")))


def cart_features_rfm(events: DataFrame, segments: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Cart features with session activity of engaged users and the shopper's RFM segment.

    Groups whose first cart event has a null column are dropped after
    labelling. ``segments`` has one row per user with ``RFM_label``; users
    without one get null. ``activity`` is counted from ``events`` unless it is given. The RFM segment and ``activity_count`` both include
    the purchase being predicted (label leakage, kept for comparability).
    """
    # Only the columns the features use, plus a completeness flag, travel through
    # the shuffle of the cart groups.
    flagged = events.withColumn("_complete", _is_complete(events))
    groups = cart_groups(flagged, FIRST_CART_COLUMNS + ["_complete"])
    groups = groups.where(F.col("first._complete"))
    if activity is None:
        activity = session_activity(events, engaged_users(events))
    features = _feature_columns(groups, activity)
    return (features.join(segments.select("user_id", "RFM_label"), "user_id", "left")
            .select("event_id", "brand", "price", "event_weekday", "category_code_level1",
                    "category_code_level2", "activity_count", "RFM_label", "is_purchased"))


def cart_features_base(complete_events: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Cart features over complete events only, without RFM.

    Input must already exclude events with any null column; activity counts
    events of users with any cart or purchase event, unless ``activity`` is given.
    """
    groups = cart_groups(complete_events, FIRST_CART_COLUMNS)
    if activity is None:
        activity = session_activity(complete_events, buying_or_carting_users(complete_events))
    return _feature_columns(groups, activity).select(
        "event_id", "brand", "price", "event_weekday", "category_code_level1",
        "category_code_level2", "activity_count", "is_purchased")


def label_rates(features: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (null kept as its own row): carts, purchased and purchase_rate."""
    return (features.groupBy(key)
            .agg(F.count("*").alias("carts"), F.sum("is_purchased").cast("long").alias("purchased"))
            .withColumn("purchase_rate", F.col("purchased") / F.col("carts")))
