"""Streaming jobs over the event feed.

The feed is a folder of Parquet files with the ``shop_events`` schema; files
are read in arrival order, a few per micro-batch. Every job first drops
replays with Spark's streaming deduplication on ``event_id`` (state keyed by
id, no watermark, because a replay or a late row may arrive days later and
must still be matched or counted). Aggregates are then kept in Spark's state
store and, in update mode, each micro-batch hands the changed groups to a
``ChangelogTable``. Restarting from the same ``state_dir`` resumes from the
checkpointed offsets and state without loss or double counting.

State lives in RocksDB with a bounded cache, so it may outgrow the executors'
memory; a feed that was started with another state store keeps that one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.columns import days_before, event_date, exact_money, hour_start, timestamp_literal
from basketry.sources.tables import EVENTS_SCHEMA
from basketry.streaming.changelog import ChangelogTable

RFM_AS_OF = dt.datetime(2019, 11, 1)


def event_feed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The event feed as a stream, replays removed."""
    stream = (spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    return stream.dropDuplicates(["event_id"])


COMPACT_EVERY = 50
_STORE = "spark.sql.streaming.stateStore."
STATE_STORE = {
    _STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STORE + "rocksdb.boundedMemoryUsage": "true",
    _STORE + "rocksdb.changelogCheckpointing.enabled": "true",
}


def _run(updates: DataFrame, table: ChangelogTable, state_dir: str, name: str, until_caught_up: bool,
         on_batch: Callable[[DataFrame, int], None] | None = None,
         also_compact: tuple[ChangelogTable, ...] = ()) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch, batch_id)
        else:
            table.write_batch(batch, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            for t in (table, *also_compact):
                t.compact(batch.sparkSession, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", os.path.join(state_dir, name, "checkpoint")))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    # A query takes these settings when it starts; the session's own stay as they are.
    conf = updates.sparkSession.conf
    earlier = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in earlier.items():
            conf.unset(key) if value is None else conf.set(key, value)
    if until_caught_up:
        query.awaitTermination()
    return query


# -- per (day, type) and (hour, type) counts --------------------------------------------------

_PERIOD_USER = T.StructType([
    T.StructField("period", T.TimestampNTZType()), T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("events", T.LongType())])


_PERIOD_SUMMARY = T.StructType([
    T.StructField("period", T.TimestampNTZType()), T.StructField("event_type", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("users", T.LongType())])


def _period_counts(spark, landing_dir, state_dir, name, period, until_caught_up, files_per_batch) -> DataFrame:
    """Events per (period, type, user) in state; the output counts users per (period, type).

    Keeping the user in the state key makes distinct users exact: a (period,
    type) gains a user exactly when a new key appears. After recording the
    changed keys, each micro-batch recomputes the output rows of only the
    (period, type) pairs it touched, so late rows update their own period.
    """
    feed = event_feed(spark, landing_dir, files_per_batch)
    updates = feed.groupBy(period.alias("period"), "event_type", "user_id").agg(F.count("*").alias("events"))
    per_user = ChangelogTable(os.path.join(state_dir, name, "per_user"), ["period", "event_type", "user_id"],
                              _PERIOD_USER)
    summary = ChangelogTable(os.path.join(state_dir, name, "table"), ["period", "event_type"], _PERIOD_SUMMARY)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        touched = per_user.write_batch(changed, batch_id).select("period", "event_type").distinct()
        # Few rows, as they grow with the calendar only. Sent to all tasks, they spare a join that gathers each period in one task.
        rows = (per_user.current(spark, before_batch=batch_id + 1)
                .join(F.broadcast(touched), ["period", "event_type"], "left_semi")
                .groupBy("period", "event_type").agg(F.sum("events").alias("events"), F.count("*").alias("users")))
        summary.write_batch(rows, batch_id)

    _run(updates, summary, state_dir, name, until_caught_up, on_batch, also_compact=(per_user,))
    return summary.current(spark)


def daily_event_counts(spark: SparkSession, landing_dir: str, state_dir: str, until_caught_up: bool = True,
                       files_per_batch: int = 1) -> DataFrame:
    """Events and distinct users per (UTC date, event type), current after every batch."""
    period = event_date("event_time").cast("timestamp_ntz")
    out = _period_counts(spark, landing_dir, state_dir, "daily_event_counts", period, until_caught_up,
                         files_per_batch)
    return out.select(
        F.to_date("period").alias("event_date"), "event_type", "events", "users")


def hourly_event_windows(spark: SparkSession, landing_dir: str, state_dir: str, until_caught_up: bool = True,
                         files_per_batch: int = 1) -> DataFrame:
    """Events and distinct users per one-hour event-time window and type; late rows count in their window."""
    period = hour_start("event_time")
    out = _period_counts(spark, landing_dir, state_dir, "hourly_event_windows", period, until_caught_up,
                         files_per_batch)
    return out.select(
        F.col("period").alias("window_start"), "event_type", "events", "users")


# -- per session summary -----------------------------------------------------------------------

_SESSION = T.StructType([
    T.StructField("user_session", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("events", T.LongType()), T.StructField("carts", T.LongType()),
    T.StructField("purchases", T.LongType()), T.StructField("first_event_time", T.TimestampNTZType()),
    T.StructField("last_event_time", T.TimestampNTZType())])


def session_summary(spark: SparkSession, landing_dir: str, state_dir: str, until_caught_up: bool = True,
                    files_per_batch: int = 1) -> DataFrame:
    """Per session: smallest user, event, cart and purchase counts, first and last event time."""
    feed = event_feed(spark, landing_dir, files_per_batch).where(F.col("user_session").isNotNull())
    updates = feed.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    table = ChangelogTable(os.path.join(state_dir, "session_summary", "table"), ["user_session"], _SESSION)
    _run(updates, table, state_dir, "session_summary", until_caught_up)
    return table.current(spark)


# -- cart labels -------------------------------------------------------------------------------

_CART = T.StructType([
    T.StructField("user_session", T.StringType()), T.StructField("product_id", T.LongType()),
    T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("price", T.DoubleType()),
    T.StructField("is_purchased", T.IntegerType())])


def cart_labels(spark: SparkSession, landing_dir: str, state_dir: str, until_caught_up: bool = True,
                files_per_batch: int = 1) -> DataFrame:
    """Per carted (session, product): the first cart event and whether the session bought the product.

    A late cart that precedes the current first cart replaces it; a purchase
    arriving after the cart flips the label to 1.
    """
    feed = (event_feed(spark, landing_dir, files_per_batch)
            .where(F.col("user_session").isNotNull() & F.col("event_type").isin("cart", "purchase")))
    first_cart = F.min(F.when(F.col("event_type") == "cart",
                              F.struct("event_time", "event_id", "user_id", "price")))
    updates = (feed.groupBy("user_session", "product_id")
               .agg(first_cart.alias("first"),
                    F.max((F.col("event_type") == "purchase").cast("int")).alias("is_purchased"))
               .where(F.col("first").isNotNull())
               .select("user_session", "product_id", "first.event_id", "first.event_time", "first.user_id",
                       "first.price", "is_purchased"))
    table = ChangelogTable(os.path.join(state_dir, "cart_labels", "table"), ["user_session", "product_id"], _CART)
    _run(updates, table, state_dir, "cart_labels", until_caught_up)
    return table.current(spark)


# -- RFM metrics -------------------------------------------------------------------------------

_ORDER = T.StructType([
    T.StructField("user_session", T.StringType()), T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("spent", T.DecimalType(28, 2))])
_RFM = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("Recency", T.DoubleType()),
    T.StructField("Frequency", T.LongType()), T.StructField("Monetary", T.DoubleType())])


def rfm_metrics(spark: SparkSession, landing_dir: str, state_dir: str, as_of: dt.datetime = RFM_AS_OF,
                until_caught_up: bool = True, files_per_batch: int = 1) -> DataFrame:
    """Per buying user: Recency, Frequency and Monetary as of ``as_of``, current after every batch.

    Orders (purchase sessions) live in streaming state. Each micro-batch
    records the changed orders, then recomputes only the users they touch:
    the session's buyer now and, if a late purchase moved the session to a
    smaller user id, its previous buyer (who may lose the row entirely).
    """
    feed = (event_feed(spark, landing_dir, files_per_batch)
            .where((F.col("event_type") == "purchase") & F.col("user_session").isNotNull()
                   & (F.col("event_time") < timestamp_literal(as_of))))
    updates = feed.groupBy("user_session").agg(
        F.max("event_time").alias("order_time"), F.min("user_id").alias("user_id"),
        F.sum(exact_money("price")).cast("decimal(28,2)").alias("spent"))
    orders = ChangelogTable(os.path.join(state_dir, "rfm_metrics", "orders"), ["user_session"], _ORDER)
    users = ChangelogTable(os.path.join(state_dir, "rfm_metrics", "table"), ["user_id"], _RFM)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        changed = orders.write_batch(changed, batch_id)
        previous = (orders.current(spark, before_batch=batch_id)
                    .join(changed.select("user_session"), "user_session", "left_semi").select("user_id"))
        touched = changed.select("user_id").union(previous).distinct()
        mine = orders.current(spark, before_batch=batch_id + 1).join(touched, "user_id", "left_semi")
        fresh = mine.groupBy("user_id").agg(
            days_before(F.max("order_time"), as_of).alias("Recency"), F.count("*").alias("Frequency"),
            F.sum("spent").cast("double").alias("Monetary"))
        gone = (touched.join(fresh, "user_id", "left_anti")
                .select("user_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _RFM.fields[1:]],
                        F.lit(True).alias("_deleted")))
        users.write_batch(fresh.withColumn("_deleted", F.lit(False)).unionByName(gone), batch_id)

    _run(updates, users, state_dir, "rfm_metrics", until_caught_up, on_batch, also_compact=(orders,))
    return users.current(spark)
