"""Exploratory summaries of the event table: mixes, shares, top-k and funnels.

Each operator takes events that are already one row per ``event_id`` (see
``operators.dedup.unique_events``) unless its docstring says otherwise. Group
keys that are null are skipped, as value counts do.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import category_depth, category_level, event_date, percent
from basketry.operators.ranking import running_totals


def with_total_share(counts: DataFrame, count_col: str, share_col: str = "pct") -> DataFrame:
    """Add ``100 x count / total`` where the total is a one-row aggregate.

    The total is joined as a single broadcast row, so no window over the whole
    table (and no single-partition shuffle) is needed.
    """
    total = counts.agg(F.sum(count_col).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn(share_col, percent(F.col(count_col), F.col("_total")))
            .drop("_total"))


def event_type_mix(events: DataFrame) -> DataFrame:
    """Events per type with each type's percentage of all events."""
    counts = (events.where(F.col("event_type").isNotNull())
              .groupBy("event_type").agg(F.count("*").alias("events")))
    return with_total_share(counts, "events")


def brand_share(events: DataFrame) -> DataFrame:
    """Events per brand with each brand's percentage of the counted events."""
    counts = (events.where(F.col("brand").isNotNull())
              .groupBy("brand").agg(F.count("*").alias("events")))
    return with_total_share(counts, "events")


def ranked_top(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """The ``k`` rows with largest ``count_col``, ties by ``key`` ascending, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    k rows per partition (``TakeOrderedAndProject``); the rank window then runs
    over at most k rows.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, count_col)


def top_values(events: DataFrame, key: str, k: int, count_col: str = "events") -> DataFrame:
    """Most frequent non-null values of ``key``."""
    counts = (events.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count("*").alias(count_col)))
    return ranked_top(counts, key, count_col, k)


def daily_visitors(events: DataFrame) -> DataFrame:
    """Distinct users per calendar day. Replays do not change distinct counts."""
    return (events.groupBy(event_date("event_time").alias("event_date"))
            .agg(F.count_distinct("user_id").alias("visitors")))


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day estimated with HyperLogLog++ (memory per day is fixed by ``rsd``)."""
    return (events.groupBy(event_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("visitors")))


def _type_count(name: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(name))


def funnel_counts(events: DataFrame, by: list[Column | str] | None = None) -> DataFrame:
    """View, cart and purchase counts with the three conversion rates (percent, on event counts)."""
    aggs = [_type_count("view").alias("views"), _type_count("cart").alias("carts"),
            _type_count("purchase").alias("purchases")]
    grouped = events.groupBy(*by).agg(*aggs) if by else events.agg(*aggs)
    return (grouped
            .withColumn("purchase_per_view_pct", percent(F.col("purchases"), F.col("views")))
            .withColumn("cart_per_view_pct", percent(F.col("carts"), F.col("views")))
            .withColumn("purchase_per_cart_pct", percent(F.col("purchases"), F.col("carts"))))


def brand_dominance(brand_counts: DataFrame) -> DataFrame:
    """Top brand's count against the second largest and the smallest brand count.

    Input: one row per brand with ``events``. Both sides are one-row aggregates
    over the per-brand table (a top-2 selection and a min/count), joined as
    single rows.
    """
    top2 = ranked_top(brand_counts, "brand", "events", 2)
    leaders = top2.agg(
        F.max(F.when(F.col("rank") == 1, F.col("brand"))).alias("top_brand"),
        F.max(F.when(F.col("rank") == 1, F.col("events"))).alias("top_events"),
        F.max(F.when(F.col("rank") == 2, F.col("events"))).alias("second_events"))
    tail = brand_counts.agg(F.min("events").alias("last_events"))
    return (leaders.crossJoin(F.broadcast(tail))
            .withColumn("pct_of_second", percent(F.col("top_events"), F.col("second_events")))
            .withColumn("pct_of_last", F.when(F.col("second_events").isNotNull(),
                                              percent(F.col("top_events"), F.col("last_events")))))


def category_hierarchy(events: DataFrame) -> DataFrame:
    """One row per category path: first two levels, depth, distinct events and category ids."""
    return (events.where(F.col("category_code").isNotNull())
            .groupBy("category_code")
            .agg(F.count_distinct("event_id").alias("events"),
                 F.count_distinct("category_id").alias("categories"))
            .select("category_code",
                    category_level("category_code", 0).alias("level1"),
                    category_level("category_code", 1).alias("level2"),
                    category_depth("category_code").cast("int").alias("depth"),
                    "events", "categories"))


def daily_type_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per (UTC date, event type)."""
    return (events.groupBy(event_date("event_time").alias("event_date"), "event_type")
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users")))


def preview(events: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` distinct rows by ``order``, which identifies them, with their position 1..n.

    The wanted keys are found first, so whole rows are only fetched for them.
    """
    keys = events.select(*[F.col(c).alias(f"_{c}") for c in order]).distinct().orderBy(*[f"_{c}" for c in order]).limit(n)
    # At most n keys: broadcast.
    wanted = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in order])
    top = events.join(F.broadcast(keys), wanted, "left_semi").distinct()
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("pos"), *events.columns)


def brand_price_bands(events: DataFrame) -> DataFrame:
    """Events, carts and purchases per brand and quarter of its price range, with each band's lowest and highest price.

    Bands end at the brand's own price quartiles, interpolated between neighbouring prices. A price is at most such a
    quartile exactly if its first place in the brand's price order (from 0) is at most the quartile's, (n - 1) p, rounded
    down. So running counts over distinct prices give the band, and no quartile is computed.
    """
    prices = events.where(F.col("brand").isNotNull()).groupBy("brand", "price").agg(
        F.count("*").alias("events"), _type_count("cart").alias("carts"), _type_count("purchase").alias("purchases"))
    placed = running_totals(prices, ["brand"], "price", {"events": F.col("events")})
    beyond = [(F.expr(f"cum_events - events > (total_events - 1) * {k} div 4")).cast("int") for k in (1, 2, 3)]
    return (placed.withColumn("band", sum(beyond, F.lit(1))).groupBy("brand", "band")
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.sum("events").alias("events"),
                 F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases")))
