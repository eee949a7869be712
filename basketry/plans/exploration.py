"""Exploration jobs over ``shop_events``.

"Complete" events have no null in any column (the boosting job's view of the
data); the other summaries count every delivered event. In all jobs a
replayed delivery (a repeated ``event_id``) counts once, while double fires,
which carry their own ids, count separately. Each job has a DuckDB statement
beside it that states the same result over a view named ``shop_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import all_present, category_level
from basketry.operators import explore, returning
from basketry.operators.bootstrap import ratio_intervals
from basketry.operators.dedup import distinct_records, unique_events
from basketry.operators.funnel import ordered_funnel
from basketry.operators.sketches import heavy_hitters
from basketry.sources.sinks import write_table
from basketry.sources.tables import EVENT_COLUMNS, shop_events

# Shared DuckDB fragments: one row per event_id, and the complete subset.
UNIQUE_EVENTS_SQL = "(SELECT DISTINCT ON (event_id) * FROM shop_events)"
COMPLETE_EVENTS_SQL = (
    "(SELECT DISTINCT ON (event_id) * FROM shop_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL "
    "AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL "
    "AND brand IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL)")


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type over all deliveries, with percentages."""
    ev = unique_events(shop_events(spark, data_dir), ["event_type"])
    return explore.event_type_mix(ev)


EVENT_TYPE_MIX_SQL = f"""
SELECT event_type, count(*) AS events, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {UNIQUE_EVENTS_SQL} WHERE event_type IS NOT NULL GROUP BY event_type
"""


def event_type_mix_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type over complete events, with percentages."""
    ev = unique_events(shop_events(spark, data_dir), ["event_type"], complete_only=True)
    return explore.event_type_mix(ev)


EVENT_TYPE_MIX_COMPLETE_SQL = f"""
SELECT event_type, count(*) AS events, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {COMPLETE_EVENTS_SQL} GROUP BY event_type
"""


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete events per brand with each brand's percentage."""
    ev = unique_events(shop_events(spark, data_dir), ["brand"], complete_only=True)
    return explore.brand_share(ev)


BRAND_SHARE_SQL = f"""
SELECT brand, count(*) AS events, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {COMPLETE_EVENTS_SQL} GROUP BY brand
"""


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per UTC day over complete events."""
    ev = shop_events(spark, data_dir).where(all_present(EVENT_COLUMNS))
    return explore.daily_visitors(ev)


DAILY_VISITORS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS visitors
FROM {COMPLETE_EVENTS_SQL} GROUP BY 1
"""


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per UTC day over complete events (HyperLogLog++, 1% rsd)."""
    ev = shop_events(spark, data_dir).where(all_present(EVENT_COLUMNS))
    return explore.approx_daily_visitors(ev)


def returning_visitors(spark: SparkSession, data_dir: str, max_days: int = 30) -> DataFrame:
    """Estimated visitors of each UTC day, and how many of them came again on each of the next ``max_days`` days.

    The sketches of the days are written first; pairs of days are then compared without reading events again.
    """
    events = shop_events(spark, data_dir).where(all_present(EVENT_COLUMNS))
    return returning.returning_visitors(write_table(returning.visitor_sketches(events), "visitor_sketches"), max_days)


def funnel_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion rates between views, carts and purchases with 95% intervals, on complete events."""
    events = unique_events(shop_events(spark, data_dir), ["event_type", "user_id"], complete_only=True)
    users = explore.funnel_counts(events, ["user_id"])
    return ratio_intervals(users, "user_id", {
        "purchase_per_view": ("purchases", "views"), "cart_per_view": ("carts", "views"), "purchase_per_cart": ("purchases", "carts")}, [])


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rates between views, carts and purchases on complete event counts."""
    ev = unique_events(shop_events(spark, data_dir), ["event_type"], complete_only=True)
    return explore.funnel_counts(ev)


FUNNEL_RATES_SQL = f"""
SELECT views, carts, purchases,
       100.0 * purchases / nullif(views, 0) AS purchase_per_view_pct,
       100.0 * carts / nullif(views, 0) AS cart_per_view_pct,
       100.0 * purchases / nullif(carts, 0) AS purchase_per_cart_pct
FROM (SELECT count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM {COMPLETE_EVENTS_SQL})
"""


def category_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and rates per top-level category over complete events."""
    ev = unique_events(shop_events(spark, data_dir), ["event_type", "category_code"], complete_only=True)
    ev = ev.withColumn("level1", category_level("category_code", 0))
    return explore.funnel_counts(ev, ["level1"])


CATEGORY_FUNNEL_RATES_SQL = f"""
SELECT level1, views, carts, purchases,
       100.0 * purchases / nullif(views, 0) AS purchase_per_view_pct,
       100.0 * carts / nullif(views, 0) AS cart_per_view_pct,
       100.0 * purchases / nullif(carts, 0) AS purchase_per_cart_pct
FROM (SELECT split_part(category_code, '.', 1) AS level1,
             count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM {COMPLETE_EVENTS_SQL} GROUP BY 1)
"""


def _purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = unique_events(shop_events(spark, data_dir), complete_only=True)
    return distinct_records(ev.where(F.col("event_type") == "purchase"))


def brand_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete purchase records per brand (replays and double fires count once)."""
    return (_purchase_records(spark, data_dir)
            .groupBy("brand").agg(F.count("*").alias("purchases")))


PURCHASE_RECORDS_SQL = f"""(SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand,
       price, user_id, user_session FROM {COMPLETE_EVENTS_SQL} WHERE event_type = 'purchase')"""

BRAND_PURCHASE_COUNTS_SQL = f"""
SELECT brand, count(*) AS purchases FROM {PURCHASE_RECORDS_SQL} GROUP BY brand
"""


def top_purchased_brands(spark: SparkSession, data_dir: str, k: int = 70) -> DataFrame:
    """The ``k`` brands with most distinct complete purchase records."""
    counts = (_purchase_records(spark, data_dir)
              .groupBy("brand").agg(F.count("*").alias("purchases")))
    return explore.ranked_top(counts, "brand", "purchases", k)


TOP_PURCHASED_BRANDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, brand) AS INTEGER) AS rank, brand, purchases
FROM (SELECT brand, count(*) AS purchases FROM {PURCHASE_RECORDS_SQL} GROUP BY brand)
ORDER BY purchases DESC, brand LIMIT 70
"""


def brand_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top brand's complete-event count as a percentage of the second's and the last's."""
    ev = unique_events(shop_events(spark, data_dir), ["brand"], complete_only=True)
    counts = ev.groupBy("brand").agg(F.count("*").alias("events"))
    return explore.brand_dominance(counts)


BRAND_DOMINANCE_SQL = f"""
WITH c AS (SELECT brand, count(*) AS events FROM {COMPLETE_EVENTS_SQL} GROUP BY brand),
r AS (SELECT brand, events, row_number() OVER (ORDER BY events DESC, brand) AS rn FROM c)
SELECT (SELECT brand FROM r WHERE rn = 1) AS top_brand,
       (SELECT events FROM r WHERE rn = 1) AS top_events,
       (SELECT events FROM r WHERE rn = 2) AS second_events,
       (SELECT min(events) FROM c) AS last_events,
       100.0 * (SELECT events FROM r WHERE rn = 1) / (SELECT events FROM r WHERE rn = 2) AS pct_of_second,
       CASE WHEN (SELECT count(*) FROM c) >= 2
            THEN 100.0 * (SELECT events FROM r WHERE rn = 1) / (SELECT min(events) FROM c) END AS pct_of_last
"""


def _top_sql(key: str, k: int, source: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, {key}) AS INTEGER) AS rank, {key}, events
FROM (SELECT {key}, count(*) AS events FROM {source} WHERE {key} IS NOT NULL GROUP BY {key})
ORDER BY events DESC, {key} LIMIT {k}
"""


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent category codes over all events."""
    ev = unique_events(shop_events(spark, data_dir), ["category_code"])
    return explore.top_values(ev, "category_code", k)


TOP_CATEGORIES_SQL = _top_sql("category_code", 10, UNIQUE_EVENTS_SQL)


def top_categories_complete(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent category codes over complete events."""
    ev = unique_events(shop_events(spark, data_dir), ["category_code"], complete_only=True)
    return explore.top_values(ev, "category_code", k)


TOP_CATEGORIES_COMPLETE_SQL = _top_sql("category_code", 30, COMPLETE_EVENTS_SQL)


def top_brands(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brands with most events over all events."""
    ev = unique_events(shop_events(spark, data_dir), ["brand"])
    return explore.top_values(ev, "brand", k)


TOP_BRANDS_SQL = _top_sql("brand", 10, UNIQUE_EVENTS_SQL)


def top_brands_complete(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` brands with most complete events."""
    ev = unique_events(shop_events(spark, data_dir), ["brand"], complete_only=True)
    return explore.top_values(ev, "brand", k)


TOP_BRANDS_COMPLETE_SQL = _top_sql("brand", 50, COMPLETE_EVENTS_SQL)


def approx_top_brands(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` most frequent brands from mergeable heavy-hitter summaries."""
    ev = unique_events(shop_events(spark, data_dir), ["brand"])
    return heavy_hitters(ev.where(F.col("brand").isNotNull()), "brand", k, epsilon=0.0005)


def daily_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per UTC day and event type."""
    ev = unique_events(shop_events(spark, data_dir), ["event_time", "event_type", "user_id"])
    return explore.daily_type_counts(ev)


DAILY_FUNNEL_COUNTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM {UNIQUE_EVENTS_SQL} GROUP BY 1, 2
"""


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category path with its first two levels, depth, events and category ids."""
    ev = shop_events(spark, data_dir).select("event_id", "category_code", "category_id")
    return explore.category_hierarchy(ev)


CATEGORY_HIERARCHY_SQL = """
SELECT category_code, split_part(category_code, '.', 1) AS level1,
       nullif(split_part(category_code, '.', 2), '') AS level2,
       CAST(len(string_split(category_code, '.')) AS INTEGER) AS depth,
       count(DISTINCT event_id) AS events, count(DISTINCT category_id) AS categories
FROM shop_events WHERE category_code IS NOT NULL GROUP BY category_code
"""


def event_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` events by (event_time, event_id), numbered from 1."""
    return explore.preview(shop_events(spark, data_dir), n, ["event_time", "event_id"])


EVENT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time, event_id) AS INTEGER) AS pos, *
FROM {UNIQUE_EVENTS_SQL} ORDER BY event_time, event_id LIMIT 5
"""


def category_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level category: sessions that viewed it, and how many of those also carted or bought in it.

    Sessions are first reduced to one row per (session, category) with three
    flags, so a long session costs one row per category it touched.
    """
    ev = unique_events(shop_events(spark, data_dir), ["user_session", "event_type", "category_code"])
    touched = (ev.where(F.col("user_session").isNotNull() & F.col("category_code").isNotNull())
               .groupBy("user_session", category_level("category_code", 0).alias("level1"))
               .agg(F.max((F.col("event_type") == "view").cast("int")).alias("_viewed"),
                    F.max((F.col("event_type") == "cart").cast("int")).alias("_carted"),
                    F.max((F.col("event_type") == "purchase").cast("int")).alias("_bought")))
    viewed = F.col("_viewed") == 1
    return (touched.groupBy("level1")
            .agg(F.count_if(viewed).alias("viewing_sessions"),
                 F.count_if(viewed & (F.col("_carted") == 1)).alias("carting_sessions"),
                 F.count_if(viewed & (F.col("_bought") == 1)).alias("buying_sessions"))
            .withColumn("cart_reach_rate", F.try_divide(F.col("carting_sessions").cast("double"),
                                                        F.col("viewing_sessions")))
            .withColumn("purchase_reach_rate", F.try_divide(F.col("buying_sessions").cast("double"),
                                                            F.col("viewing_sessions"))))


CATEGORY_SESSION_FUNNEL_SQL = f"""
WITH s AS (SELECT user_session, split_part(category_code, '.', 1) AS level1,
                  max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
                  max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
                  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
           FROM {UNIQUE_EVENTS_SQL} WHERE user_session IS NOT NULL AND category_code IS NOT NULL GROUP BY 1, 2)
SELECT level1, count(*) FILTER (WHERE v = 1) AS viewing_sessions,
       count(*) FILTER (WHERE v = 1 AND c = 1) AS carting_sessions,
       count(*) FILTER (WHERE v = 1 AND p = 1) AS buying_sessions,
       (count(*) FILTER (WHERE v = 1 AND c = 1))::DOUBLE / nullif(count(*) FILTER (WHERE v = 1), 0) AS cart_reach_rate,
       (count(*) FILTER (WHERE v = 1 AND p = 1))::DOUBLE / nullif(count(*) FILTER (WHERE v = 1), 0) AS purchase_reach_rate
FROM s GROUP BY level1
"""


def brand_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, carts and purchases per brand and price quartile band, to see how price-sensitive a brand's buyers are."""
    return explore.brand_price_bands(unique_events(shop_events(spark, data_dir), ["brand", "price", "event_type"]))


BRAND_PRICE_BANDS_SQL = f"""
WITH e AS (SELECT * FROM {UNIQUE_EVENTS_SQL} WHERE brand IS NOT NULL),
q AS (SELECT brand, quantile_cont(price, [0.25, 0.5, 0.75]) AS q FROM e GROUP BY brand)
SELECT brand, CAST(CASE WHEN price <= q[1] THEN 1 WHEN price <= q[2] THEN 2 WHEN price <= q[3] THEN 3 ELSE 4 END AS INTEGER) AS band,
       min(price) AS min_price, max(price) AS max_price, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM e JOIN q USING (brand) GROUP BY 1, 2
"""


def ordered_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shoppers view a product, then cart it, then buy it, and how long each step takes."""
    columns = ["event_id", "event_time", "event_type", "product_id", "user_id", "user_session"]
    return ordered_funnel(unique_events(shop_events(spark, data_dir), columns))
