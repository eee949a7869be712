"""Cart jobs: labels, session activity, feature tables and their summaries.

``cart_features_rfm`` drops incomplete carts after labelling and attaches the
shopper's RFM segment; ``cart_features_base`` drops every incomplete event
first and carries no segment. Both write their table below the session's
checkpoint folder and return the stored copy, so model jobs start from files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import all_present, event_date
from basketry.operators import carts, history, rfm
from basketry.operators.dedup import unique_events
from basketry.operators.encoding import label_encode
from basketry.operators.sampling import balanced_sample, train_test_split
from basketry.plans.customers import AS_OF
from basketry.sources.sinks import write_table
from basketry.sources.tables import EVENT_COLUMNS, shop_events

SPLIT_SEED = 5
BALANCE_SEED = 27
FOLDS = 5
CATEGORICAL = ["brand", "event_weekday", "category_code_level1", "category_code_level2", "RFM_label"]


# What each step reads of an event; replays are removed on these columns alone, so no others are shuffled.
LABEL_COLUMNS = ["event_id", "event_time", "event_type", "product_id", "price", "user_id", "user_session"]
FEATURE_COLUMNS = [*LABEL_COLUMNS, "brand", "category_code"]
ACTIVITY_COLUMNS = ["event_id", "event_type", "user_id", "user_session"]


def _flagged_events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per event id with ``columns`` and ``complete``: whether none of the event's columns is null."""
    events = shop_events(spark, data_dir).withColumn("complete", all_present(EVENT_COLUMNS))
    return unique_events(events, [*columns, "complete"])


def label_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per carted session-product."""
    return carts.label_carts(unique_events(shop_events(spark, data_dir), LABEL_COLUMNS))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per session, counting engaged users only."""
    users = carts.engaged_users(_flagged_events(spark, data_dir, ["event_id", "event_time", "event_type", "user_id"]))
    return carts.session_activity(unique_events(shop_events(spark, data_dir), ["event_id", "user_id", "user_session"]), users)


def engaged_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of engaged users."""
    events = shop_events(spark, data_dir)
    # Replays don't change which event of a user comes first.
    users = write_table(carts.engaged_users(events), "engaged_users")
    return carts.engaged_user_events(unique_events(events), users)


def build_cart_features_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM cart feature table as a plan that isn't written yet.

    Replays are removed once; labels, activity and segments all read the stored result.
    """
    events = write_table(_flagged_events(spark, data_dir, FEATURE_COLUMNS), "cart_events")
    return carts.cart_features_rfm(events, rfm.rfm_segments(events, AS_OF))


def cart_features_rfm(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build and write the RFM cart feature table; returns the stored table."""
    return write_table(build_cart_features_rfm(spark, data_dir), "cart_features_rfm", path)


def build_cart_features_base(spark: SparkSession, data_dir: str) -> DataFrame:
    events = shop_events(spark, data_dir)
    counted = unique_events(events, ACTIVITY_COLUMNS, complete_only=True)
    activity = carts.session_activity(counted, carts.buying_or_carting_users(counted))
    return carts.cart_features_base(unique_events(events, FEATURE_COLUMNS, complete_only=True), activity)


def cart_features_base(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build and write the cart feature checkpoint (complete events only, no RFM)."""
    return write_table(build_cart_features_base(spark, data_dir), "cart_features_base", path)


def build_cart_features_at_cart_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features as of the cart event, with the cart's ``day`` and the time of the first purchase, ``bought_at``.

    Replays are removed once, and the cleaned events and the daily customer metrics are stored, since several steps read them.
    """
    events = write_table(_flagged_events(spark, data_dir, FEATURE_COLUMNS), "cart_events")
    groups = write_table(history.carts_with_activity(events), "carts_with_activity")
    last_day = groups.agg(F.max(event_date(F.col("first.event_time")))).first()[0] or dt.date.min
    metrics = write_table(history.daily_metrics(events, last_day), "daily_rfm_metrics")
    return history.cart_time_features(groups, metrics, history.daily_cut_points(metrics))


def cart_features_at_cart_time(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build and write the cart table from what was known when the item was carted.

    Like ``cart_features_rfm``, but activity ends with the cart event and the segment is that of the morning of its day.
    Later events change nothing but ``is_purchased``, so models trained on it don't see the purchase that they predict.
    """
    features = build_cart_features_at_cart_time(spark, data_dir).select(*history.CART_TIME_FEATURES, "is_purchased")
    return write_table(features, "cart_features_at_cart_time", path)


def encoded_cart_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The RFM cart table with categorical columns replaced by integer codes, written."""
    features = cart_features_rfm(spark, data_dir)
    return write_table(label_encode(features, CATEGORICAL), "encoded_cart_features", path)


def segment_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-to-purchase rate per RFM segment (null segment as its own row)."""
    return carts.label_rates(build_cart_features_rfm(spark, data_dir), "RFM_label")


def weekday_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled carts bought, per weekday of the cart."""
    return carts.label_rates(build_cart_features_base(spark, data_dir), "event_weekday")


def brand_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: labelled carts, how many were bought, the rate and the mean cart price."""
    features = build_cart_features_base(spark, data_dir)
    return (features.groupBy("brand")
            .agg(F.count("*").alias("carts"), F.sum("is_purchased").cast("long").alias("purchased"),
                 F.avg("price").alias("mean_price"))
            .select("brand", "carts", "purchased", (F.col("purchased") / F.col("carts")).alias("purchase_rate"),
                    "mean_price"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts per label in the base table, with the per-class size after balancing."""
    counts = build_cart_features_base(spark, data_dir).groupBy("is_purchased").agg(F.count("*").alias("carts"))
    summary = counts.agg(F.sum("carts").alias("_all"), F.min("carts").alias("_min"), F.count("*").alias("_k"))
    return (counts.crossJoin(F.broadcast(summary))
            .select("is_purchased", "carts",
                    F.when(F.col("_k") < 2, F.lit(0)).otherwise(F.col("_min")).cast("long").alias("balanced_carts"),
                    (F.col("carts") / F.col("_all")).alias("share")))


def balanced_cart_sample(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Equally many carts of each class without replacement (seed 27)."""
    features = cart_features_base(spark, data_dir)
    return balanced_sample(features, "is_purchased", "event_id", BALANCE_SEED, n)


def split_rfm_features(features: DataFrame) -> DataFrame:
    """The RFM cart table with ``split`` (train/test, seed 5) and ``fold`` (0-4 on training rows)."""
    return train_test_split(features, "event_id", SPLIT_SEED, 0.75, folds=FOLDS)


def cart_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.75 n) training carts, the rest test."""
    return split_rfm_features(cart_features_rfm(spark, data_dir)).select("event_id", "split")


def cart_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation folds over the training carts."""
    split = split_rfm_features(cart_features_rfm(spark, data_dir))
    return split.where(F.col("split") == "train").select("event_id", "fold")


_UNIQUE = "(SELECT DISTINCT ON (event_id) * FROM shop_events)"
_COMPLETE_PRED = ("event_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL "
                  "AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL "
                  "AND user_id IS NOT NULL AND user_session IS NOT NULL")

LABEL_CARTS_SQL = f"""
WITH e AS {_UNIQUE},
g AS (SELECT user_session, product_id,
             arg_min(struct_pack(event_id := event_id, event_time := event_time, user_id := user_id, price := price),
                     struct_pack(t := event_time, i := event_id)) FILTER (WHERE event_type = 'cart') AS f,
             max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS is_purchased
      FROM e WHERE user_session IS NOT NULL GROUP BY 1, 2)
SELECT user_session, product_id, f.event_id AS event_id, f.event_time AS event_time, f.user_id AS user_id,
       f.price AS price, CAST(is_purchased AS INTEGER) AS is_purchased
FROM g WHERE f IS NOT NULL
"""

ENGAGED_USERS_SQL = f"""(SELECT user_id FROM (
    SELECT user_id, arg_min({_COMPLETE_PRED}, struct_pack(t := event_time, i := event_id)) AS ok
    FROM {_UNIQUE} WHERE event_type IN ('cart', 'purchase') GROUP BY user_id) WHERE ok)"""

SESSION_ACTIVITY_SQL = f"""
SELECT user_session, count(*) AS activity_count FROM {_UNIQUE}
WHERE user_session IS NOT NULL AND user_id IN {ENGAGED_USERS_SQL} GROUP BY user_session
"""

ENGAGED_USER_EVENTS_SQL = f"""
SELECT * FROM {_UNIQUE} WHERE user_id IN {ENGAGED_USERS_SQL}
"""


def _cart_features_sql(source: str, activity_users: str, with_rfm: bool) -> str:
    rfm = ""
    rfm_col = ""
    if with_rfm:
        from basketry.plans.customers import RFM_SEGMENTS_SQL
        rfm = f"LEFT JOIN ({RFM_SEGMENTS_SQL}) seg ON seg.user_id = g.f.user_id"
        rfm_col = "seg.RFM_label AS RFM_label,"
    return f"""
WITH e AS {source},
g AS (SELECT user_session, product_id,
             arg_min(struct_pack(event_id := event_id, event_time := event_time, event_type := event_type,
                                 product_id := product_id, category_id := category_id, category_code := category_code,
                                 brand := brand, price := price, user_id := user_id, user_session := user_session),
                     struct_pack(t := event_time, i := event_id)) FILTER (WHERE event_type = 'cart') AS f,
             max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS is_purchased
      FROM e WHERE user_session IS NOT NULL AND event_type IN ('cart', 'purchase') GROUP BY 1, 2),
a AS (SELECT user_session, count(*) AS activity_count FROM e
      WHERE user_session IS NOT NULL AND user_id IN {activity_users} GROUP BY 1)
SELECT g.f.event_id AS event_id, g.f.brand AS brand, g.f.price AS price,
       CAST(isodow(g.f.event_time) - 1 AS INTEGER) AS event_weekday,
       nullif(split_part(g.f.category_code, '.', 1), '') AS category_code_level1,
       nullif(split_part(g.f.category_code, '.', 2), '') AS category_code_level2,
       coalesce(a.activity_count, 0) AS activity_count, {rfm_col}
       CAST(g.is_purchased AS INTEGER) AS is_purchased
FROM g LEFT JOIN a ON a.user_session = g.user_session {rfm}
WHERE g.f IS NOT NULL AND g.f.event_id IS NOT NULL AND g.f.event_time IS NOT NULL AND g.f.event_type IS NOT NULL
  AND g.f.product_id IS NOT NULL AND g.f.category_id IS NOT NULL AND g.f.category_code IS NOT NULL
  AND g.f.brand IS NOT NULL AND g.f.price IS NOT NULL AND g.f.user_id IS NOT NULL AND g.f.user_session IS NOT NULL
"""


CART_FEATURES_RFM_SQL = _cart_features_sql(_UNIQUE, ENGAGED_USERS_SQL, True)

_COMPLETE = f"(SELECT DISTINCT ON (event_id) * FROM shop_events WHERE {_COMPLETE_PRED})"
CART_FEATURES_BASE_SQL = _cart_features_sql(
    _COMPLETE, f"(SELECT user_id FROM {_COMPLETE} WHERE event_type IN ('cart', 'purchase'))", False)

SEGMENT_PURCHASE_RATES_SQL = f"""
SELECT RFM_label, count(*) AS carts, sum(is_purchased) AS purchased, sum(is_purchased) / count(*) AS purchase_rate
FROM ({CART_FEATURES_RFM_SQL}) GROUP BY RFM_label
"""

WEEKDAY_PURCHASE_RATES_SQL = f"""
SELECT event_weekday, count(*) AS carts, sum(is_purchased) AS purchased, sum(is_purchased) / count(*) AS purchase_rate
FROM ({CART_FEATURES_BASE_SQL}) GROUP BY event_weekday
"""

BRAND_CART_CONVERSION_SQL = f"""
SELECT brand, count(*) AS carts, sum(is_purchased) AS purchased, sum(is_purchased) / count(*) AS purchase_rate,
       avg(price) AS mean_price
FROM ({CART_FEATURES_BASE_SQL}) GROUP BY brand
"""

CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT is_purchased, count(*) AS carts FROM ({CART_FEATURES_BASE_SQL}) GROUP BY 1)
SELECT is_purchased, carts,
       CASE WHEN (SELECT count(*) FROM c) < 2 THEN 0 ELSE (SELECT min(carts) FROM c) END AS balanced_carts,
       carts / (SELECT sum(carts) FROM c) AS share
FROM c
"""


def _encoded_sql() -> str:
    cols = CATEGORICAL
    ctes = []
    sel = []
    for c in cols:
        ctes.append(f"v_{c} AS (SELECT CAST({c} AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY CAST({c} AS VARCHAR)) - 1 AS INTEGER) AS code "
                    f"FROM (SELECT DISTINCT {c} FROM f WHERE {c} IS NOT NULL))")
        sel.append(f"coalesce((SELECT code FROM v_{c} WHERE v_{c}.v = CAST(f.{c} AS VARCHAR)), "
                   f"(SELECT CAST(count(*) AS INTEGER) FROM v_{c})) AS {c}")
    return (f"WITH f AS ({CART_FEATURES_RFM_SQL}), " + ", ".join(ctes) +
            " SELECT event_id, " + sel[0] + ", price, " + sel[1] + ", " + sel[2] + ", " + sel[3] +
            ", activity_count, " + sel[4] + ", is_purchased FROM f")


ENCODED_CART_FEATURES_SQL = _encoded_sql()


def hourly_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of day of the first cart event: carts, carts never bought, and their share."""
    labelled = label_carts(spark, data_dir)
    return (labelled.groupBy(F.hour("event_time").cast("int").alias("cart_hour"))
            .agg(F.count("*").alias("carts"), F.count_if(F.col("is_purchased") == 0).alias("abandoned"))
            .withColumn("abandonment_rate", F.col("abandoned") / F.col("carts")))


HOURLY_CART_ABANDONMENT_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS cart_hour, count(*) AS carts,
       count(*) FILTER (WHERE is_purchased = 0) AS abandoned,
       count(*) FILTER (WHERE is_purchased = 0) / count(*) AS abandonment_rate
FROM ({LABEL_CARTS_SQL}) GROUP BY 1
"""

CART_FEATURES_AT_CART_TIME_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_session, product_id ORDER BY event_time, event_id) AS r
                         FROM e WHERE event_type = 'cart' AND user_session IS NOT NULL)
          WHERE r = 1 AND brand IS NOT NULL AND category_code IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND category_id IS NOT NULL),
seen AS (SELECT event_id, count(*) OVER (PARTITION BY user_session ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS activity_count FROM e),
days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM first),
orders AS (SELECT day, user_session, max(event_time) AS t, min(user_id) AS user_id, sum(CAST(price AS DECIMAL(18,2))) AS spent
           FROM days JOIN e ON event_time < day WHERE event_type = 'purchase' AND user_session IS NOT NULL GROUP BY day, user_session),
m AS (SELECT day, user_id, date_diff('microsecond', max(t), CAST(day AS TIMESTAMP)) / 86400000000.0 AS r, count(*) AS f, CAST(sum(spent) AS DOUBLE) AS mo
      FROM orders GROUP BY day, user_id),
q AS (SELECT day, quantile_cont(r, [0.25, 0.5, 0.75]) AS qr, quantile_cont(f, [0.25, 0.5, 0.75]) AS qf, quantile_cont(mo, [0.25, 0.5, 0.75]) AS qm FROM m GROUP BY day),
s AS (SELECT day, user_id,
        CASE WHEN r <= qr[1] THEN 1 WHEN r <= qr[2] THEN 2 WHEN r <= qr[3] THEN 3 ELSE 4 END
        + CASE WHEN f <= qf[1] THEN 4 WHEN f <= qf[2] THEN 3 WHEN f <= qf[3] THEN 2 ELSE 1 END
        + CASE WHEN mo <= qm[1] THEN 4 WHEN mo <= qm[2] THEN 3 WHEN mo <= qm[3] THEN 2 ELSE 1 END AS score
      FROM m JOIN q USING (day))
SELECT f.event_id, brand, price, CAST(isodow(event_time) - 1 AS INTEGER) AS event_weekday,
       split_part(category_code, '.', 1) AS category_code_level1, nullif(split_part(category_code, '.', 2), '') AS category_code_level2, activity_count,
       CASE WHEN score >= 10 THEN 'Lost' WHEN score = 9 THEN 'Hibernating' WHEN score = 8 THEN 'Can’t Lose Them' WHEN score = 7 THEN 'About To Sleep'
            WHEN score = 6 THEN 'Promising' WHEN score = 5 THEN 'Potential Loyalist' WHEN score = 4 THEN 'Loyal Customers' WHEN score = 3 THEN 'Champions' END AS RFM_label,
       CAST(EXISTS (SELECT 1 FROM e WHERE event_type = 'purchase' AND e.user_session = f.user_session AND e.product_id = f.product_id) AS INTEGER) AS is_purchased
FROM first f JOIN seen USING (event_id) LEFT JOIN s ON s.user_id = f.user_id AND s.day = CAST(event_time AS DATE)
"""
