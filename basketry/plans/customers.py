"""Customer jobs: purchase sessions, RFM metrics, quartiles and segments.

All jobs use ``as_of`` = 2019-11-01 00:00:00, the midnight after the month of
events, and read ``shop_events`` with replays removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import rfm
from basketry.operators.dedup import unique_events
from basketry.sources.tables import shop_events

AS_OF = dt.datetime(2019, 11, 1)
ORDER_COLUMNS = ["event_time", "event_type", "price", "user_id", "user_session"]


def _orders(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ev = unique_events(shop_events(spark, data_dir), ORDER_COLUMNS)
    return rfm.session_orders(ev, as_of)


def session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase session before the cut-off: last purchase time, buyer, items and spend."""
    return _orders(spark, data_dir).drop("_spent")


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, Frequency and Monetary per buying user."""
    return rfm.rfm_metrics(_orders(spark, data_dir), AS_OF)


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, interpolated quartiles of the three metrics."""
    return rfm.rfm_quartiles(rfm_metrics(spark, data_dir), exact=True)


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the three metrics from ``percentile_approx`` (rank error about n / 10,000)."""
    return rfm.rfm_quartiles(rfm_metrics(spark, data_dir), exact=False)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying user scored by the exact quartiles and named by segment."""
    return rfm.segment_users(rfm_metrics(spark, data_dir), exact=True)


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments scored against approximate quartiles, for very large user counts."""
    return rfm.segment_users(rfm_metrics(spark, data_dir), exact=False)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recency, frequency and spend, and user count, per segment."""
    return rfm.segment_profile(rfm_segments(spark, data_dir))


_UNIQUE = "(SELECT DISTINCT ON (event_id) * FROM shop_events)"

SESSION_ORDERS_SQL = f"""
SELECT user_session, max(event_time) AS order_time, min(user_id) AS user_id, count(*) AS items,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS money_spent
FROM {_UNIQUE}
WHERE event_type = 'purchase' AND user_session IS NOT NULL AND event_time < TIMESTAMP '2019-11-01 00:00:00'
GROUP BY user_session
"""

_ORDERS_EXACT = f"""(SELECT user_session, max(event_time) AS order_time, min(user_id) AS user_id,
       sum(CAST(price AS DECIMAL(18,2))) AS spent
FROM {_UNIQUE}
WHERE event_type = 'purchase' AND user_session IS NOT NULL AND event_time < TIMESTAMP '2019-11-01 00:00:00'
GROUP BY user_session)"""

RFM_METRICS_SQL = f"""
SELECT user_id,
       date_diff('microsecond', max(order_time), TIMESTAMP '2019-11-01 00:00:00') / 86400000000.0 AS Recency,
       count(*) AS Frequency, CAST(sum(spent) AS DOUBLE) AS Monetary
FROM {_ORDERS_EXACT} GROUP BY user_id
"""

RFM_QUARTILES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL})
SELECT 'Recency' AS metric, quantile_cont(Recency, 0.25) AS q25, quantile_cont(Recency, 0.5) AS q50,
       quantile_cont(Recency, 0.75) AS q75 FROM m
UNION ALL
SELECT 'Frequency', quantile_cont(Frequency, 0.25), quantile_cont(Frequency, 0.5), quantile_cont(Frequency, 0.75) FROM m
UNION ALL
SELECT 'Monetary', quantile_cont(Monetary, 0.25), quantile_cont(Monetary, 0.5), quantile_cont(Monetary, 0.75) FROM m
"""

RFM_SEGMENTS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
q AS (SELECT quantile_cont(Recency, [0.25, 0.5, 0.75]) AS r, quantile_cont(Frequency, [0.25, 0.5, 0.75]) AS f,
             quantile_cont(Monetary, [0.25, 0.5, 0.75]) AS mo FROM m),
s AS (SELECT m.*,
        CAST(CASE WHEN Recency <= r[1] THEN 1 WHEN Recency <= r[2] THEN 2 WHEN Recency <= r[3] THEN 3 ELSE 4 END AS INTEGER) AS R_Quartile,
        CAST(CASE WHEN Frequency <= f[1] THEN 4 WHEN Frequency <= f[2] THEN 3 WHEN Frequency <= f[3] THEN 2 ELSE 1 END AS INTEGER) AS F_Quartile,
        CAST(CASE WHEN Monetary <= mo[1] THEN 4 WHEN Monetary <= mo[2] THEN 3 WHEN Monetary <= mo[3] THEN 2 ELSE 1 END AS INTEGER) AS M_Quartile
      FROM m, q)
SELECT *, CAST(R_Quartile AS VARCHAR) || CAST(F_Quartile AS VARCHAR) || CAST(M_Quartile AS VARCHAR) AS RFM_segmentation,
       CAST(R_Quartile + F_Quartile + M_Quartile AS INTEGER) AS RFM_score,
       CASE WHEN R_Quartile + F_Quartile + M_Quartile >= 10 THEN 'Lost'
            WHEN R_Quartile + F_Quartile + M_Quartile = 9 THEN 'Hibernating'
            WHEN R_Quartile + F_Quartile + M_Quartile = 8 THEN 'Can’t Lose Them'
            WHEN R_Quartile + F_Quartile + M_Quartile = 7 THEN 'About To Sleep'
            WHEN R_Quartile + F_Quartile + M_Quartile = 6 THEN 'Promising'
            WHEN R_Quartile + F_Quartile + M_Quartile = 5 THEN 'Potential Loyalist'
            WHEN R_Quartile + F_Quartile + M_Quartile = 4 THEN 'Loyal Customers'
            ELSE 'Champions' END AS RFM_label
FROM s
"""

SEGMENT_PROFILE_SQL = f"""
SELECT RFM_label, round_even(avg(Recency), 1) AS RecencyMean,
       CAST(round_even(avg(CAST(Frequency AS DECIMAL(20,0))), 1) AS DOUBLE) AS FrequencyMean,
       CAST(round_even(avg(CAST(Monetary AS DECIMAL(18,2))), 1) AS DOUBLE) AS MonetaryMean,
       count(*) AS Count
FROM ({RFM_SEGMENTS_SQL}) GROUP BY RFM_label
"""


def repeat_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer segment: buying users, those with two or more purchase sessions, and their share."""
    return (rfm_segments(spark, data_dir).groupBy("RFM_label")
            .agg(F.count("*").alias("users"), F.count_if(F.col("Frequency") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_share", F.col("repeat_buyers") / F.col("users")))


REPEAT_BUYER_SHARE_SQL = f"""
SELECT RFM_label, count(*) AS users, count(*) FILTER (WHERE Frequency >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE Frequency >= 2) / count(*) AS repeat_share
FROM ({RFM_SEGMENTS_SQL}) GROUP BY RFM_label
"""


def segment_migration(spark: SparkSession, data_dir: str, before: dt.datetime = AS_OF - dt.timedelta(days=7),
                      after: dt.datetime = AS_OF) -> DataFrame:
    """How buying users moved between segments from ``before`` to ``after``, each with its own quartiles.

    A null label means that the user had not bought yet. ``share`` is of all users with the same earlier label.
    """
    old, new = (rfm.segment_users(rfm.rfm_metrics(_orders(spark, data_dir, at), at)).select("user_id", F.col("RFM_label").alias(name))
                for at, name in ((before, "label_before"), (after, "label_after")))
    moves = old.join(new, "user_id", "full").groupBy("label_before", "label_after").agg(F.count("*").alias("users"))
    return moves.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy("label_before")))
