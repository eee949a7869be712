"""Recency, frequency and monetary (RFM) customer segmentation.

Orders are sessions with purchases; a user's recency is the age of their
latest order at ``as_of``, frequency their number of orders and monetary value
their total spend. Users are scored against the quartiles of all buyers.

Note on use as model input: the segments are computed from the same purchases
that label carts, so a null segment implies no purchase (label leakage). Pass
an earlier ``as_of`` to score customers only on history before a cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import days_before, exact_money, timestamp_literal
from basketry.functions.rfm import recency_score, rfm_code, rfm_label, value_score
from basketry.operators.ranking import exact_quantiles
from basketry.session import checkpoint_dir

METRICS = ["Recency", "Frequency", "Monetary"]
QUARTILE_PROBS = [0.25, 0.5, 0.75]


def session_orders(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per session with purchases before ``as_of``.

    ``order_time`` is the latest purchase, ``user_id`` the smallest buyer id,
    ``items`` the number of purchase events (double fires included) and
    ``money_spent`` the exact sum of their prices. Input: one row per event id.
    """
    purchases = events.where(
        (F.col("event_type") == "purchase") & F.col("user_session").isNotNull()
        & (F.col("event_time") < timestamp_literal(as_of)))
    return purchases.groupBy("user_session").agg(
        F.max("event_time").alias("order_time"),
        F.min("user_id").alias("user_id"),
        F.count("*").alias("items"),
        F.sum(exact_money("price")).alias("_spent"),
    ).select("user_session", "order_time", "user_id", "items",
             F.col("_spent").cast("double").alias("money_spent"), F.col("_spent"))


def rfm_metrics(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per user: Recency (fractional days), Frequency (orders) and Monetary (spend)."""
    return orders.groupBy("user_id").agg(
        F.max("order_time").alias("_last"),
        F.count("*").alias("Frequency"),
        F.sum("_spent").alias("_monetary"),
    ).select("user_id", days_before("_last", as_of).alias("Recency"), "Frequency",
             F.col("_monetary").cast("double").alias("Monetary"))


def rfm_quartiles(metrics: DataFrame, exact: bool = True) -> DataFrame:
    """q25, q50 and q75 of each metric: one row per metric.

    ``exact`` interpolates linearly between order statistics (distributed, see
    ``operators.ranking``); otherwise ``percentile_approx`` returns actual
    values with a rank error of about n / 10,000.
    """
    long = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS
    ])).alias("kv")).select("kv.metric", "kv.value")
    if exact:
        q = exact_quantiles(long, "metric", "value", QUARTILE_PROBS)
        return q.groupBy("metric").agg(*[
            F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
            for p, name in zip(QUARTILE_PROBS, ["q25", "q50", "q75"])])
    return long.groupBy("metric").agg(
        F.percentile_approx("value", QUARTILE_PROBS, 10_000).alias("_q")).select(
        "metric", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])])


def cut_points(quartiles: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The quartiles of all metrics in one row (per ``by``), as columns such as ``Recency_q25``."""
    return quartiles.groupBy(*(by or [])).agg(*[
        F.max(F.when(F.col("metric") == m, F.col(q))).alias(f"{m}_{q}")
        for m in METRICS for q in ["q25", "q50", "q75"]])


def score_columns() -> dict[str, Column]:
    """Quartile scores, code, score and segment name of rows that carry the metrics and their ``cut_points``."""
    def cut(m):
        return [F.col(f"{m}_{q}") for q in ["q25", "q50", "q75"]]

    r = recency_score(F.col("Recency"), *cut("Recency"))
    f = value_score(F.col("Frequency"), *cut("Frequency"))
    m = value_score(F.col("Monetary"), *cut("Monetary"))
    score = (r + f + m).cast("int")
    return {"R_Quartile": r, "F_Quartile": f, "M_Quartile": m, "RFM_segmentation": rfm_code(r, f, m),
            "RFM_score": score, "RFM_label": rfm_label(score)}


def score_users(metrics: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Quartile scores, code, score and segment name per user.

    The quartiles are pivoted into one row of nine cut points and joined as a
    broadcast single row, so scoring is a map-only stage over the users.
    """
    return metrics.crossJoin(F.broadcast(cut_points(quartiles))).select(
        "user_id", "Recency", "Frequency", "Monetary", *[c.alias(name) for name, c in score_columns().items()])


def segment_users(metrics: DataFrame, exact: bool = True) -> DataFrame:
    """Score users against the quartiles of the same metrics.

    With exact quartiles the metrics are read twice (quartiles, then scoring),
    so they are first checkpointed: one row per user, computed once.
    """
    if exact:
        checkpoint_dir(metrics.sparkSession)
        metrics = metrics.checkpoint(eager=True)
    return score_users(metrics, rfm_quartiles(metrics, exact=exact))


def rfm_segments(events: DataFrame, as_of: dt.datetime | str, exact: bool = True) -> DataFrame:
    """Events (one row per event id) to scored users, as of ``as_of``."""
    return segment_users(rfm_metrics(session_orders(events, as_of), as_of), exact=exact)


def _tenths(total: Column, divisor: Column) -> Column:
    """``total / divisor`` of two whole numbers, rounded to a whole number with exact halves to even, over ten."""
    whole = F.call_function("div", total, divisor)
    twice = 2 * F.pmod(total, divisor)
    up = (twice > divisor) | ((twice == divisor) & (whole % 2 == 1))
    return (whole + up.cast("int")) / F.lit(10.0)


def segment_profile(segments: DataFrame) -> DataFrame:
    """Per segment: mean Recency, Frequency and Monetary (one decimal, half to even) and user count."""
    return segments.groupBy("RFM_label").agg(
        F.bround(F.avg("Recency"), 1).alias("RecencyMean"),
        # Frequency and spend are averaged as whole numbers, so nothing is rounded before the last step.
        _tenths(F.sum(F.col("Frequency").cast("bigint")) * 10, F.count("Frequency")).alias("FrequencyMean"),
        _tenths(F.sum((exact_money("Monetary") * 100).cast("bigint")), F.count("Monetary") * 10).alias("MonetaryMean"),
        F.count("*").alias("Count"))
