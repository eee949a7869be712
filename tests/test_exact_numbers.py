"""Numbers that rounding, time zones or large counts could spoil."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry.functions.columns import days_before
from basketry.operators.evaluation import _auc_from_counts
from basketry.operators.rfm import segment_profile


def test_means_round_once_and_halves_to_even(spark):
    # A mean frequency of 1.250025 must not become 1.25 first and then 1.2.
    rows = spark.range(40_000).select(F.lit("a").alias("RFM_label"), F.lit(1.0).alias("Recency"),
                                      F.when(F.col("id") < 10_001, 2).otherwise(1).alias("Frequency"), F.lit(0.25).alias("Monetary"))
    got = segment_profile(rows).first()
    assert (got.FrequencyMean, got.MonetaryMean, got.Count) == (1.3, 0.2, 40_000)


def test_days_do_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        at = spark.sql("SELECT TIMESTAMP_NTZ '2019-10-06 02:30:00' AS t")
        assert at.select(days_before("t", dt.datetime(2019, 10, 7, 2, 30)).alias("d")).first().d == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_auc_of_billions(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([(1, n, n, n, 0, 0), (1, n, n, 0, n, 0)], "g int, P long, N long, neg long, pos long, neg_below long")
    counts = counts.withColumn("neg_below", F.when(F.col("pos") > 0, F.lit(n)).otherwise(F.lit(0)))
    assert _auc_from_counts(counts, ["g"]).first().auc == 1.0
