"""Model invariants on a planted signal built from ``spark.range``.

The label depends on price, on one brand and on an interaction with activity,
with 10% of labels flipped; weekday is noise. The rows are made up for the
test; one segment is null and one brand appears only among the test rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.models import learners
from basketry.models.features import WITH_RFM
from basketry.operators.evaluation import auc


@pytest.fixture(scope="module")
def planted(spark):
    h = F.xxhash64(F.col("id"), F.lit(11))
    brand_no = F.pmod(h, F.lit(40))
    df = spark.range(2000).select(
        F.col("id").alias("event_id"),
        F.concat(F.lit("b"), brand_no.cast("string")).alias("brand"),
        (F.pmod(F.xxhash64(F.col("id"), F.lit(12)), F.lit(20000)) / 100.0).alias("price"),
        F.pmod(F.xxhash64(F.col("id"), F.lit(13)), F.lit(7)).cast("int").alias("event_weekday"),
        F.when(brand_no < 20, "home").otherwise("tech").alias("category_code_level1"),
        F.when(brand_no % 3 == 0, None).otherwise("x").alias("category_code_level2"),
        F.pmod(F.xxhash64(F.col("id"), F.lit(14)), F.lit(30)).cast("long").alias("activity_count"),
        F.when(brand_no == 7, None).otherwise(F.concat(F.lit("seg"), (brand_no % 4).cast("string"))).alias("RFM_label"),
        F.pmod(F.xxhash64(F.col("id"), F.lit(15)), F.lit(10)).alias("_noise"))
    signal = ((F.col("price") < 60) | (F.col("brand") == "b3") | ((F.col("activity_count") > 20) & (F.col("price") < 120)))
    label = F.when(F.col("_noise") == 0, ~signal).otherwise(signal).cast("int")
    return df.withColumn("is_purchased", label).drop("_noise")


def test_levels_are_ranked_alike_at_any_size(spark, planted):
    from pyspark.ml import Pipeline

    from basketry.models.features import WITH_RFM, purchase_share_ranks
    for n in (100, 2000):
        rows = planted.where(F.col("event_id") < n).withColumn("label", F.col("is_purchased").cast("double"))
        ranked = Pipeline(stages=purchase_share_ranks(rows, WITH_RFM)).fit(rows).transform(rows)
        levels = ranked.groupBy("brand").agg(F.avg("label").alias("share"), F.min("brand_rank").alias("low"),
                                             F.max("brand_rank").alias("high")).orderBy("low").collect()
        assert [r.low for r in levels] == [r.high for r in levels] == [float(i) for i in range(len(levels))]
        assert [r.share for r in levels] == sorted(r.share for r in levels)


def test_results_follow_the_events_table(spark, tmp_path):
    from basketry.plans.modeling import _key
    from basketry.sources.tables import EVENTS_SCHEMA

    path = str(tmp_path / "shop_events.parquet")
    spark.createDataFrame([], EVENTS_SCHEMA).write.parquet(path)
    before = _key(spark, str(tmp_path), "split")
    assert _key(spark, str(tmp_path), "split") == before
    spark.range(1).select(F.col("id").alias("event_id")).write.mode("append").parquet(path)
    assert _key(spark, str(tmp_path), "split") != before


def test_linear_fits_add_up_few_partitions(planted, monkeypatch):
    seen = []
    monkeypatch.setattr(learners, "fit", lambda name, rows, *rest: seen.append(rows.rdd.getNumPartitions()))
    rows = planted.select("event_id", (F.col("event_id") % 2).cast("int").alias("fold")).repartition(40)
    learners.fit_without_folds("logistic", rows, WITH_RFM, 32, [0, 1, None])
    # Each partition sends its own sums at every step.
    assert len(seen) == 3 and max(seen) <= 4
