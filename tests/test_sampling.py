"""Exact sizes and order independence of sampling, splitting and folds."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.operators.sampling import balanced_sample, train_test_split


def _labelled(spark, n, positives):
    return spark.range(n).select(F.col("id").alias("event_id"),
                                 (F.col("id") < positives).cast("int").alias("is_purchased"))


def test_split_is_exact_and_order_free(spark):
    df = _labelled(spark, 1003, 300)
    a = train_test_split(df, "event_id", 5, 0.75, folds=5)
    b = train_test_split(df.repartition(7).orderBy(F.rand(3)), "event_id", 5, 0.75, folds=5)
    rows_a = {r.event_id: (r.split, r.fold) for r in a.collect()}
    rows_b = {r.event_id: (r.split, r.fold) for r in b.collect()}
    assert rows_a == rows_b
    assert len(rows_a) == 1003
    train = [v for v in rows_a.values() if v[0] == "train"]
    assert len(train) == 752
    sizes = [sum(1 for v in train if v[1] == f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1
    assert all(v[1] is None for v in rows_a.values() if v[0] == "test")


def test_balanced_sample_exact(spark):
    df = _labelled(spark, 500, 120)
    out = balanced_sample(df, "is_purchased", "event_id", 27)
    counts = {r.is_purchased: r["count"] for r in out.groupBy("is_purchased").count().collect()}
    assert counts == {0: 120, 1: 120}
    assert out.select("event_id").distinct().count() == 240
    again = balanced_sample(df.repartition(5), "is_purchased", "event_id", 27)
    assert sorted(r.event_id for r in out.collect()) == sorted(r.event_id for r in again.collect())


def test_balanced_sample_refuses_oversized_request(spark):
    import pytest
    df = _labelled(spark, 50, 10)
    with pytest.raises(Exception):
        balanced_sample(df, "is_purchased", "event_id", 27, n=11).collect()
