"""Approximate jobs stay within their stated error bounds of the exact jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketry.functions.columns import all_present
from basketry.operators.sketches import heavy_hitters
from basketry.plans import customers, exploration
from basketry.sources.tables import EVENT_COLUMNS, shop_events


def test_approx_daily_visitors_within_5_percent(spark, sf_dir):
    exact = {r.event_date: r.visitors for r in exploration.daily_visitors(spark, sf_dir).collect()}
    approx = {r.event_date: r.visitors for r in exploration.approx_daily_visitors(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_top_brands_bounds(spark, sf_dir):
    from basketry.operators.dedup import unique_events
    from basketry.sources.tables import shop_events
    counts = (unique_events(shop_events(spark, sf_dir), ["brand"]).where(F.col("brand").isNotNull())
              .groupBy("brand").count().collect())
    exact = {r.brand: r["count"] for r in counts}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = exploration.approx_top_brands(spark, sf_dir).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.events - exact[r.brand]) <= 0.001 * n
        assert exact[r.brand] >= tenth - 0.002 * n
    reported = {r.brand for r in got}
    assert all(b in reported for b, c in exact.items() if c > tenth + 0.002 * n)


def test_heavy_hitters_with_tiny_capacity(spark):
    # One dominant value among many rare ones, summarised with only 10 counters.
    rows = [("hot",)] * 3000 + [(f"v{i}",) for i in range(2000)]
    df = spark.createDataFrame(rows, "brand string").repartition(4)
    got = heavy_hitters(df, "brand", 1, epsilon=0.1).collect()
    assert got[0].brand == "hot"
    assert 3000 - 0.1 * 5000 <= got[0].events <= 3000


def test_approx_quartiles_rank_error(spark, sf_dir):
    metrics = customers.rfm_metrics(spark, sf_dir)
    values = {m: sorted(r[m] for r in metrics.collect()) for m in ["Recency", "Frequency", "Monetary"]}
    n = len(values["Recency"])
    for r in customers.approx_rfm_quartiles(spark, sf_dir).collect():
        xs = values[r.metric]
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            positions = [i for i, x in enumerate(xs) if x == q]
            assert positions, (r.metric, q)
            target = p * (n - 1)
            assert min(abs(i - target) for i in positions) <= 0.01 * n


def test_approx_segments_differ_only_near_cuts(spark, sf_dir):
    exact = {r.user_id: r for r in customers.rfm_segments(spark, sf_dir).collect()}
    approx = {r.user_id: r for r in customers.approx_rfm_segments(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    differ = sum(1 for u in exact if exact[u].RFM_segmentation != approx[u].RFM_segmentation)
    assert differ <= 0.09 * len(exact)


def test_returning_visitors_match_exact_counts(spark, sf_dir):
    days = {}
    for r in shop_events(spark, sf_dir).where(all_present(EVENT_COLUMNS)).select(F.to_date("event_time").alias("day"), "user_id").distinct().collect():
        days.setdefault(r.day, set()).add(r.user_id)
    got = {(r.event_date, r.return_date): r for r in exploration.returning_visitors(spark, sf_dir).collect()}
    assert got.keys() == {(a, b) for a in days for b in days if 0 < (b - a).days <= 30}
    for (a, b), r in got.items():
        assert abs(r.visitors - len(days[a])) <= 0.03 * len(days[a])
        assert abs(r.returned - len(days[a] & days[b])) <= 0.03 * len(days[a] | days[b])
