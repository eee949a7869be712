"""The ordered funnel against a plain loop over the events of every path."""

from __future__ import annotations

from collections import defaultdict
from statistics import median

import pytest

from basketry.plans.exploration import ordered_purchase_funnel
from basketry.sources.tables import shop_events


def test_steps_match_a_plain_loop(spark, sf_dir):
    paths = defaultdict(list)
    for r in shop_events(spark, sf_dir).where("user_session is not null").distinct().collect():
        paths[r.user_id, r.user_session, r.product_id].append((r.event_time, r.event_id, r.event_type))
    users, waits = defaultdict(list), defaultdict(list)
    for path, events in paths.items():
        steps, last = ["view", "cart", "purchase"], None
        for time, _, kind in sorted(events):
            if steps and kind == steps[0]:
                users[kind].append(path[0])
                waits[kind] += [(time - last).total_seconds()] if last else []
                last = time
                steps.pop(0)
    got = ordered_purchase_funnel(spark, sf_dir).orderBy("step").collect()
    assert [(r.step, r.event_type) for r in got] == [(1, "view"), (2, "cart"), (3, "purchase")]
    for r in got:
        assert (r.users, r.paths) == (len(set(users[r.event_type])), len(users[r.event_type]))
        assert r.median_seconds == (pytest.approx(median(waits[r.event_type])) if r.step > 1 else None)


def test_no_events_give_empty_steps(spark, sf_dir, tmp_path):
    shop_events(spark, sf_dir).limit(0).write.parquet(f"{tmp_path}/shop_events.parquet")
    assert [tuple(r)[2:] for r in ordered_purchase_funnel(spark, str(tmp_path)).collect()] == [(0, 0, None)] * 3
