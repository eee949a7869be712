"""Cart labels, features and RFM segments on sixteen hand-made events with known answers.

The events are made up for the test: repeated carts at a changed price, a
duplicate purchase, a purchase before its cart, a null brand on a user's first
cart, a category without a second level and a user who never buys.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from basketry.operators import carts, rfm
from basketry.operators.dedup import unique_events
from basketry.sources.tables import EVENTS_SCHEMA

AS_OF = dt.datetime(2019, 11, 1)

ROWS = """\
1,2019-10-01 10:00:00,view,10,tech.phone,acme,100.00,1,s1
2,2019-10-01 10:01:00,cart,10,tech.phone,acme,100.00,1,s1
3,2019-10-01 10:02:00,cart,10,tech.phone,acme,100.00,1,s1
4,2019-10-01 10:03:00,cart,10,tech.phone,acme,90.00,1,s1
5,2019-10-01 12:00:00,purchase,10,tech.phone,acme,90.00,1,s1
6,2019-10-31 00:00:00,purchase,20,home.kitchen.oven,bolt,200.00,1,s2
7,2019-10-31 00:00:00,purchase,20,home.kitchen.oven,bolt,200.00,1,s2
8,2019-10-05 09:00:00,cart,30,tech.audio,,20.00,2,s3
9,2019-10-05 09:05:00,cart,20,home.kitchen.oven,bolt,200.00,2,s3
10,2019-10-22 00:00:00,purchase,20,home.kitchen.oven,bolt,200.00,2,s4
11,2019-10-06 08:00:00,cart,40,toys,cork,10.00,3,s5
12,2019-10-06 08:10:00,view,10,tech.phone,acme,100.00,3,s5
13,2019-10-11 23:00:00,purchase,40,toys,cork,10.00,4,s6
14,2019-10-11 23:30:00,cart,40,toys,cork,10.00,4,s6
15,2019-10-02 00:00:00,purchase,50,,acme,50.00,5,s7
16,2019-10-02 01:00:00,view,10,tech.phone,acme,100.00,6,s8
"""


def _value(text):
    return text if text != "" else None


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for line in ROWS.splitlines():
        eid, ts, et, pid, code, brand, price, uid, sess = line.split(",")
        rows.append((int(eid), dt.datetime.fromisoformat(ts), et, int(pid), int(pid) * 100, _value(code),
                     _value(brand), float(price), int(uid), sess))
    df = spark.createDataFrame(rows, EVENTS_SCHEMA)
    # A replay of event 3 must change nothing.
    return df.unionByName(df.where("event_id = 3"))


def test_rfm_segments(events):
    seg = {r.user_id: r for r in rfm.rfm_segments(unique_events(events), AS_OF).collect()}
    assert sorted(seg) == [1, 2, 4, 5]
    want = {1: (1.0, 2, 490.0, "111", 3, "Champions"), 2: (10.0, 1, 200.0, "242", 8, "Can’t Lose Them"),
            4: (20.041667, 1, 10.0, "344", 11, "Lost"), 5: (30.0, 1, 50.0, "443", 11, "Lost")}
    for u, (rec, f, m, code, score, label) in want.items():
        r = seg[u]
        assert math.isclose(r.Recency, rec, abs_tol=1e-6)
        assert (r.Frequency, r.Monetary, r.RFM_segmentation, r.RFM_score, r.RFM_label) == (f, m, code, score, label)


def test_quartiles(events):
    metrics = rfm.rfm_metrics(rfm.session_orders(unique_events(events), AS_OF), AS_OF)
    q = {r.metric: (r.q25, r.q50, r.q75) for r in rfm.rfm_quartiles(metrics).collect()}
    want = {"Recency": (7.75, 15.020833, 22.53125), "Frequency": (1, 1, 1.25), "Monetary": (40, 125, 272.5)}
    for m, vals in want.items():
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(q[m], vals)), (m, q[m])


def test_cart_features_rfm(events):
    ev = unique_events(events)
    got = {r.event_id: r for r in carts.cart_features_rfm(ev, rfm.rfm_segments(ev, AS_OF)).collect()}
    assert sorted(got) == [2, 9, 11, 14]
    want = {2: (1, 1, 5, "Champions"), 9: (0, 5, 0, "Can’t Lose Them"), 11: (0, 6, 2, None), 14: (1, 4, 2, "Lost")}
    for eid, (label, weekday, activity, segment) in want.items():
        r = got[eid]
        assert (r.is_purchased, r.event_weekday, r.activity_count, r.RFM_label) == (label, weekday, activity, segment)
    assert got[2].price == 100.0 and got[11].category_code_level2 is None


def test_cart_features_base(events):
    complete = unique_events(events, complete_only=True)
    got = {r.event_id: (r.is_purchased, r.activity_count) for r in carts.cart_features_base(complete).collect()}
    assert got == {2: (1, 5), 9: (0, 1), 11: (0, 2), 14: (1, 2)}


def test_label_carts_first_cart_wins(events):
    got = {(r.user_session, r.product_id): r for r in carts.label_carts(unique_events(events)).collect()}
    assert got[("s1", 10)].event_id == 2 and got[("s1", 10)].is_purchased == 1
    assert got[("s3", 30)].event_id == 8 and got[("s3", 30)].is_purchased == 0
    assert ("s2", 20) not in got
