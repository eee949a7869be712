"""Physical plans: native expressions, pruned scans, pushed filters, no whole-table windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.dedup import unique_events
from basketry.plans import carts, customers, exploration
from basketry.sources.tables import shop_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [exploration.top_brands, exploration.brand_share, exploration.daily_funnel_counts,
                                 customers.session_orders, carts.label_carts, carts.build_cart_features_base])
def test_no_python_in_relational_jobs(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(exploration.top_brands(spark, sf_dir))
    assert "ReadSchema: struct<event_id:bigint,brand:string>" in plan


def test_filters_reach_the_scan(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(customers.session_orders(spark, sf_dir))
    assert "EqualTo(event_type,purchase)" in plan and "IsNotNull(user_session)" in plan


@pytest.mark.parametrize("job", [carts.label_carts, carts.build_cart_features_base, carts.build_cart_features_rfm,
                                 carts.session_activity])
def test_cart_jobs_do_not_shuffle_unused_columns(spark, sf_dir, job):
    # A replay is recognised by the columns a job uses; category ids are used by none of them.
    plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "category_id#" in line.split("],")[0]]


@pytest.mark.parametrize("job", [carts.label_carts, carts.build_cart_features_base, carts.session_activity])
def test_cart_jobs_use_aggregates_not_windows(spark, sf_dir, job):
    assert "Window" not in _plan(job(spark, sf_dir))


def test_fused_labels_equal_stepwise_labels(spark, sf_dir):
    """One aggregation equals: keep first cart row, flag purchases, spread the flag, keep first."""
    ev = unique_events(shop_events(spark, sf_dir)).where(F.col("user_session").isNotNull())
    group = Window.partitionBy("user_session", "product_id")
    flagged = (ev.where(F.col("event_type").isin("cart", "purchase"))
               .withColumn("is_purchased", F.max((F.col("event_type") == "purchase").cast("int")).over(group)))
    first = (flagged.where(F.col("event_type") == "cart")
             .withColumn("_rn", F.row_number().over(group.orderBy("event_time", "event_id")))
             .where("_rn = 1")
             .select("user_session", "product_id", "event_id", "event_time", "user_id", "price", "is_purchased"))
    fused = carts.label_carts(spark, sf_dir)
    assert fused.exceptAll(first).count() == 0 and first.exceptAll(fused).count() == 0
