"""Events of one very active user are spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.plans import carts
from basketry.sources.tables import EVENTS_SCHEMA

# Small limits, so that a small table counts as a large one.
SMALL = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


def test_a_very_active_user_is_split(spark, tmp_path):
    row = {
        "event_time": F.expr("timestamp_ntz'2019-10-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id)"),
        "event_type": F.when(F.col("id") % 3 == 0, "cart").otherwise("view"), "category_code": F.lit("a.b"), "brand": F.lit("x"), "price": F.lit(1.0),
        "user_id": F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 500), "user_session": F.sha2(F.col("id").cast("string"), 256)}
    spark.range(20_000).select(*[row.get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in EVENTS_SCHEMA]).write.parquet(
        str(tmp_path / "shop_events.parquet"))
    earlier = {key: spark.conf.get(key, None) for key in SMALL}
    try:
        for key, value in SMALL.items():
            spark.conf.set(key, value)
        found = carts.engaged_user_events(spark, str(tmp_path))
        assert sum(r.user_id == 1 for r in found.collect()) == 16_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in earlier.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
