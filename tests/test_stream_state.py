"""Streaming state is kept outside the executors' heap, whatever the session is set to."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.sources.tables import EVENTS_SCHEMA
from basketry.streaming import jobs


def test_state_may_outgrow_memory(spark, tmp_path):
    row = {"event_time": F.lit("2019-10-01 00:00:00"), "event_type": F.lit("view"), "user_session": F.lit("s")}
    spark.range(5).select(*[row.get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in EVENTS_SCHEMA]).write.parquet(str(tmp_path / "landing"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    found = jobs.session_summary(spark, str(tmp_path / "landing"), str(tmp_path / "state")).collect()
    assert [(r.user_session, r.events) for r in found] == [("s", 5)]
    assert "RocksDB" in (tmp_path / "state/session_summary/checkpoint/offsets/0").read_text()
    assert spark.conf.get(provider) == before
