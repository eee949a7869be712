"""Readers and writers round-trip their tables."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from basketry.sources.sinks import write_table
from basketry.sources.tables import read_events_csv, read_features, read_predictions, shop_events


def test_csv_events_round_trip(spark, small_dir):
    events = shop_events(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="csv-test-")
    text = events.drop("event_id").withColumn(
        "event_time", F.concat(F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")))
    (text.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "events")))
    back = read_events_csv(spark, os.path.join(folder, "events"))
    assert back.count() == events.count()
    truncated = events.withColumn("event_time", F.date_trunc("second", "event_time").cast("timestamp_ntz"))
    cols = [c for c in events.columns if c != "event_id"]
    assert back.select(*cols).exceptAll(truncated.select(*cols)).count() == 0


def test_partitioned_predictions_round_trip(spark):
    rows = [(1, "with_rfm", "gbm", 1, 0.9, 1), (1, "without_rfm", "logistic", 1, 0.2, 0)]
    df = spark.createDataFrame(rows, "row_id long, variant string, model string, is_purchased int, p1 double, predict int")
    folder = os.path.join(tempfile.mkdtemp(prefix="pred-test-"), "predictions")
    write_table(df, "predictions", folder, partition_by=["variant", "model"])
    back = read_predictions(spark, folder)
    assert sorted(tuple(r) for r in back.select(*df.columns).collect()) == sorted(rows)


def test_feature_table_round_trip(spark):
    df = spark.createDataFrame([(1, "a", 1.0, 1)], "event_id long, brand string, price double, is_purchased long")
    folder = os.path.join(tempfile.mkdtemp(prefix="feat-test-"), "features")
    write_table(df, "features", folder)
    back = read_features(spark, folder)
    assert dict(back.dtypes)["is_purchased"] == "int"
