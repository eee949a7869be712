"""Typed access to the shop tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.csv_records import csv_records

# The canonical event columns, in stored order.
EVENT_COLUMNS = [
    "event_id", "event_time", "event_type", "product_id", "category_id",
    "category_code", "brand", "price", "user_id", "user_session",
]

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("variant", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("is_purchased", T.IntegerType()),
    T.StructField("p1", T.DoubleType()),
    T.StructField("predict", T.IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with a schema, no inference pass is needed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table, replays included (see ``operators.dedup``)."""
    return read_table(spark, data_dir, "shop_events", EVENTS_SCHEMA)


def raw_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_event_lines", RAW_LINES_SCHEMA)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores", SCORES_SCHEMA)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Events from header CSV files with the declared schema (no inference pass).

    Times are read as written (``yyyy-MM-dd HH:mm:ss``, optionally with a ``UTC`` suffix) into ``timestamp_ntz``; an empty
    field is null. Quoted text may hold commas, doubled quotes and line breaks; large files are still read in splits.
    ``event_id`` runs from 1 by file name, then by position in the file, so reading the same files again gives the same ids.
    """
    fields = [f for f in EVENTS_SCHEMA.fields if f.name != "event_id"]
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    row = F.from_csv("record", ", ".join(f"{f.name} string" for f in fields), options)
    raw = csv_records(spark, path).select(F.col("record_id").cast("long").alias("event_id"), row.alias("row")).select("event_id", "row.*")
    stamp = F.regexp_replace("event_time", " UTC$", "")
    return raw.select(
        "event_id", F.to_timestamp_ntz(stamp, F.lit("yyyy-MM-dd HH:mm:ss")).alias("event_time"),
        *[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in fields if f.name != "event_time"])


def read_features(spark: SparkSession, path: str, label: str = "is_purchased") -> DataFrame:
    """A written feature table with the label as an integer class."""
    df = spark.read.parquet(path)
    return df.withColumn(label, F.col(label).cast("int"))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Prediction files written per ``variant=``/``model=`` folder, with those as columns."""
    return spark.read.option("basePath", path).parquet(path)
