"""Table housekeeping jobs: profiles, type narrowing and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.dedup import distinct_records, unique_events
from basketry.operators.profile import narrow_numeric_types as narrow_types
from basketry.operators.profile import profile_table
from basketry.sources.sinks import write_table
from basketry.sources.tables import shop_events


def events_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, type and non-null count of the stored events table."""
    return profile_table(shop_events(spark, data_dir))


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest strictly containing type for each numeric event column, and bytes saved."""
    return narrow_types(shop_events(spark, data_dir))


def dedup_event_replays(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the events table with replays removed: one row per event id."""
    return write_table(unique_events(shop_events(spark, data_dir)), "events_deduplicated", path)


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-record deduplication ignoring the event id, with copies per record."""
    return distinct_records(unique_events(shop_events(spark, data_dir)))


_COLS = ["event_id", "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
         "price", "user_id", "user_session"]
_TYPES = {"event_id": "bigint", "event_time": "timestamp_ntz", "event_type": "string", "product_id": "bigint",
          "category_id": "bigint", "category_code": "string", "brand": "string", "price": "double",
          "user_id": "bigint", "user_session": "string"}

EVENTS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPES[c]}' AS data_type, count(*) AS row_count, count({c}) AS non_null_count, "
    f"count(*) - count({c}) AS null_count FROM shop_events" for c in _COLS)


def _narrow_sql(c: str, integer: bool) -> str:
    if integer:
        sug = ("CASE WHEN -128 < min(c) AND max(c) < 127 THEN 'tinyint' "
               "WHEN -32768 < min(c) AND max(c) < 32767 THEN 'smallint' "
               "WHEN -2147483648 < min(c) AND max(c) < 2147483647 THEN 'int' ELSE 'bigint' END").replace("(c)", f"({c})")
        cur, w = "bigint", 8
        widths = "CASE s WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 4 ELSE 8 END"
    else:
        sug = f"CASE WHEN min({c}) > -3.4028234663852886e38 AND max({c}) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END"
        cur, w = "double", 8
        widths = "CASE s WHEN 'float' THEN 4 ELSE 8 END"
    return (f"SELECT column_name, current_type, min_value, max_value, s AS suggested_type, "
            f"CAST(n * ({w} - {widths}) AS BIGINT) AS bytes_saved FROM (SELECT '{c}' AS column_name, '{cur}' AS current_type, "
            f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, {sug} AS s, count(*) AS n "
            f"FROM shop_events)")


NARROW_NUMERIC_TYPES_SQL = " UNION ALL ".join(
    [_narrow_sql(c, True) for c in ["event_id", "product_id", "category_id", "user_id"]] + [_narrow_sql("price", False)])

DEDUP_EVENT_REPLAYS_SQL = "SELECT DISTINCT ON (event_id) * FROM shop_events"

DISTINCT_EVENTS_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       count(DISTINCT event_id) AS copies
FROM shop_events GROUP BY ALL
"""
