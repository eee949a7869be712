"""Deduplication of event deliveries.

Two kinds of repeats reach the event table: *replays* repeat a collector
``event_id`` with identical values, and *double fires* send the same action
twice under two ids. Replays are always removed; double fires are real
deliveries and stay unless a job asks for whole-record deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import all_present
from basketry.sources.tables import EVENT_COLUMNS


def unique_events(events: DataFrame, columns: list[str] | None = None,
                  complete_only: bool = False) -> DataFrame:
    """One row per ``event_id`` with the requested columns.

    Rows sharing an id are identical, so deduplicating the projected rows as a
    whole is the same as keeping one row per id; it plans as a hash aggregate
    with map-side partial deduplication, and projecting first keeps the
    shuffle narrow. With ``complete_only``, rows with a null in any event
    column are dropped before the projection.
    """
    if complete_only:
        events = events.where(all_present([c for c in EVENT_COLUMNS if c in events.columns]))
    cols = list(columns or events.columns)
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    return events.select(*cols).distinct()


def distinct_records(events: DataFrame) -> DataFrame:
    """One row per record equal in every column but ``event_id``, with ``copies``.

    ``copies`` counts distinct event ids, so replays never inflate it while
    double fires give 2. Null compares equal to null in grouping.
    """
    record = [c for c in events.columns if c != "event_id"]
    return events.groupBy(*record).agg(F.count_distinct("event_id").alias("copies"))
