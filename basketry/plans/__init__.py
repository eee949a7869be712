"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the Parquet tables ``shop_events``,
``raw_event_lines`` and ``model_scores`` (one ``<name>.parquet`` each).
"""
