"""Preparing text for language-model training: filters, deduplication, redaction and packing.

Each module holds one operator on DataFrames and the job ``(spark, data_dir)`` that applies it to the
``documents`` or ``pages`` table. Nothing else in basketry imports this subpackage.
"""
