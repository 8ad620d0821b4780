"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function on DataFrames, and a thin
``*_report`` job ``(spark, tables_dir)`` that applies it to a whole table and
returns one row per document or page.
"""
