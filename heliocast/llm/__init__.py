"""Preparation of text corpora for language-model training.

Each module holds one operation: the general function on DataFrames, and a job
``(spark, tables_dir, ...) -> DataFrame`` that applies it to the stored tables.
"""
