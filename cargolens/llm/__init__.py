"""Operators for preparing text corpora for language-model training.

Every module holds one operator with its own general interface and a thin
job ``job(spark, source_dir)`` that applies it to a whole table.
"""
