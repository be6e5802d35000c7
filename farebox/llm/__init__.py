"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any table, and one job
``(spark, folder) -> DataFrame`` that applies it to the named tables of a data folder.
"""
