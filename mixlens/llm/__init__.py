"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface (DataFrames in,
DataFrames out) and one job of the form ``job(spark, data_dir)`` that applies
it to a whole stored table. Columns an operator does not need are never read,
so extra columns of any name are allowed; null texts count as empty.
"""
