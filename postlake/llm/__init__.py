"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame and column
names in, a DataFrame out) and, at its end, a job `(spark, data_dir) -> DataFrame`
that applies it to a whole table.  Nothing outside this package imports it.
"""
