"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames; only an id column and a text
column are read, so extra columns never clash.  Python runs inside Spark
tasks on Arrow batches, never row by row across the whole corpus on one
machine.
"""
