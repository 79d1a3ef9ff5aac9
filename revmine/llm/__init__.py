"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies
them to the tables of a data folder. Work is partitioned and shuffled by Spark; inside a
task, text is processed as Arrow batches with NumPy, whole texts at a time.
"""
