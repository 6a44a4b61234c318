"""Operators for preparing language-model training data.

Each module holds one operator over plain DataFrames plus a job taking
(spark, data_dir) that applies it to the stored tables.
"""
