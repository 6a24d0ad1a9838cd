"""Operators for preparing language-model training data.

Every module holds one operator: a function from DataFrames to a DataFrame with an interface of
its own, and a small query function ``(spark, sf_dir)`` that applies it to the stored tables.
"""
