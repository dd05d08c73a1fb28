"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Text work runs in Arrow batches inside Spark
tasks; grouping, joining and counting is left to Spark.
"""
