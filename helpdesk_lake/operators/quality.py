"""Key checks: values that cannot serve as a primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Key values that are NULL or occur on two or more rows, with their row count.

    All NULL keys form one row. A plain aggregation: partial counts are
    combined on each executor before the shuffle, so a hot key costs nothing
    extra.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(key).isNull() | (F.col(count_name) > 1))
