"""Apply a rule written as SQL to a column.

A rule as one SQL text reaches Spark in a single call, while one built from column functions takes a
call for each of its steps, which adds up for tables with many columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_rule(rule: str, value: Column | str) -> Column:
    """`rule` with every `{x}` standing for the value, which is a column or the name of one.

    Names are the fast way: the rule then compiles together with the rest of the query.
    """
    if isinstance(value, str):
        return F.expr(rule.replace("{x}", f"CAST(`{value}` AS STRING)"))
    return F.call_function("transform", F.array(value.cast("string")), F.expr("x -> " + rule.replace("{x}", "x")))[0]
