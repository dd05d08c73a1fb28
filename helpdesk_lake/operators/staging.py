"""Ticket records to raw text columns, then to typed bronze staging rows.

Both inputs, parsed page records (VARIANT) and the nested feed (STRUCT of
text), are first brought to the same flat frame of raw text columns named
`parent_child` (`normalize_missing`, `flatten_structs`); `stage_columns`
then types that frame to the bronze columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.functions.literals import variant_text_sql
from helpdesk_lake.functions.numbers import coerce_integer
from helpdesk_lake.functions.times import parse_clock_time
from helpdesk_lake.schemas import (
    BRONZE_COLUMNS,
    BRONZE_KEY,
    INTEGER_FIELDS,
    INTEGER_TEXT_FIELDS,
    LIST_FIELDS,
    OBJECT_FIELDS,
    OBJECT_KEYS,
    ORIGIN_TAG,
    SCALAR_FIELDS,
    TIME_FIELDS,
)

# Flat raw columns of a ticket record, in feed order.
FLAT_FIELDS = (
    SCALAR_FIELDS
    + [f"{parent}_{key}" for parent in OBJECT_FIELDS for key in OBJECT_KEYS]
    + ["apoio", "etiqueta"]
)
# Flat columns after the id column is renamed.
STAGED_TEXT_FIELDS = ["id_chamado" if c == "id" else c for c in FLAT_FIELDS]


def normalize_record(record: str) -> list[Column]:
    """Raw text of every ticket field of the parsed record in a column; missing values are NULL.

    A key that is absent, JSON null, or under a null or absent parent gives
    NULL; strings keep their content untrimmed (empty stays empty); numbers
    and booleans give their literal; arrays and objects give JSON text.
    """
    paths = {name: name for name in (*SCALAR_FIELDS, *LIST_FIELDS)}
    paths |= {f"{parent}_{key}": f"{parent}.{key}" for parent in OBJECT_FIELDS for key in OBJECT_KEYS}
    return [F.expr(f"{variant_text_sql(record, f'$.{paths[name]}')} AS {name}") for name in FLAT_FIELDS]


def flatten_ticket(ticket: str = "ticket") -> list[Column]:
    """Flatten the nested feed ticket to `parent_child` columns; arrays stay whole."""
    cols = [F.col(f"{ticket}.{name}").alias(name) for name in SCALAR_FIELDS]
    for parent in OBJECT_FIELDS:
        for key in OBJECT_KEYS:
            cols.append(F.col(f"{ticket}.{parent}.{key}").alias(f"{parent}_{key}"))
    cols.append(F.col(f"{ticket}.apoio").alias("apoio"))
    cols.append(F.col(f"{ticket}.etiqueta").alias("etiqueta"))
    return cols


def list_as_json(c: Column) -> Column:
    """JSON text of an array; struct fields that are NULL are written as null."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def stage_columns(flat: DataFrame, keep: list[str], lists_are_text: bool = True) -> DataFrame:
    """Type a flat raw frame to the 28 bronze columns (integers not yet narrowed).

    `keep` names leading columns to carry along (arrival order, run ids).
    Integer fields become BIGINT, or decimal text for the two integer text
    columns; times become zone-free clock times; lists become JSON text.
    """
    typed: dict[str, Column] = {}
    flat = flat.withColumnsRenamed({"id": BRONZE_KEY})
    for name in INTEGER_FIELDS:
        value = coerce_integer(name)
        typed[name] = value.cast("string") if name in INTEGER_TEXT_FIELDS else value
    for name in TIME_FIELDS:
        typed[name] = parse_clock_time(name)
    for name in ("apoio", "etiqueta"):
        typed[name] = F.col(name) if lists_are_text else list_as_json(F.col(name))
    typed["tipo_origem"] = F.lit(ORIGIN_TAG)
    return flat.select(*keep, *[typed[name].alias(name) if name in typed else name for name in BRONZE_COLUMNS])
