"""Checks that values fit the declared column types before a table write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.functions.numbers import INT32_MAX, INT32_MIN, coerce_integer, fits_int32
from helpdesk_lake.schemas import (
    BRONZE_SCHEMA,
    INT32_FIELDS,
    ORIGIN_MAX_CHARS,
    SILVER_MAX_CHARS,
)


def _violation(name: str, bad: Column, value: Column, chars: Column | None = None) -> Column:
    fields = [F.lit(name).alias("column_name"), value.cast("string").alias("value")]
    if chars is not None:
        fields.append(chars.cast("int").alias("chars"))
    return F.when(bad, F.struct(*fields))


def _misfit_conditions() -> dict[str, str]:
    """SQL that is true where a staged column's value doesn't fit bronze."""
    return {**{name: f"{name} NOT BETWEEN {INT32_MIN} AND {INT32_MAX}" for name in INT32_FIELDS},
            "tipo_origem": f"length(tipo_origem) > {ORIGIN_MAX_CHARS}"}


def bronze_misfit_checks() -> list[Column]:
    """One optional violation struct per bronze column rule."""
    return [F.expr(f"CASE WHEN {bad} THEN struct('{name}' AS column_name, CAST({name} AS STRING) AS value) END")
            for name, bad in _misfit_conditions().items()]


def bronze_misfits(staged: DataFrame, keep: list[str]) -> DataFrame:
    """Staged values outside the bronze types: 32-bit integers, origin length."""
    found = F.filter(F.array(*bronze_misfit_checks()), lambda v: v.isNotNull())
    return (
        staged.select(*keep, "id_chamado", F.explode(found).alias("v"))
        .select(*keep, "id_chamado", "v.column_name", "v.value")
    )


def has_bronze_misfit() -> Column:
    """True when a staged row holds a value that does not fit bronze."""
    return F.expr(f"coalesce({' OR '.join(_misfit_conditions().values())}, false)")


def narrow_to_bronze(staged: DataFrame) -> DataFrame:
    """Cast validated staging rows to the 28 bronze columns and types."""
    return staged.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields
    ])


def silver_misfits(fact: DataFrame) -> DataFrame:
    """Fact values that do not fit the silver declaration.

    Expects the wide fact frame carrying `_assunto_id_text` (bronze subject id
    text) and `_id_chamado_long` next to the silver columns.
    """
    checks = [
        _violation(name, F.length(name) > limit, F.col(name), F.length(name))
        for name, limit in SILVER_MAX_CHARS.items()
    ]
    subject = coerce_integer("_assunto_id_text")
    checks.append(_violation(
        "assunto_id",
        F.col("_assunto_id_text").isNotNull() & (subject.isNull() | ~fits_int32(subject)),
        F.col("_assunto_id_text"), F.length("_assunto_id_text"),
    ))
    ticket = F.col("_id_chamado_long")
    checks.append(_violation(
        "id_chamado", ~fits_int32(ticket), ticket, F.length(ticket.cast("string"))
    ))
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (
        fact.select("id_fato_chamado", F.explode(found).alias("v"))
        .select("id_fato_chamado", "v.column_name", "v.value", "v.chars")
    )
