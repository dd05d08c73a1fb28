"""Derived silver attributes: status labels, reference date, fact key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from helpdesk_lake.schemas import SENTINEL_DATE, STATUS_LABELS, UNKNOWN_STATUS_LABEL


def decode_status(code: Column, labels: dict[int, str] | None = None,
                  unknown: str = UNKNOWN_STATUS_LABEL) -> Column:
    """Map a status code to its label; any other code or NULL gets `unknown`."""
    labels = STATUS_LABELS if labels is None else labels
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(unknown) if expr is not None else F.lit(unknown)


def reference_date(resolved: Column, opened: Column, sentinel: str = SENTINEL_DATE) -> Column:
    """Day of resolution, else day of opening, else the sentinel date (no zone shift)."""
    return F.coalesce(F.to_date(resolved), F.to_date(opened), F.lit(sentinel).cast("date"))


def composite_key(ticket_id: Column, person_id: Column) -> Column:
    """`<ticket>-<person>` with 0 standing for a missing person."""
    return F.concat(
        ticket_id.cast("string"), F.lit("-"),
        F.coalesce(person_id.cast("bigint"), F.lit(0).cast("bigint")).cast("string"),
    )
