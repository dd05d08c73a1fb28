"""ISO 8601 text to zone-free clock times.

The help desk writes local clock times with a UTC offset. Stored times keep
the written date and clock time and drop the offset without converting, so a
ticket opened at 23:30 local time stays on its local calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from helpdesk_lake.functions.rules import apply_rule

# date, optional [T or space] HH:MM[:SS[.fraction]], optional Z or +HH:MM / -HH:MM
_ISO = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
_BLANKS = " \t\r\n"
# The leading x goes only if the whole text has the layout, so nothing else can be read as a time.
_CLOCK_TIME = r"""
try_cast(regexp_replace(concat('x', btrim({x}, ' \t\r\n')),
  '^x(\\d{4}-\\d{2}-\\d{2})(?:([T ]\\d{2}:\\d{2})(?:(:\\d{2})(?:\\.\\d+)?)?(?:Z|[+-]\\d{2}:\\d{2})?)?$',
  '$1$2$3') AS TIMESTAMP_NTZ)"""


def parse_clock_time(value: Column | str) -> Column:
    """Parse ISO 8601 text, a column or its name, to TIMESTAMP_NTZ, whole seconds, zone dropped.

    The written date and clock time stay. Impossible dates (Feb 30), other layouts, `n/a`, empty text
    and NULL give NULL.
    """
    return apply_rule(_CLOCK_TIME, value)


def utc_offset_minutes(c: Column) -> Column:
    """Written UTC offset in minutes east of UTC; NULL without a zone or on bad text."""
    s = F.btrim(c.cast("string"), F.lit(_BLANKS))
    zone = F.regexp_extract(s, _ISO, 5)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (
        F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")
    ) * sign
    return (
        F.when(parse_clock_time(c).isNull(), F.lit(None).cast("int"))
        .when(zone == "Z", F.lit(0))
        .when(zone != "", minutes.cast("int"))
    )
