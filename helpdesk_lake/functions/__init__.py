"""Column functions: each takes and returns a Spark Column, evaluated on the JVM."""

from helpdesk_lake.functions.numbers import coerce_integer, fits_int32, to_int32
from helpdesk_lake.functions.times import parse_clock_time, utc_offset_minutes
from helpdesk_lake.functions.literals import (
    python_literal_to_json,
    legacy_literal_repair,
    parse_json_list,
)
from helpdesk_lake.functions.labels import decode_status, reference_date, composite_key

__all__ = [
    "coerce_integer", "fits_int32", "to_int32",
    "parse_clock_time", "utc_offset_minutes",
    "python_literal_to_json", "legacy_literal_repair", "parse_json_list",
    "decode_status", "reference_date", "composite_key",
]
