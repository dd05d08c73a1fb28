"""Tolerant integer parsing of text values."""

from __future__ import annotations

from pyspark.sql import Column

from helpdesk_lake.functions.rules import apply_rule

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# A plain integer is read directly. Any other decimal numeral is taken apart into its digits and the
# number of them behind the point, which an exponent moves; behind the point only zeros may stay.
_INTEGER = r"""
CASE WHEN {x} RLIKE '^[+-]?[0-9]{1,18}$' THEN try_cast({x} AS BIGINT)
WHEN {x} RLIKE '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$' THEN
  transform(transform(array(regexp_replace({x}, '\\s', '')), s -> named_struct(
      'sign', if(startswith(s, '-'), '-', ''),
      'digits', ltrim('0', replace(regexp_extract(s, '^[+-]?([0-9.]*)', 1), '.', '')),
      'behind', length(regexp_extract(s, '\\.([0-9]*)', 1))
                - try_cast(regexp_extract(concat(s, 'e0'), '[eE]([+-]?[0-9]+)', 1) AS BIGINT))),
    n -> CASE WHEN n.digits = '' THEN 0
         WHEN n.behind <= 0 THEN
           try_cast(concat(n.sign, n.digits, repeat('0', CAST(least(-n.behind, 20) AS INT))) AS BIGINT)
         WHEN length(n.digits) - length(rtrim('0', n.digits)) >= n.behind THEN
           try_cast(concat(n.sign, left(n.digits, CAST(length(n.digits) - n.behind AS INT))) AS BIGINT) END)[0]
END"""


def coerce_integer(value: Column | str) -> Column:
    """Text (or number), as a column or its name, to BIGINT when it denotes a whole number within 64 bits.

    `12`, ` 12 `, `12.0` and `1e2` give 12, 12, 12 and 100; `abc`, empty text and `12.5` give NULL, as
    does any value outside the 64-bit range.
    """
    return apply_rule(_INTEGER, value)


def fits_int32(c: Column) -> Column:
    """True when a BIGINT value is NULL or lies within the 32-bit range."""
    return c.isNull() | c.between(INT32_MIN, INT32_MAX)


def to_int32(c: Column) -> Column:
    """Narrow a BIGINT to INT, NULL when it does not fit."""
    return c.try_cast("int")
