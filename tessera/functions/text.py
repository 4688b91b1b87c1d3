"""Text predicates and text-to-type conversion with strict shapes.

Spark's casts accept ``' 5'``, ``'1e3'`` or ``'yes'``; the rules here first
check the text's shape, then use ``try_cast``, so malformed text is found,
never silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A character above U+0020 makes text visible (not blank).
VISIBLE_CHAR = r"[^\x00-\x20]"
# Optional minus sign and digits.
INTEGER_SHAPE = r"^-?[0-9]+$"
# Optional minus sign, digits, optionally a point and digits.
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"
# ISO date and date-time shapes.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def is_blank(c: Column) -> Column:
    """Null, or no character above U+0020 (tabs and line breaks are blank)."""
    return c.isNull() | ~c.rlike(VISIBLE_CHAR)


def has_visible(c: Column) -> Column:
    """Non-null text with at least one character above U+0020."""
    return c.isNotNull() & c.rlike(VISIBLE_CHAR)


def code_points(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)


def integer_text_ok(c: Column) -> Column:
    """Null-safe: true when the text is a bigint in shape and range."""
    return c.rlike(INTEGER_SHAPE) & c.try_cast("bigint").isNotNull()


def parse_bigint(c: Column) -> Column:
    """The text as bigint, null when malformed or out of range."""
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("bigint"))


def decimal_text_ok(c: Column) -> Column:
    """True when the text has the plain decimal shape."""
    return c.rlike(DECIMAL_SHAPE)


def round_decimal(c: Column, scale: int) -> Column:
    """Decimal-shaped text rounded half up to ``scale`` places, as decimal(38, scale).

    Null when malformed or when the value has more than 38 - scale integer
    digits.
    """
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast(f"decimal(38,{scale})"))


def fits_precision(value: Column, precision: int, scale: int) -> Column:
    """True when a decimal value fits ``decimal(precision, scale)``."""
    bound = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})")
    return value.isNotNull() & (F.abs(value) < bound)


def parse_boolean(c: Column) -> Column:
    """``true`` in any case is true, any other text false, null stays null."""
    return F.when(c.isNotNull(), F.lower(c) == F.lit("true"))


def parse_date(c: Column) -> Column:
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def parse_timestamp(c: Column) -> Column:
    return F.when(c.rlike(DATETIME_SHAPE), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))
