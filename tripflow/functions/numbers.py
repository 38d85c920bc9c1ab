"""Number parsing as column expressions.

Spark's string casts accept more than the feed allows (``inf``, ``1.5f``,
hexadecimal floats), so each parser checks the text against its grammar first
and only then casts. ``try_cast`` keeps bad input from failing the job under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal float text: optional sign, digits with an optional point (a leading
# digit may be missing, as in .60), optional exponent.
DECIMAL_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Optionally signed integer text.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


# Money text: optional sign, up to 12 digits and up to two decimals.
AMOUNT = r"^[+-]?([0-9]{1,12}(\.[0-9]{1,2})?|\.[0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column) -> Column:
    """True for a value that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_distance(text: Column | str) -> Column:
    """Trip distance text as a 32-bit float, or null.

    Surrounding spaces are ignored. The nearest float32 is kept without any
    range check, so negative and zero distances pass. Empty text, other
    grammars, full-width digits and values that are not finite (including an
    exponent that overflows float32) give null.
    """
    trimmed = F.trim(_col(text))
    value = trimmed.try_cast("float")
    return F.when(trimmed.rlike(DECIMAL_FLOAT) & is_finite(value), value)


def parse_grouped_int(text: Column | str) -> Column:
    """Integer text with thousands commas (``3,415``) as a 64-bit integer.

    Every comma is removed and surrounding spaces trimmed; an optional sign and
    digits that fit 64 bits give the value, anything else null.
    """
    cleaned = F.trim(F.regexp_replace(_col(text), ",", ""))
    return F.when(cleaned.rlike(SIGNED_INTEGER), cleaned.try_cast("long"))


def parse_int_text(text: Column | str) -> Column:
    """Optionally signed integer text as a 32-bit integer, or null."""
    text = _col(text)
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("int"))


def parse_float_text(text: Column | str) -> Column:
    """Decimal float text, or ``NaN``, as a 32-bit float, or null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_FLOAT) | (text == "NaN"), text.try_cast("float"))


def parse_amount(text: Column | str) -> Column:
    """Money text, such as ``11.27``, ``-3`` or ``.5``, as an exact decimal, or null.

    Surrounding spaces are ignored.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(AMOUNT), trimmed.try_cast("decimal(14,2)"))
