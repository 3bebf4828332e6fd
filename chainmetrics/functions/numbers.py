"""Typing of numeric text without ever raising, whatever the ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal (optional sign, digits, optional fraction, optional exponent), with
# surrounding white space allowed.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
_LARGEST = 1.7976931348623157e308


def finite_or_null(c: Column) -> Column:
    """NaN and +/-infinity become NULL; other doubles pass."""
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def parse_decimal(c: Column | str) -> Column:
    """Text to double: surrounding white space ignored, anything but a plain decimal is NULL.

    Empty text, thousands separators, NaN, infinities and words give NULL, and so does a
    number too large for a double.
    """
    text = F.col(c) if isinstance(c, str) else c
    # The cast trims surrounding white space itself; only overflow can still give infinity.
    value = text.try_cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL) & (F.abs(value) <= F.lit(_LARGEST)), value)
