"""Per-contract metrics as native Spark expressions (whole-stage codegen friendly)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmetrics.functions.times import parse_expiration

# OCC symbol tail: six date digits, the C/P letter, eight strike digits.
_OCC_TAIL = r"[0-9]{6}([CP])[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(as_of: Column | dt.date | str | None) -> Column:
    """Valuation date as a column: a date, ISO text, a column, or today when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def days_to_expiration(expiration: Column | str, as_of, floor_at_zero: bool = True) -> Column:
    """Calendar days from the valuation date to expiration; NULL when it does not parse."""
    days = F.datediff(parse_expiration(_col(expiration)), as_date(as_of))
    if floor_at_zero:
        # Unlike a plain zero, this leaves NULL as it is, and the text is parsed once.
        days = F.greatest(days, days * 0)
    return days.cast("int")


def moneyness(strike: Column | str, spot: Column | str) -> Column:
    """Strike over spot to 6 decimals; NULL unless spot is positive."""
    s = _col(spot)
    return F.when(s > 0, F.round(F.try_divide(_col(strike), s), 6))


def mid_price(bid: Column | str, ask: Column | str) -> Column:
    """Quote midpoint; NULL if either side is missing."""
    return (_col(bid) + _col(ask)) / F.lit(2.0)


def spread_pct(bid: Column | str, ask: Column | str) -> Column:
    """(ask - bid) / mid as a fraction to 6 decimals; NULL unless mid is positive."""
    b, a = _col(bid), _col(ask)
    mid = mid_price(b, a)
    return F.when(mid > 0, F.round(F.try_divide(a - b, mid), 6))


def volume_oi_ratio(volume: Column | str, open_interest: Column | str) -> Column:
    """Volume over open interest; NULL unless open interest is positive."""
    oi = _col(open_interest)
    return F.when(oi > 0, F.try_divide(_col(volume), oi))


def is_put(option_type: Column | str) -> Column:
    """1 only for the exact text `put`, else 0 (never NULL)."""
    return F.when(_col(option_type) == F.lit("put"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_call_type(option_type: Column | str) -> Column:
    """Pricing side: lower-cased text starting with `c` is a call, anything else a put."""
    return F.lower(_col(option_type)).startswith("c")


def symbol_kind(contract_symbol: Column | str) -> Column:
    """`C` or `P` from an OCC symbol (the letter after the six date digits), else NULL."""
    letter = F.regexp_extract(_col(contract_symbol), _OCC_TAIL, 1)
    return F.when(letter != "", letter)
