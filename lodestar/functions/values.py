"""Numeric parsing and derived measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal number is written with.  Text made only of these
# that also casts to double is a decimal number; NaN, Infinity, hexadecimal and
# suffixed forms such as '1d' contain other characters and are rejected.
_NUMBER_CHARS = "0123456789.eE+-"
_DIGITS_AND_SIGN = "0123456789+-"
# Outer white space the cast itself trims.
_SPACE = " \t\r\n"

# Cut-offs of the HDI levels: Low below 0.550, Medium below 0.700, else High.
HDI_LOW_BELOW = 0.550
HDI_MEDIUM_BELOW = 0.700


def nan_to_null(c: Column) -> Column:
    """Turn a NaN double into NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def _only(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "") == F.lit("")


def decimal_or_null(text: Column, trim: bool = True) -> Column:
    """Parse decimal text to double; anything that is not a number is NULL.

    ``'0'`` is 0.0; ``'..'``, ``''``, ``NaN`` and other text give NULL, so a
    dirty download never fails the job.  With ``trim`` outer white space is
    ignored.  The check is a character filter plus a cast, both vectorised,
    rather than a regular expression per value.
    """
    allowed = _NUMBER_CHARS + (_SPACE if trim else "")
    return F.when(_only(text, allowed), text.try_cast("double"))


def whole_number_text(text: Column, trim: bool = False) -> Column:
    """Parse text that is exactly a whole number to int, else NULL."""
    allowed = _DIGITS_AND_SIGN + (_SPACE if trim else "")
    return F.when(_only(text, allowed), text.try_cast("int"))


def whole_number(text: Column) -> Column:
    """Parse a count written as ``120`` or ``120.0`` to bigint; '' is NULL."""
    return decimal_or_null(text, trim=True).try_cast("bigint")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, giving NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))


def hdi_level(value: Column,
              low_below: float = HDI_LOW_BELOW,
              medium_below: float = HDI_MEDIUM_BELOW) -> Column:
    """Bucket an HDI value into 'Low', 'Medium' or 'High'; NULL stays NULL."""
    return (
        F.when(value < F.lit(low_below), F.lit("Low"))
        .when(value < F.lit(medium_below), F.lit("Medium"))
        .when(value >= F.lit(medium_below), F.lit("High"))
    )
