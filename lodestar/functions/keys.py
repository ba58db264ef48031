"""Join keys of the development datasets: country code and year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.values import whole_number_text

_WHITESPACE = " \t\r\n\f\u000b"


def country_code(text: Column) -> Column:
    """Trim outer white space and upper-case; '' and NULL become NULL."""
    return F.nullif(F.upper(F.trim(text, F.lit(_WHITESPACE))), F.lit(""))


def year_from_text(text: Column, trim: bool = True) -> Column:
    """Year as int when the (trimmed) text is a whole number, else NULL."""
    return whole_number_text(text, trim=trim)
