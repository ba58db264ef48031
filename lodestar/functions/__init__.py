"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's native functions, so
it runs inside whole-stage code generation with no Python in the data path.
"""

from lodestar.functions.lists import python_list_literal, strip_list_text
from lodestar.functions.values import (
    decimal_or_null,
    hdi_level,
    nan_to_null,
    safe_ratio,
    whole_number,
    whole_number_text,
)
from lodestar.functions.keys import country_code, year_from_text

__all__ = [
    "python_list_literal",
    "strip_list_text",
    "decimal_or_null",
    "hdi_level",
    "nan_to_null",
    "safe_ratio",
    "whole_number",
    "whole_number_text",
    "country_code",
    "year_from_text",
]
