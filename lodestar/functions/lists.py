"""Category lists rendered as text, and the text turned back into a ranking key.

The clean place file stores a place's categories the way Python prints a list
of strings, e.g. ``['Cafe', "Men's club"]``.  The ranking key is that text
with brackets and double quotes removed, so element order, case and the
remaining single quotes all count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote_element(e: Column) -> Column:
    """Quote one string the way Python's repr does for printable text.

    Backslashes are doubled.  Text holding a single quote but no double quote
    is wrapped in double quotes; anything else is wrapped in single quotes with
    each single quote escaped.  A null element prints as ``None``.
    """
    escaped = F.replace(e, F.lit("\\"), F.lit("\\\\"))
    use_double = (F.instr(e, "'") > 0) & (F.instr(e, '"') == 0)
    return (
        F.when(e.isNull(), F.lit("None"))
        .when(use_double, F.concat(F.lit('"'), escaped, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")))
    )


def python_list_literal(arr: Column) -> Column:
    """Render an array of strings as a Python list literal; NULL stays NULL."""
    return F.when(
        arr.isNotNull(),
        F.concat(F.lit("["), F.array_join(F.transform(arr, _quote_element), ", "), F.lit("]")),
    )


def strip_list_text(text: Column) -> Column:
    """Delete every ``[``, ``]`` and ``"`` and trim outer spaces.

    Single quotes, commas and inner spaces stay, so ``['Tea', 'Bar']`` gives
    ``'Tea', 'Bar'`` and ``["Men's club"]`` gives ``Men's club``.
    """
    return F.trim(F.translate(text, '[]"', ""))
