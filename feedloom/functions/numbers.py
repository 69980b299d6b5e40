"""Whole-number conversion of text for NUMBER(p,0) target columns.

Accepted text: optional surrounding spaces, an optional sign, digits, an
optional fraction and an optional exponent.  The value is rounded half away
from zero.  Anything else, or a value that needs more than ``precision``
digits, converts to NULL and counts as a violation; NULL stays NULL without
one.  The shape check keeps the decimal cast from accepting forms the target
refuses (tabs, '5.', '.5', thousands separators).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_SHAPE = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
# Zero stays zero whatever its exponent, but the cast refuses a large one.
ZERO_SHAPE = r"\A *[+-]?0+(\.0+)?([eE][+-]?[0-9]+)? *\z"


def whole_number(c: Column | str, precision: int = 38) -> Column:
    """Text to DECIMAL(precision, 0); NULL when the text is not a fitting number."""
    col = F.col(c) if isinstance(c, str) else c
    kind = f"decimal({precision},0)"
    return (F.when(col.rlike(ZERO_SHAPE), F.lit(0).cast(kind))
            .when(col.rlike(NUMBER_SHAPE), F.trim(col).try_cast(kind)))


def cast_violation(raw: Column | str, converted: Column) -> Column:
    """True when non-NULL input converted to NULL."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return col.isNotNull() & converted.isNull()
