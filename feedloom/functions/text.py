"""Text column expressions and column-name rules used by the cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender recoding: lower-cased text to the one-letter target code.
GENDER_CODES = {"male": "M", "female": "F"}

# Characters that make a non-empty text "blank": spaces, tabs and line breaks.
BLANK_PATTERN = r"^[ \t\r\n]+$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, mapping: Mapping[str, str], null_value: str | None = None) -> Column:
    """Map values that equal a key after lower-casing; keep everything else.

    NULL becomes ``null_value``.  Values are neither trimmed nor normalized, so
    ' Male' passes through unchanged.
    """
    col = _as_column(c)
    lowered = F.lower(col)
    expr = None
    for key, code in mapping.items():
        cond = lowered == F.lit(key.lower())
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if null_value is not None:
        cond = col.isNull()
        expr = F.when(cond, F.lit(null_value)) if expr is None else expr.when(cond, F.lit(null_value))
    return col if expr is None else expr.otherwise(col)


def strip(c: Column | str, pattern: str) -> Column:
    """Delete every non-overlapping match of a (Java) regular expression."""
    return F.regexp_replace(_as_column(c), F.lit(pattern), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for non-empty text made only of spaces, tabs or line breaks."""
    return _as_column(c).rlike(BLANK_PATTERN)


def standardize_name(name: str) -> str:
    """Upper-case a column name and turn every space into an underscore."""
    return name.upper().replace(" ", "_")


def rename_names(names: list[str], mapping: Mapping[str, str]) -> list[str]:
    """Apply ordered rename rules to column names.

    Rules apply one after the other, so a later rule sees earlier results and
    renames can chain.  A source matches ignoring case, as Spark resolves
    column names; a source that matches nothing is ignored.
    """
    out = list(names)
    for src, dst in mapping.items():
        low = src.lower()
        out = [dst if n.lower() == low else n for n in out]
    return out


def duplicate_names(names: list[str], case_sensitive: bool = False) -> list[str]:
    """Names that occur more than once, sorted, compared as Spark compares them."""
    seen: dict[str, int] = {}
    for n in names:
        key = n if case_sensitive else n.lower()
        seen[key] = seen.get(key, 0) + 1
    dup = {n for n in names if seen[n if case_sensitive else n.lower()] > 1}
    return sorted(dup)
