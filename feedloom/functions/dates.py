"""Month-first date parsing as column expressions.

Both rules first turn every '/' into '-', so slash and dash dates read alike.

* lenient: keep the first 10 characters and read ``M-d-yyyy`` with one- or
  two-digit month and day and a four-digit year.
* strict: left-pad with '0' to exactly 10 characters (``lpad`` also cuts longer
  text) and read ``MM-dd-yyyy``.  This accepts exactly what a two-digit
  month-day-year parser accepts after padding; where such a parser would
  throw (``1/5/2020`` pads to ``001-5-2020``), the strict rule gives NULL.

A regular expression guards the shape before ``try_to_date`` runs, so the
result never depends on how permissive the datetime parser is (variable-width
years, non-ASCII digits) and invalid calendar dates give NULL, never an error.
Everything stays a built-in expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LENIENT_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
STRICT_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_first_date(c: Column | str, lenient: bool = True) -> Column:
    """Parse month-first date text into a DATE, NULL when it does not parse."""
    dashed = F.translate(_as_column(c), "/", "-")
    if lenient:
        text = F.substring(dashed, 1, 10)
        shape, pattern = LENIENT_SHAPE, "M-d-yyyy"
    else:
        text = F.lpad(dashed, 10, "0")
        shape, pattern = STRICT_SHAPE, "MM-dd-yyyy"
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))
