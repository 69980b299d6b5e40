"""The cleaning chain: pure DataFrame -> DataFrame steps.

Each step is one projection (``toDF`` or ``withColumns``), so a whole chain
collapses into a single ``Project`` over the scan: no shuffle, no Python
evaluation, one whole-stage-codegen block.  No step adds or removes rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import month_first_date
from feedloom.functions.text import GENDER_CODES, duplicate_names, recode, rename_names, standardize_name, strip
from feedloom.functions.time import DEFAULT_ZONE, wall_clock
from feedloom.sources.configs import FeedSpec


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _existing(df: DataFrame, names: Iterable[str]) -> list[tuple[str, str]]:
    """(requested name, actual column name) for requested names present in df, ignoring case."""
    lookup = {c.lower(): c for c in df.columns}
    return [(n, lookup[n.lower()]) for n in names if n.lower() in lookup]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in mapping order; absent sources are ignored, renames may chain."""
    return df.toDF(*rename_names(df.columns, mapping))


def standardize_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name and turn each space into '_'.

    Raises ValueError naming the columns when two names would collide.
    """
    new = [standardize_name(c) for c in df.columns]
    dup = duplicate_names(new)
    if dup:
        clashing = sorted(c for c in df.columns if standardize_name(c).lower() in {d.lower() for d in dup})
        raise ValueError(f"columns {clashing} standardize to the same names {dup}")
    return df.toDF(*new)


def parse_dates(df: DataFrame, columns: Iterable[str], lenient: bool = True) -> DataFrame:
    """Parse month-first date text in ``columns`` into DATE (NULL when unparseable)."""
    return df.withColumns({actual: month_first_date(F.col(_q(actual)), lenient) for _, actual in _existing(df, columns)})


def recode_values(df: DataFrame, columns: Iterable[str], mapping: Mapping[str, str] = GENDER_CODES,
                  null_value: str | None = "") -> DataFrame:
    """Recode each listed column from itself (gender codes and NULL to '' by default)."""
    return df.withColumns({actual: recode(F.col(_q(actual)), mapping, null_value) for _, actual in _existing(df, columns)})


def strip_patterns(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Delete every match of a per-column regular expression.

    Patterns for the same column apply in mapping order; columns absent from
    ``df`` are skipped.
    """
    exprs: dict[str, object] = {}
    for name, pattern in patterns.items():
        found = _existing(df, [name])
        if not found:
            continue
        actual = found[0][1]
        exprs[actual] = strip(exprs.get(actual, F.col(_q(actual))), pattern)
    return df.withColumns(exprs) if exprs else df


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None, zone: str = DEFAULT_ZONE,
                    column: str = "LOAD_TIME") -> DataFrame:
    """Put one wall-clock load time (whole seconds, no zone) on every row."""
    return df.withColumn(column, wall_clock(at, zone))


def clean_feed(df: DataFrame, spec: FeedSpec, at: dt.datetime | None = None) -> DataFrame:
    """Apply a feed's whole cleaning chain in the job's order.

    rename, standardize names, parse dates (lenient), recode gender, strip
    patterns, stamp the load time in the config's zone.
    """
    out = rename_columns(df, spec.rename_cols)
    out = standardize_names(out)
    out = parse_dates(out, spec.date_columns)
    out = recode_values(out, spec.gender_columns)
    out = strip_patterns(out, spec.remove_from_col)
    return stamp_load_time(out, at, spec.time_zone)
