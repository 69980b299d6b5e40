"""Load stamps: one wall-clock instant per run, fixed on the driver.

The stamp is a literal, so every row of a run carries the same value whatever
its partition, retry or processing time, and it does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the load stamp when a feed config names none.
DEFAULT_ZONE = "America/Argentina/Buenos_Aires"


def as_utc(at: dt.datetime | None) -> dt.datetime:
    """A naive UTC datetime for ``at`` (now when None); aware values are converted."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return at


def wall_clock(at: dt.datetime | None, zone: str) -> Column:
    """Wall-clock time of ``at`` in ``zone``, whole seconds, as TIMESTAMP_NTZ.

    The fraction of the second is dropped before the zone shift; the shift is
    done by Spark's ``convert_timezone`` and folds to a constant.
    """
    utc = as_utc(at).replace(microsecond=0)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit(utc.isoformat(" ")).cast("timestamp_ntz"))


def utc_wall_clock(at: dt.datetime | None) -> Column:
    """``at`` as a UTC TIMESTAMP_NTZ in whole seconds."""
    return F.lit(as_utc(at).replace(microsecond=0).isoformat(" ")).cast("timestamp_ntz")
