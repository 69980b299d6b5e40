"""Changing what is in use: a target's declaration with its rows kept, and a preview of a changed feed config."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import cast_violation
from feedloom.operators.clean import clean_feed
from feedloom.operators.contract import ColumnSpec, TableContract, conform, convert_text, default_value, evaluated_once
from feedloom.sinks.warehouse import RejectedBatch, Warehouse, _q
from feedloom.sources.configs import FeedSpec


def migrate_target(contract: TableContract, warehouse: Warehouse, renamed: Mapping[str, str] | None = None,
                   at: dt.datetime | None = None) -> str | None:
    """Bring a stored table to the declaration ``contract`` and keep all its rows, keys included.

    ``renamed`` maps stored column names to new ones.  Added columns hold their
    default in every row.  Text becomes whole numbers as in a load; other values
    must convert without loss.

    Every value that may not fit is checked before the table is touched.  If
    one doesn't, ``RejectedBatch`` names its column, and the table stays as it
    is; so it does if a stored column has no place in the new declaration.
    Returns the name under which the old table is kept, or None if the table
    is already declared this way.  No load may run meanwhile.
    """
    target = contract.name
    warehouse.finish_redeclaration(target)
    if warehouse.is_declared_as(contract):
        return None
    rows, types = warehouse.read(target), warehouse.column_types(target)
    new_names = {old.lower(): new.lower() for old, new in (renamed or {}).items()}
    sources = {new_names.get(c.lower(), c.lower()): c for c in types}
    lost = sorted(set(types) - {sources.get(c.name.lower()) for c in contract.columns})
    if lost:
        raise ValueError(f"the new declaration of {target} has no place for the stored columns {', '.join(lost)}")

    values, misfits = [], {}
    for c in contract.columns:
        source = sources.get(c.name.lower())
        if source is None:
            value, misfit = default_value(c, at), None
        else:
            value, misfit = _converted(F.col(_q(source)), types[source], c)
        values.append(value.alias(c.name))
        if source is None and not c.nullable:
            misfit = value.isNull()
        if misfit is not None:
            misfits[c.name] = misfit
    if misfits:
        found = rows.agg(*[F.count_if(misfit).alias(name) for name, misfit in misfits.items()]).first().asDict()
        if bad := [f"{name} ({n} rows)" for name, n in found.items() if n]:
            raise RejectedBatch(f"stored values of {target} don't fit the new declaration: {', '.join(bad)}")
    return warehouse.redeclare(rows.select(*values), contract)


def _converted(stored: Column, kind: str, to: ColumnSpec) -> tuple[Column, Column | None]:
    """A stored value in its new type, and whether it doesn't fit; None where every value does."""
    if kind == to.spark_type:
        return stored, None
    text = kind == "string" or kind.startswith("varchar")
    if to.frame_type == "string":
        value = stored.cast("string")
        return value, None if to.width is None else F.length(value) > to.width
    if text:
        value = convert_text(stored, to)
        return value, cast_violation(stored, value)
    value = stored.try_cast(to.frame_type)
    return value, ~value.try_cast(kind).eqNullSafe(stored)


def preview_config(raw: DataFrame, present: FeedSpec, proposed: FeedSpec, contract: TableContract, keys: tuple[str, ...],
                   path: str, at: dt.datetime | None = None) -> DataFrame:
    """What a changed feed config would do to delivered rows, without loading any.

    Each row is cleaned and checked with both configs.  Every value that differs
    is written to ``path``: ``keys``, column_name, old_value, new_value, and
    whether the whole row is accepted before and after.  Returns the number of
    changed rows per column_name, accepted_before and accepted_after.

    Both results are made from one reading of a row, side by side, so repeated
    rows count every time and nothing is joined.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    columns = [c.name for c in contract.loaded]

    def checked(rows: DataFrame, spec: FeedSpec, keep: str) -> DataFrame:
        return conform(clean_feed(rows, spec, at), contract, keys=(*keys, keep)).tagged

    def result() -> Column:
        return F.struct(*[F.col(_q(c)).cast("string").alias(c) for c in columns], F.col("_ok"))

    whole = F.struct(*[F.col(_q(c)) for c in raw.columns])
    before = checked(raw.withColumn("_DELIVERED", whole), present, "_DELIVERED").select("_DELIVERED.*", result().alias("_BEFORE"))
    both = evaluated_once(checked(before, proposed, "_BEFORE").select(*keys, "_BEFORE", result().alias("_AFTER")))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_BEFORE")[c].alias("old_value"), F.col("_AFTER")[c].alias("new_value"))
                       for c in columns])
    changes = both.select(*keys, F.col("_BEFORE._ok").alias("accepted_before"), F.col("_AFTER._ok").alias("accepted_after"), F.inline(values))
    changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).write.parquet(path)
    return (raw.sparkSession.read.parquet(path).groupBy("column_name", "accepted_before", "accepted_after")
            .agg(F.count("*").alias("rows")))
