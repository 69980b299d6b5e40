"""Bringing targets right after the fact: retrying quarantined rows, and updating by key instead of appending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.clean import clean_feed
from feedloom.operators.contract import TableContract, accepted_rows, conform, rejected_rows, with_defaults, with_surrogate_key
from feedloom.operators.history import latest_per_key
from feedloom.sinks.quarantine import RAW_FIELDS, quarantine_of, stage_rejects
from feedloom.sinks.warehouse import Warehouse, new_key_range
from feedloom.sources.configs import FeedSpec
from feedloom.sources.workspace import ensure_checkpoint_dir, new_work_dir, remove_work_dir

#: Table property of a quarantine table that names the folders of a replay under way.
_REPLAY = "feedloom.replay"


def replay_quarantine(spec: FeedSpec, contract: TableContract, warehouse: Warehouse, keys: tuple[str, ...],
                      at: dt.datetime | None = None) -> DataFrame:
    """Clean a feed's quarantined rows again with a corrected config, and append those that now fit.

    Each row starts from its fields as delivered.  Rows that still don't fit stay in
    quarantine, with the reasons they have now.  Returns the recovered rows, with
    ``keys`` in front.

    Both results are written before either table changes, and the quarantine table
    notes where.  If the replay is stopped after that, the next one first
    completes it, so every row ends in exactly one of the tables.  No
    load with the same target may run meanwhile.
    """
    spark, table = warehouse.spark, quarantine_of(contract.name)
    finish_replay(contract, warehouse)
    held = warehouse.read(table)
    own = F.col("FEED_NAME").eqNullSafe(F.lit(spec.feed_name)) & F.col(RAW_FIELDS).isNotNull()
    headers = [r[0] for r in held.where(own).select(F.explode(F.map_keys(RAW_FIELDS))).distinct().collect()]
    keys = tuple(k.upper() for k in keys)
    keep = (*keys, RAW_FIELDS, "QUARANTINED_AT")
    ensure_checkpoint_dir(spark)
    if not headers:
        empty = spark.createDataFrame([], ", ".join(f"`{c.name}` {c.frame_type}" for c in contract.loaded))
        return held.select(*keys).limit(0).join(empty)
    raw = held.where(own).select(*keep, *[F.col(RAW_FIELDS)[h].alias(h) for h in sorted(headers)])
    checked = conform(clean_feed(raw, spec, at), contract, keys=keep)
    staging = new_work_dir(spark, "replay")
    try:
        checked.tagged.write.parquet(staging)
        tagged = spark.read.parquet(staging)
        recovered = accepted_rows(tagged, contract, keys, checked.left_to_default).checkpoint()
        ready = with_defaults(recovered.drop(*keys), contract, at)
        if contract.identity is not None:
            ready = with_surrogate_key(ready, contract.identity.name, new_key_range())
        still = rejected_rows(tagged, contract, keep).withColumn("FEED_NAME", F.lit(spec.feed_name))
        rest = held.where(~own).unionByName(_as(still, held), allowMissingColumns=True)
        folders = warehouse.stage(ready, contract.name), warehouse.stage(rest, table)
        warehouse.spark.sql(f"ALTER TABLE {warehouse.table(table)} SET TBLPROPERTIES ('{_REPLAY}' = '{'|'.join(folders)}')")
        finish_replay(contract, warehouse)
        return recovered
    finally:
        remove_work_dir(spark, staging)


def finish_replay(contract: TableContract, warehouse: Warehouse) -> None:
    """Complete a replay whose results are written: each step can be taken again after a stop."""
    table = quarantine_of(contract.name)
    name = warehouse.table(table)
    noted = {r["key"]: r["value"] for r in warehouse.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(_REPLAY)
    if noted:
        recovered, rest = noted.split("|")
        warehouse.publish(recovered, contract.name)  # files already moved are no longer there
        warehouse.switch(rest, table)
        warehouse.spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ('{_REPLAY}')")


def _as(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The rows' columns with the types they have in another frame."""
    kinds = {f.name: f.dataType for f in like.schema}
    return rows.select(*[F.col(f"`{c}`").cast(kinds[c]) for c in rows.columns if c in kinds])


def upsert_rows(rows: DataFrame, spec: FeedSpec, contract: TableContract, warehouse: Warehouse, key: str,
                order: tuple[str, ...], identify: tuple[str, ...] = (), at: dt.datetime | None = None) -> None:
    """Bring a target up to date by ``key``, so that loading the same rows again changes nothing.

    ``rows`` are conformed rows with the columns ``order``, by which the newest
    row of each key is found, nulls first.  It replaces all stored rows of its
    key and keeps one of their IDs, or is added with a new one.  Rows without a key
    match nobody and are quarantined, once for each value of ``identify``.  All
    other stored rows stay as they are.

    The merged rows are written to a new folder, to which the table then
    switches; if anything fails before, the table is unchanged.
    """
    stored, ident = warehouse.read(contract.name), contract.identity
    extra = [c for c in dict.fromkeys((*order, *identify)) if contract.column(c) is None]
    newest = latest_per_key(rows, key, order).drop(*extra)
    newest = with_defaults(newest, contract, at)
    if ident is not None:
        known = stored.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ident.name).alias("_known"))
        newest = with_surrogate_key(newest.join(known, key, "left"), "_new", new_key_range())
        newest = newest.withColumn(ident.name, F.coalesce("_known", "_new")).drop("_known", "_new")
    merged = stored.join(newest.select(key), key, "left_anti").select(*stored.columns).unionByName(newest.select(*stored.columns))

    unmatched = rows.where(F.col(key).isNull()).withColumns({c.name: F.col(c.name).cast("string") for c in contract.loaded if c.precision is not None})
    unmatched = unmatched.select(*identify, *[c.name for c in contract.loaded if c.name in rows.columns], F.array(F.lit(f"{key}:no_key")).alias("reasons"))
    table = quarantine_of(contract.name)
    if identify and warehouse.exists(table) and set(identify) <= set(warehouse.read(table).columns):
        unmatched = unmatched.join(warehouse.read(table).where(F.array_contains("reasons", f"{key}:no_key")), list(identify), "left_anti")
    rejects = stage_rejects(warehouse, contract.name, unmatched, spec, at)
    try:
        warehouse.rewrite(merged, contract)
        warehouse.publish(rejects, table)
    finally:
        remove_work_dir(warehouse.spark, rejects)
