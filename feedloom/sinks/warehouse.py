"""Typed target tables in the Spark catalog, and writes into them.

A declared target ``DB.SCHEMA.TABLE`` becomes the catalog table
``<prefix>db__schema.TABLE`` stored as Parquet under ``<root>/DB/SCHEMA``.
Tables keep their declared types (``varchar(n)`` included) and defaults.
Batches are conformed before they are written, so a load never leans on the
table to reject bad rows.

A batch is first written to a folder of its own, and its files are then moved
into the table's.  So a write that fails leaves the table alone, and several
loads can append to one table at a time.  New keys come from a range that each
load draws for itself, without asking the table or the other loads.
"""

from __future__ import annotations

import datetime as dt
import secrets
import time
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.contract import TableContract, with_defaults, with_surrogate_key
from feedloom.sources.workspace import move_files, remove_work_dir


# Between a table's name and a mark: its next version while that is written, and the version before.
_NEXT, _BEFORE = "__NEXT_", "__BEFORE_"


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _sql_default(expr: str) -> str:
    """A declared default as Spark DDL; CURRENT_TIMESTAMP() becomes the NTZ local time."""
    e = expr.strip()
    if e.upper().rstrip("()") in ("CURRENT_TIMESTAMP", "LOCALTIMESTAMP", "SYSDATE"):
        return "LOCALTIMESTAMP()"
    return e


def new_key_range() -> int:
    """The start of a range of 10**19 keys that no other load draws; later loads draw higher ones.

    It holds the time in microseconds and three random digits.
    """
    return (time.time_ns() // 1000 * 1000 + secrets.randbelow(1000)) * 10**19


class RejectedBatch(ValueError):
    """A batch refused before the target was touched."""


@dataclass(frozen=True)
class Warehouse:
    """A set of target tables under one storage root and catalog prefix."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def namespace(self, target: str) -> str:
        db, schema, _ = target.split(".")
        return f"{self.prefix}{db}__{schema}".lower()

    def table(self, target: str) -> str:
        return f"{_q(self.namespace(target))}.{_q(target.split('.')[2])}"

    def exists(self, target: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(target)}.{target.split('.')[2]}")

    def create(self, contract: TableContract, replace: bool = False) -> str:
        """Create the namespace if absent and the typed table; replace only on request.

        Creating again without ``replace`` keeps the table and its rows.
        """
        db, schema, _ = contract.name.split(".")
        ns = self.namespace(contract.name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(ns)} LOCATION '{self.root}/{db}/{schema}'")
        name = self.table(contract.name)
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        cols = []
        for c in contract.columns:
            d = f" DEFAULT {_sql_default(c.default_expr)}" if c.default_expr else ""
            cols.append(f"{_q(c.name)} {c.spark_type.upper()}{d}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet")
        return name

    def column_types(self, target: str) -> dict[str, str]:
        """The table's columns in order, with their types as the catalog stores them."""
        out = {}
        for r in self.spark.sql(f"DESCRIBE TABLE {self.table(target)}").collect():
            if not r["col_name"] or r["col_name"].startswith("#"):
                break
            out[r["col_name"]] = r["data_type"]
        return out

    def describe(self, target: str) -> DataFrame:
        """The table's columns as the catalog stores them: ordinal, column_name, data_type."""
        out = [(target, nth, name, kind) for nth, (name, kind) in enumerate(self.column_types(target).items(), 1)]
        return self.spark.createDataFrame(out, "target_table string, ordinal int, column_name string, data_type string")

    def is_declared_as(self, contract: TableContract) -> bool:
        """Whether the stored table has the columns, types and defaults of ``contract``, in its order."""
        defaults = [f.metadata.get("CURRENT_DEFAULT") for f in self.read(contract.name).schema]
        stored = [(n.lower(), kind, d) for (n, kind), d in zip(self.column_types(contract.name).items(), defaults, strict=True)]
        return stored == [(c.name.lower(), c.spark_type, _sql_default(c.default_expr) if c.default_expr else None) for c in contract.columns]

    def read(self, target: str) -> DataFrame:
        return self.spark.table(self.table(target))

    def location(self, target: str) -> str:
        """The folder that holds the table's rows at present."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(target)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def append(self, batch: DataFrame, contract: TableContract, defaults_at: dt.datetime | None = None) -> None:
        """Append conformed rows: new surrogate keys, defaults for absent columns.

        Rows are only added; nothing is deduplicated or updated.  Other loads
        may append to the table at the same time.
        """
        ready = with_defaults(batch, contract, defaults_at)
        ident = contract.identity
        if ident is not None:
            ready = with_surrogate_key(ready.drop(ident.name), ident.name, new_key_range())
        staged = self.stage(ready, contract.name)
        try:
            self.publish(staged, contract.name)
        finally:
            remove_work_dir(self.spark, staged)

    def stage(self, rows: DataFrame, target: str) -> str:
        """Write rows with the table's columns and types to a new folder, outside the table."""
        staged = f"{self.root}/_incoming/{uuid.uuid4().hex}"
        try:
            rows.select(*[F.col(_q(f.name)).cast(f.dataType) for f in self.read(target).schema]).write.parquet(staged)
        except Exception:
            remove_work_dir(self.spark, staged)
            raise
        return staged

    def publish(self, staged: str, target: str) -> None:
        """Make staged rows part of the table."""
        move_files(self.spark, staged, self.location(target))
        self.spark.sql(f"REFRESH TABLE {self.table(target)}")

    def reload(self, batch: DataFrame, contract: TableContract, defaults_at: dt.datetime | None = None) -> None:
        """Replace the table's rows with one batch, keeping the table definition.

        The batch, with its keys, is written to a new folder, and the table
        then moves there.  A write that fails leaves the table as it was.  The
        folder of the old rows stays, for readers that still use it.
        """
        ready = with_defaults(batch, contract, defaults_at)
        ident = contract.identity
        if ident is not None:
            ready = with_surrogate_key(ready.drop(ident.name) if ident.name in ready.columns else ready, ident.name, 0)
        self.rewrite(ready, contract)

    def rewrite(self, ready: DataFrame, contract: TableContract) -> None:
        """Make the given rows, keys included, the table's only ones; they may derive from the table itself."""
        self.switch(self.stage(ready, contract.name), contract.name)

    def switch(self, folder: str, target: str) -> None:
        """Let a folder of staged rows be the table's content, in one step for readers."""
        name = self.table(target)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {name}")

    def redeclare(self, rows: DataFrame, contract: TableContract) -> str:
        """Give the table a new declaration and ``rows``, which may derive from it, as its content.

        The new table is written in full under another name, and then takes the
        old one's place.  The old table stays, under the name that is returned.
        """
        mark = uuid.uuid4().hex[:12]
        following = replace(contract, name=f"{contract.name}{_NEXT}{mark}")
        self.create(following)
        try:
            staged = self.stage(rows, following.name)
            try:
                self.publish(staged, following.name)
            finally:
                remove_work_dir(self.spark, staged)
        except Exception:
            self.spark.sql(f"DROP TABLE {self.table(following.name)}")
            raise
        before = f"{contract.name}{_BEFORE}{mark}"
        self._rename(contract.name, before)
        self._rename(following.name, contract.name)
        return before

    def finish_redeclaration(self, target: str) -> None:
        """Complete a change of declaration that was stopped after the old table had left its place."""
        if self.exists(target) or not self.spark.catalog.databaseExists(self.namespace(target)):
            return
        table = target.split(".")[2].lower()
        names = {r["tableName"].lower() for r in self.spark.sql(f"SHOW TABLES IN {_q(self.namespace(target))}").collect()}
        for name in names:
            mark = name.removeprefix(f"{table}{_NEXT}".lower())
            if mark != name and f"{table}{_BEFORE}{mark}".lower() in names:
                self._rename(f"{target}{_NEXT}{mark}", target)
                return

    def _rename(self, target: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table(target)} RENAME TO {self.table(new)}")


def append_external(rows: DataFrame, contract: TableContract, url: str, table: str, options: dict, at: dt.datetime | None = None,
                    fmt: str = "jdbc") -> None:
    """Append conformed rows to an external table, with keys above its largest where this job makes them."""
    ready, ident = with_defaults(rows, contract, at), contract.identity
    if ident is not None and fmt == "jdbc":
        stored = rows.sparkSession.read.format(fmt).option("url", url).option("dbtable", table).options(**options).load()
        largest = stored.agg(F.max(F.col(_q(ident.name)).cast("decimal(38,0)"))).first()[0]
        ready = with_surrogate_key(ready.drop(ident.name), ident.name, int(largest or 0))
    write_external(ready, url, table, options, fmt=fmt)


def write_external(df: DataFrame, url: str, table: str, options: dict | None = None,
                   mode: str = "append", fmt: str = "jdbc") -> None:
    """Write rows to an external database table named by connection options.

    Options (credentials, database, schema, warehouse, role, ``batchsize``,
    ``numPartitions``) pass straight to the connector.  Columns are matched
    by name: the JDBC writer names every column in its INSERT, other connectors
    are told to match by name and ignore what the table lacks.  Append never
    truncates.
    """
    if fmt != "jdbc":
        options = {"column_mapping": "name", "column_mismatch_behavior": "ignore", **(options or {})}
    (df.write.format(fmt).option("url", url).option("dbtable", table)
     .options(**(options or {})).mode(mode).save())
