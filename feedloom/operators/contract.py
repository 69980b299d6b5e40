"""Declared target tables and the checks a load must pass before writing.

A Parquet table enforces only part of a warehouse DDL (no identity columns,
no NOT NULL, no width checks on DataFrame writes), so the contract is enforced
here as DataFrame operators: align by name, convert whole numbers, check
widths and NOT NULL, split accepted from rejected rows, fill defaults and
generate surrogate keys.  All of it is row-local: no shuffle.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import cast_violation, whole_number
from feedloom.functions.time import utc_wall_clock

_NUMBER = re.compile(r"^NUMBER\((\d+),\s*0\)$", re.I)
_VARCHAR = re.compile(r"^VARCHAR\((\d+)\)$", re.I)
# Declared types without parameters and their Spark types.
_PLAIN_TYPES = {
    "DATE": "date", "BOOLEAN": "boolean", "BIGINT": "bigint", "INT": "int", "INTEGER": "int",
    "SMALLINT": "smallint", "DOUBLE": "double", "FLOAT": "double", "REAL": "float",
    "STRING": "string", "TEXT": "string", "VARCHAR": "string",
}
# Separator for building arrays of names; never part of a declared column name.
_SEP = "\u001f"


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column of a target table."""

    name: str
    ordinal: int
    declared_type: str
    nullable: bool = True
    default_expr: str | None = None
    identity: bool = False
    primary_key: bool = False

    @property
    def width(self) -> int | None:
        m = _VARCHAR.match(self.declared_type.strip())
        return int(m.group(1)) if m else None

    @property
    def precision(self) -> int | None:
        m = _NUMBER.match(self.declared_type.strip())
        return int(m.group(1)) if m else None

    @property
    def spark_type(self) -> str:
        """The Spark SQL type of the declared type, as used in DDL."""
        t = self.declared_type.strip().upper()
        if self.precision is not None:
            return f"decimal({self.precision},0)"
        if self.width is not None:
            return f"varchar({self.width})"
        base = t.split("(")[0].strip()
        if base in _PLAIN_TYPES:
            return _PLAIN_TYPES[base]
        if base.startswith("TIMESTAMP_NTZ") or base == "DATETIME":
            return "timestamp_ntz"
        if base.startswith("TIMESTAMP"):
            return "timestamp"
        raise ValueError(f"unsupported declared type {self.declared_type!r} of {self.name}")

    @property
    def frame_type(self) -> str:
        """The type of the column in a DataFrame (VARCHAR travels as string)."""
        return "string" if self.width is not None else self.spark_type


@dataclass(frozen=True)
class TableContract:
    """The declared columns of one target table, in ordinal order."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def loaded(self) -> tuple[ColumnSpec, ...]:
        """Columns a load writes: every declared column but identity ones."""
        return tuple(c for c in self.columns if not c.identity)

    @property
    def identity(self) -> ColumnSpec | None:
        return next((c for c in self.columns if c.identity), None)

    def column(self, name: str) -> ColumnSpec | None:
        low = name.lower()
        return next((c for c in self.columns if c.name.lower() == low), None)

    @classmethod
    def from_rows(cls, name: str, rows) -> TableContract:
        """Build from target_columns rows of one table; repeated rows count once."""
        seen: dict[str, ColumnSpec] = {}
        for r in rows:
            spec = ColumnSpec(r["column_name"], int(r["ordinal"]), r["declared_type"], bool(r["nullable"]),
                              r["default_expr"], bool(r["identity"]), bool(r["primary_key"]))
            seen.setdefault(spec.name.upper(), spec)
        return cls(name, tuple(sorted(seen.values(), key=lambda c: c.ordinal)))


def load_contracts(target_columns: DataFrame, names: list[str] | None = None) -> dict[str, TableContract]:
    """Contracts of the declared targets, read from a target_columns table.

    The declarations are schema metadata (a few rows per column of each
    target), so they are collected to the driver to build the plans.
    """
    df = target_columns
    if names is not None:
        df = df.where(F.col("target_table").isin(list(names)))
    by_table: dict[str, list] = {}
    for r in df.dropDuplicates(["target_table", "column_name"]).collect():
        by_table.setdefault(r["target_table"], []).append(r)
    return {t: TableContract.from_rows(t, rows) for t, rows in by_table.items()}


@dataclass(frozen=True)
class AlignReport:
    """Names an alignment dropped from the input and declared names it lacked."""

    dropped: tuple[str, ...]
    missing: tuple[str, ...]


def default_value(spec: ColumnSpec, now: dt.datetime | None = None) -> Column:
    """The declared default of a column as a literal column of its frame type.

    ``CURRENT_TIMESTAMP()`` is the load's current time in whole seconds on
    the session's wall clock, fixed once per run; a quoted text default is
    that text.
    """
    expr = (spec.default_expr or "").strip()
    if not expr:
        return F.lit(None).cast(spec.frame_type)
    if expr.upper().rstrip("()") in ("CURRENT_TIMESTAMP", "LOCALTIMESTAMP", "SYSDATE"):
        # The load's current time on the session's wall clock, fixed once per run.
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), utc_wall_clock(now)).cast(spec.frame_type)
    if len(expr) >= 2 and expr[0] == expr[-1] == "'":
        return F.lit(expr[1:-1].replace("''", "'")).cast(spec.frame_type)
    return F.expr(expr).cast(spec.frame_type)


def align_columns(df: DataFrame, contract: TableContract, keep: tuple[str, ...] = (),
                  defaults_at: dt.datetime | None = None, fill_defaults: bool = False) -> tuple[DataFrame, AlignReport]:
    """Select the declared non-identity columns by name, in declared order.

    Input names match ignoring case; extras are dropped; a declared column the
    input lacks is NULL (or its default when ``fill_defaults``).  ``keep``
    names input columns to carry in front (row identification).  Raises
    ValueError when no input column matches any declared column.
    """
    lookup = {c.lower(): c for c in df.columns}
    declared = {c.name.lower() for c in contract.loaded}
    keep_low = {k.lower() for k in keep}
    dropped = tuple(sorted(c for c in df.columns if c.lower() not in declared and c.lower() not in keep_low))
    missing = tuple(sorted(c.name for c in contract.loaded if c.name.lower() not in lookup))
    if len(missing) == len(contract.loaded):
        raise ValueError(f"no input column matches a declared column of {contract.name}; input has {df.columns}")
    cols = [F.col(_q(lookup[k.lower()])).alias(k) for k in keep if k.lower() in lookup]
    for spec in contract.loaded:
        if spec.name.lower() in lookup:
            cols.append(F.col(_q(lookup[spec.name.lower()])).alias(spec.name))
        elif fill_defaults:
            cols.append(default_value(spec, defaults_at).alias(spec.name))
        else:
            cols.append(F.lit(None).cast(spec.frame_type).alias(spec.name))
    return df.select(*cols), AlignReport(dropped, missing)


def with_defaults(batch: DataFrame, contract: TableContract, now: dt.datetime | None = None) -> DataFrame:
    """Add declared columns the batch leaves out, filled with their defaults.

    A column the batch carries keeps its values, explicit NULLs included.
    """
    have = {c.lower() for c in batch.columns}
    add = {c.name: default_value(c, now) for c in contract.loaded if c.name.lower() not in have}
    return batch.withColumns(add) if add else batch


def number_columns(contract: TableContract) -> list[ColumnSpec]:
    return [c for c in contract.loaded if c.precision is not None]


def converted_columns(contract: TableContract) -> list[ColumnSpec]:
    """Declared columns whose values are not text: converted from text on load."""
    return [c for c in contract.loaded if c.frame_type != "string"]


def convert_text(raw: Column, spec: ColumnSpec) -> Column:
    """Text to a declared non-text type; NULL when it does not convert."""
    if spec.precision is not None:
        return whole_number(raw, spec.precision)
    return raw.try_cast(spec.frame_type)


def coerce_types(df: DataFrame, contract: TableContract, violations: str = "cast_violations") -> DataFrame:
    """Convert the declared NUMBER(p,0) columns from text, listing cast violations.

    Adds ``violations``: names of the columns whose non-NULL text did not
    convert, in declared order.  Non-text number columns pass through.
    """
    conv, flags = {}, []
    types = dict(df.dtypes)
    for spec in number_columns(contract):
        if spec.name not in types:
            continue
        raw = F.col(_q(spec.name))
        if types[spec.name] != "string":
            conv[spec.name] = raw.cast(spec.spark_type)
            continue
        value = whole_number(raw, spec.precision)
        conv[spec.name] = value
        flags.append(F.when(cast_violation(raw, value), F.lit(spec.name)))
    out = df.withColumns({violations: non_null_array(flags)})
    return out.withColumns(conv) if conv else out


def width_violations(df: DataFrame, contract: TableContract, keys: list[str]) -> DataFrame:
    """One row per value longer than its VARCHAR width (code points), never cut.

    Columns: ``keys``, column_name, value, length, width.  The checked columns
    are unpivoted with ``inline`` and filtered after the generator, so each
    value is computed once and the whole step stays in generated code.
    """
    checks = [c for c in contract.loaded if c.width is not None and c.name in df.columns]
    pairs = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.col(_q(c.name)).alias("value"),
                               F.lit(c.width).alias("width")) for c in checks])
    return (df.select(*[F.col(_q(k)) for k in keys], F.inline(pairs))
            .withColumn("length", F.length("value"))
            .where(F.col("length") > F.col("width"))
            .select(*[F.col(_q(k)) for k in keys], "column_name", "value", "length", "width"))


def non_null_array(items: list[Column]) -> Column:
    """The non-NULL strings of ``items`` as an array, in order.

    Built with ``concat_ws`` (which skips NULLs) and ``split`` instead of a
    lambda filter, so it compiles into whole-stage code.  Items are never
    empty strings, so removing '' only turns "no items" into an empty array.
    """
    if not items:
        return F.array().cast("array<string>")
    return F.array_remove(F.split(F.concat_ws(_SEP, *items), _SEP), "")


def violation_checks(df: DataFrame, contract: TableContract,
                     cast_checks: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
    """(reason 'COLUMN:kind', condition) for every check of an aligned row.

    ``cast_checks`` hold the conversion checks ('COLUMN:cast').  Kinds: cast,
    width, not_null (identity columns are generated, so skipped).
    """
    checks = list(cast_checks)
    for c in contract.loaded:
        if c.name not in df.columns:
            continue
        col = F.col(_q(c.name))
        if c.width is not None:
            checks.append((f"{c.name}:width", F.length(col) > c.width))
        if not c.nullable:
            checks.append((f"{c.name}:not_null", col.isNull()))
    return checks


def violation_reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the failed checks' reasons, sorted by code point, distinct."""
    return F.sort_array(F.array_distinct(non_null_array([F.when(cond, F.lit(r)) for r, cond in checks])))


def passes(checks: list[tuple[str, Column]]) -> Column:
    """True when no check fails; a plain boolean, cheaper than building the reasons."""
    ok = F.lit(True)
    for _, cond in checks:
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return ok


@dataclass(frozen=True)
class Conformed:
    """A batch checked against a target, split into rows that fit and rows that would break it.

    ``tagged`` holds every row once: ``keys``, the declared non-identity
    columns as text (dates and stamps typed), the converted numbers in
    ``_num_<COLUMN>`` and ``reasons``.  ``accepted`` and ``rejected`` are two
    filters of it, so every row lands in exactly one side.
    """

    tagged: DataFrame
    keys: tuple[str, ...]
    contract: TableContract
    report: AlignReport

    @property
    def left_to_default(self) -> tuple[str, ...]:
        """Declared columns the batch lacked that have a default: the write fills them."""
        return tuple(c.name for c in self.contract.loaded if c.name in self.report.missing and c.default_expr)

    @property
    def accepted(self) -> DataFrame:
        """``keys`` then the declared non-identity columns, numbers converted.

        Columns the batch lacked and that have a default are left out, so the
        write applies the default rather than storing the alignment's NULL.
        """
        return accepted_rows(self.tagged, self.contract, self.keys, self.left_to_default)

    @property
    def rejected(self) -> DataFrame:
        """``keys``, the declared columns as delivered text, and ``reasons``."""
        return rejected_rows(self.tagged, self.contract, self.keys)


def accepted_rows(tagged: DataFrame, contract: TableContract, keys: tuple[str, ...],
                  omit: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(_q(k)) for k in keys]
    for c in contract.loaded:
        if c.name in omit:
            continue
        cols.append(F.col(_q(f"_num_{c.name}")).alias(c.name) if f"_num_{c.name}" in tagged.columns
                    else F.col(_q(c.name)))
    return tagged.where(_accepted(tagged)).select(*cols)


def _accepted(tagged: DataFrame) -> Column:
    return F.col("_ok") if "_ok" in tagged.columns else F.size("reasons") == 0


def rejected_rows(tagged: DataFrame, contract: TableContract, keys: tuple[str, ...]) -> DataFrame:
    cols = [F.col(_q(k)) for k in keys] + [F.col(_q(c.name)) for c in contract.loaded] + [F.col("reasons")]
    return tagged.where(~_accepted(tagged)).select(*cols)


def conform(df: DataFrame, contract: TableContract, keys: tuple[str, ...] = ("FILE_ID", "LINE_NO")) -> Conformed:
    """Align, convert and check a cleaned batch; nothing here writes.

    Text in a declared non-text column is converted (whole numbers as
    ``coerce_types``, other types by ``try_cast``).
    Violations: a cast violation (text that does not convert), a width violation (as
    ``width_violations``) or NULL in a column declared NOT NULL other than the
    generated key.  All checks are row-local expressions over one projection.
    """
    present = {c.lower(): c for c in df.columns}
    keys = tuple(present[k.lower()] for k in keys if k.lower() in present)
    aligned, report = align_columns(df, contract, keep=keys)
    types = dict(aligned.dtypes)
    conv, flags = {}, []
    for c in converted_columns(contract):
        raw, number = F.col(_q(c.name)), f"_num_{c.name}"
        if types[c.name] == "string":
            conv[number] = convert_text(raw, c)
            flags.append((f"{c.name}:cast", cast_violation(raw, F.col(_q(number)))))
        elif types[c.name] != c.frame_type:
            conv[number] = raw.cast(c.frame_type)
    # The checks read the cleaned and converted values instead of working them out again, and few rows need reasons.
    withnum = evaluated_once(aligned.withColumns(conv) if conv else aligned)
    checks = violation_checks(aligned, contract, flags)
    checked = withnum.withColumn("_ok", passes(checks))
    reasons = F.when(F.col("_ok"), F.array().cast("array<string>")).otherwise(violation_reasons(checks))
    tagged = checked.select(*[F.col(_q(c)) for c in withnum.columns], reasons.alias("reasons"), "_ok")
    return Conformed(tagged, keys, contract, report)


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, with later filters kept above this projection.

    Catalyst pushes a filter on a computed column (``_ok``) below the
    projection by substituting the expression, so the cleaning and checks
    would run twice per row: once in the filter, once in the projection.
    Passing the row through a one-element ``inline`` makes its columns
    generator output, which filters cannot be pushed through; the generator
    stays in whole-stage code.
    """
    row = F.struct(*[F.col(_q(c)) for c in df.columns])
    return df.select(F.inline(F.array(row)))


def with_surrogate_key(df: DataFrame, column: str = "ID", offset: int | Column = 0) -> DataFrame:
    """Prepend a generated key: unique, at least ``offset + 1``, not consecutive.

    Uses ``monotonically_increasing_id`` (partition index in the high bits), so
    no shuffle or single-task numbering is needed.  Assign it right before the
    write, over a deterministic scan, so a retried task regenerates the same
    IDs.  ``offset`` is the largest ID the target already holds.
    """
    off = offset if isinstance(offset, Column) else F.lit(str(offset))
    key = (off.cast("decimal(38,0)") + F.monotonically_increasing_id().cast("decimal(38,0)") + F.lit(1)).cast("decimal(38,0)")
    return df.select(key.alias(column), *[F.col(_q(c)) for c in df.columns])


def max_key(target: DataFrame, column: str = "ID") -> int:
    """Largest key stored in ``target`` (0 when empty); one pruned column scan."""
    v = target.agg(F.max(F.col(_q(column)))).first()[0]
    return int(v) if v is not None else 0
