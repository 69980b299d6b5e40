"""Post-load checks and profiles of a target table.

Every check scans the whole table (all loads, repeated rows included).
Single-value checks share one aggregation; per-value counts are a
``groupBy`` whose partial (map-side) aggregation collapses hot values such as
a placeholder customer id before the shuffle, so a value holding a third of
all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.contract import TableContract


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value written as text: plain decimal digits, yyyy-MM-dd dates,
    yyyy-MM-dd HH:mm:ss timestamps, text unchanged."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def row_count(df: DataFrame) -> DataFrame:
    """One row: rows, the number of stored rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, column: str = "GENDER") -> DataFrame:
    """Rows per distinct value; NULL and '' are separate groups."""
    return df.groupBy(F.col(_q(column)).alias(column)).agg(F.count(F.lit(1)).alias("rows"))


def null_count(df: DataFrame, columns: Iterable[str] = ("PURCHASE_HISTORY",)) -> DataFrame:
    """One row per listed column with the number of NULLs (one shared scan)."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(_q(c)).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return counts.select(F.inline(pairs))


def value_range(df: DataFrame, column: str = "PURCHASE_HISTORY") -> DataFrame:
    """Earliest and latest non-NULL value."""
    return df.agg(F.min(_q(column)).alias("min_value"), F.max(_q(column)).alias("max_value"))


def load_batches(df: DataFrame, column: str = "LOAD_TIME") -> DataFrame:
    """Rows per load stamp; NULL stamps form one group."""
    return value_counts(df, column)


def value_counts_by_load(df: DataFrame, column: str = "GENDER", batch: str = "LOAD_TIME") -> DataFrame:
    """Rows per (load stamp, value) pair, NULL its own group in either column."""
    return (df.groupBy(F.col(_q(batch)).alias(batch), F.col(_q(column)).alias(column))
            .agg(F.count(F.lit(1)).alias("rows")))


def key_audit(df: DataFrame, keys: Iterable[str] = ("ID",)) -> DataFrame:
    """Declared-key values that are NULL or repeated, with their row counts."""
    keys = list(keys)
    any_null = None
    for k in keys:
        cond = F.col(_q(k)).isNull()
        any_null = cond if any_null is None else any_null | cond
    return (df.groupBy(*[F.col(_q(k)).alias(k) for k in keys]).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | any_null))


def not_null_audit(df: DataFrame, contract: TableContract) -> DataFrame:
    """NULL counts of every column declared NOT NULL, 0 included."""
    names = [c.name for c in contract.columns if not c.nullable]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint")
    return null_count(df, names)


# HLL sketch size: 2**14 buckets, relative standard error about 0.8%.
HLL_LG_K = 14


def _stats(df: DataFrame, distinct: str) -> DataFrame:
    """Per-column rows, NULLs, distinct (exact or estimate) and text range."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(_q(f.name))
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        if distinct == "approx":
            # Prefixed so the sketch counts the empty string like any other value; NULL stays NULL.
            keyed = F.concat(F.lit("\u0001"), c.cast("string"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, HLL_LG_K)).cast("double").alias(f"_d{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("null_rows"),
                 *([F.col(f"_d{i}").alias("distinct_estimate")] if distinct == "approx" else []),
                 as_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
                 as_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"))
        for i, f in enumerate(fields)])
    return one.select(F.inline(rows))


def _long_values(df: DataFrame, columns: list[T.StructField]) -> DataFrame:
    """Unpivot columns to (column_name, value as text); NULL values kept."""
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(_q(f.name)).cast("string").alias("value"))
                      for f in columns])
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame) -> DataFrame:
    """Every column: rows, null_rows, exact distinct non-NULL values, min and max as text.

    One scan: the columns are unpivoted to (column, value as text) and
    counted per pair, combined map-side before the shuffle, so a hot value
    costs one row per task.  Per column, the pair counts give rows, NULLs and
    distinct values; min and max are taken in the column's own type by
    casting the grouped text back (text casts of numbers, dates and
    timestamps round-trip exactly), so numbers compare numerically.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    per_value = (_long_values(df, fields).groupBy("column_name", "value")
                 .agg(F.count(F.lit(1)).alias("_n")))
    by_type: dict[str, tuple[T.DataType, list[str]]] = {}
    for f in fields:
        if not isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)):
            by_type.setdefault(f.dataType.simpleString(), (f.dataType, []))[1].append(f.name)
    value = F.col("value")
    aggs = [F.sum("_n").alias("rows"), F.sum(F.when(value.isNull(), F.col("_n"))).alias("null_rows"),
            F.count(value).alias("distinct_values"), F.min(value).alias("_lo_text"), F.max(value).alias("_hi_text")]
    pick_lo, pick_hi = None, None
    for i, (key, (dtype, names)) in enumerate(by_type.items()):
        typed = F.when(F.col("column_name").isin(names), value.cast(dtype))
        aggs += [F.min(typed).alias(f"_lo{i}"), F.max(typed).alias(f"_hi{i}")]
        cond = F.col("column_name").isin(names)
        lo, hi = as_text(F.col(f"_lo{i}"), dtype), as_text(F.col(f"_hi{i}"), dtype)
        pick_lo = F.when(cond, lo) if pick_lo is None else pick_lo.when(cond, lo)
        pick_hi = F.when(cond, hi) if pick_hi is None else pick_hi.when(cond, hi)
    per_column = per_value.groupBy("column_name").agg(*aggs)
    lo = pick_lo.otherwise(F.col("_lo_text")) if pick_lo is not None else F.col("_lo_text")
    hi = pick_hi.otherwise(F.col("_hi_text")) if pick_hi is not None else F.col("_hi_text")
    # Every column gets a row, also when the table is empty.
    names = spark.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "column_name string, _pos int")
    return (names.join(per_column, "column_name", "left").orderBy("_pos")
            .select("column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    lo.alias("min_value"), hi.alias("max_value")))


def approx_column_profile(df: DataFrame) -> DataFrame:
    """column_profile in a single scan, with HyperLogLog sketch distinct estimates.

    One aggregation, no shuffle of values: each task builds a 16 KB sketch per
    column and the sketches merge.  The relative standard error is about
    0.8%, so estimates stay well within 5% of the exact count; an all-NULL
    column estimates 0.
    """
    return _stats(df, "approx")


def category_distribution(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows per (text column, value); NULL and '' are separate values."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType))
              and (columns is None or f.name in set(columns))]
    return (_long_values(df, fields).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def validation_report(df: DataFrame, value_column: str = "GENDER", date_column: str = "PURCHASE_HISTORY",
                      batch_column: str = "LOAD_TIME") -> DataFrame:
    """The five post-load checks as one long table of text values.

    Columns: check_name, column_name, group_key, value.  One scan of the
    three needed columns feeds a single aggregation over the grouping sets
    (), (value column) and (load stamp); each set is combined map-side
    before the shuffle.  A row that counts for nothing joins the table's, so
    that an empty table has totals too.
    """
    v, d, b = F.col(_q(value_column)), F.col(_q(date_column)), F.col(_q(batch_column))
    rows = df.select(v.alias("_v"), d.alias("_d"), b.alias("_b"), F.lit(1).alias("_n"))
    extra = df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema[:3]], F.lit(0).alias("_n"))
    agg = (rows.union(extra).groupingSets([[], ["_v"], ["_b"]], "_v", "_b")
           .agg(F.sum("_n").alias("n"), F.count_if(F.col("_d").isNull() & (F.col("_n") == 1)).alias("nulls"),
                F.min("_d").alias("lo"), F.max("_d").alias("hi"), F.grouping_id().alias("_g"))
           .where("_g = 3 OR n > 0"))
    none = F.lit(None).cast("string")

    def result(check: str, column: Column, key: Column, value: Column) -> Column:
        return F.struct(F.lit(check).alias("check_name"), column.alias("column_name"), key.alias("group_key"),
                        value.alias("value"))

    # grouping_id: 3 = () , 1 = (value column), 2 = (load stamp)
    whole = F.array(
        result("row_count", none, none, F.col("n").cast("string")),
        result("null_count", F.lit(date_column), none, F.col("nulls").cast("string")),
        result("min", F.lit(date_column), none, F.date_format("lo", "yyyy-MM-dd")),
        result("max", F.lit(date_column), none, F.date_format("hi", "yyyy-MM-dd")))
    by_value = F.array(result("value_counts", F.lit(value_column), F.col("_v").cast("string"),
                              F.col("n").cast("string")))
    by_batch = F.array(result("load_batches", F.lit(batch_column),
                              F.date_format("_b", "yyyy-MM-dd HH:mm:ss"), F.col("n").cast("string")))
    return agg.select(F.inline(F.when(F.col("_g") == 3, whole).when(F.col("_g") == 1, by_value).otherwise(by_batch)))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rows held in a quarantine table per feed, load and reason (column and kind).

    A row with several reasons counts once for each; per (feed, load) the
    counts are combined map-side before the shuffle.
    """
    reason = F.split(F.col("_r"), ":")
    return (quarantine.select("FEED_NAME", "QUARANTINED_AT", F.explode("reasons").alias("_r"))
            .groupBy("FEED_NAME", "QUARANTINED_AT", F.element_at(reason, 1).alias("column_name"),
                     F.element_at(reason, 2).alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows")))
