"""Operators over the load history of a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def duplicate_load_batches(df: DataFrame, key: str = "ID", batch: str = "LOAD_TIME") -> DataFrame:
    """Per load stamp: rows, and repeated_rows that copy a row of a strictly earlier load.

    Copies are equal in every column but ``key`` and ``batch`` (NULL equals
    NULL).  Rows are first counted per (content, stamp), which collapses any
    group of copies map-side, however large; only then is the earliest stamp
    of each content found with a window over at most one row per load.  A
    NULL stamp is neither earlier nor later than any other.
    """
    content = [c for c in df.columns if c not in (key, batch)]
    per = df.groupBy(*[F.col(_q(c)) for c in content], F.col(_q(batch)).alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("_b").over(Window.partitionBy(*[F.col(_q(c)) for c in content]))
    flagged = per.withColumn("_rep", F.when(F.col("_b").isNotNull() & (F.col("_b") > first), F.col("_n")).otherwise(0))
    return (flagged.groupBy(F.col("_b").alias(batch))
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.sum("_rep").cast("bigint").alias("repeated_rows")))


def latest_per_key(df: DataFrame, key: str = "CUSTOMER_ID", order: tuple[str, ...] = ("LOAD_TIME", "ID")) -> DataFrame:
    """One row per non-NULL ``key``: the row that is greatest by ``order``.

    NULLs in an order column sort first (earliest).  Implemented as ``max`` of
    a struct led by the order columns: a plain aggregate with partial
    aggregation, so a key holding a third of all rows is reduced map-side
    instead of landing in one window task.
    """
    cols = df.columns
    rank = []
    for i, o in enumerate(order):
        rank += [F.col(_q(o)).isNotNull().alias(f"_r{i}a"), F.col(_q(o)).alias(f"_r{i}b")]
    best = F.max(F.struct(*rank, *[F.col(_q(c)).alias(c) for c in cols])).alias("_best")
    return (df.where(F.col(_q(key)).isNotNull()).groupBy(F.col(_q(key))).agg(best)
            .select(*[F.col(_q(key)) if c == key else F.col("_best").getField(c).alias(c) for c in cols]))


def key_history(df: DataFrame, key: str = "CUSTOMER_ID", ident: str = "ID", batch: str = "LOAD_TIME") -> DataFrame:
    """Each state of a key's data, with the time span in which it was current.

    A key's state in a load is its row there with the largest ``ident``.
    States that follow on each other with the same data are one; a state that
    comes back later is a new row.  VALID_FROM is the stamp of the state's
    first load, VALID_TO that of the next state, NULL while current.  A NULL
    stamp is a load before all others.  Rows are reduced to one per key and
    load before the window, so a key with many rows is no larger than others.
    """
    content = [c for c in df.columns if c not in (key, ident, batch)]
    state = F.struct(*[F.col(_q(c)) for c in content])
    per_load = (df.where(F.col(_q(key)).isNotNull()).groupBy(F.col(_q(key)), F.col(_q(batch)).alias("VALID_FROM"))
                .agg(F.max(F.struct(F.col(_q(ident)), state.alias("state")))["state"].alias("_state")))
    order = Window.partitionBy(_q(key)).orderBy(F.col("VALID_FROM").asc_nulls_first())
    changed = (F.row_number().over(order) == 1) | ~F.col("_state").eqNullSafe(F.lag("_state").over(order))
    return (per_load.withColumn("_changed", changed).where("_changed").withColumn("VALID_TO", F.lead("VALID_FROM").over(order))
            .select(_q(key), "VALID_FROM", "VALID_TO", "_state.*"))


def group_movement(df: DataFrame, group: str = "SEGMENTATION_GROUP", key: str = "CUSTOMER_ID", ident: str = "ID",
                   batch: str = "LOAD_TIME") -> DataFrame:
    """Per month: how many keys stayed in their group, moved to another or were new.

    Returns month, is_new, from_group, to_group, customers.  A key's group at
    the end of a month is that of its latest row up to then.  Months without a
    change are counted per group and span first, so a key makes a row for each
    month in which it was loaded, not for each month that passed.
    """
    month = F.trunc(F.col(_q(batch)).cast("date"), "month")
    last = F.max(F.struct(F.col(_q(batch)), F.col(_q(ident)), F.col(_q(group)).alias("g")))["g"]
    states = (df.where(F.col(_q(key)).isNotNull() & F.col(_q(batch)).isNotNull())
              .groupBy(F.col(_q(key)).alias("k"), month.alias("month")).agg(last.alias("to_group")))
    order = Window.partitionBy("k").orderBy("month")
    states = states.select("month", (F.row_number().over(order) == 1).alias("is_new"), F.lag("to_group").over(order).alias("from_group"),
                           "to_group", F.lead("month").over(order).alias("next"))
    counted = states.groupBy("month", "is_new", "from_group", "to_group", "next").agg(F.count(F.lit(1)).alias("customers"))
    end = F.coalesce("next", F.add_months(F.lit(states.agg(F.max("month")).first()[0]).cast("date"), 1))
    quiet = counted.withColumn("end", F.add_months(end, -1)).where("end > month").select(
        F.explode(F.sequence(F.add_months("month", 1), "end", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(False).alias("is_new"), F.col("to_group").alias("from_group"), "to_group", "customers")
    return (counted.select(*quiet.columns).unionByName(quiet).groupBy("month", "is_new", "from_group", "to_group")
            .agg(F.sum("customers").alias("customers")))


def without_repeated_loads(df: DataFrame, key: str = "ID", batch: str = "LOAD_TIME") -> DataFrame:
    """The rows of all loads but those in which every row copies one of a strictly earlier load."""
    again = duplicate_load_batches(df, key, batch).where("repeated_rows = rows").select(batch)
    return df.join(again, batch, "left_anti").select(*[_q(c) for c in df.columns])
