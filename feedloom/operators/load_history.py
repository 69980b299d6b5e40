"""Post-load checks kept up to date load by load.

What a load adds to the checks is worked out once and stored: counts, the
different values of a domain column, and a sketch of the keys.  The state of the target
after any load is then put together from these partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Size of a sketch of keys, as a power of two: 16 KB, for a standard error of 0.8%.
SKETCH = 14


def _stored(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest partial result of each load."""
    try:
        parts = spark.read.parquet(store)
    except Exception as err:  # nothing is stored yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return parts.groupBy("stamp").agg(F.max_by(F.struct("*"), "version").alias("p")).select("p.*")


def validation_history(target: DataFrame, store: str, batch: str = "LOAD_TIME", domain: str = "GENDER",
                       date: str = "PURCHASE_HISTORY", key: str = "CUSTOMER_ID") -> DataFrame:
    """The checks of a target as they were right after each of its loads.

    Partial results lie in the folder ``store``.  A run first counts the target's rows per load, which
    reads one column; only loads that are new, or whose number of rows has changed, are
    read in full and stored.  Loads that the target no longer has are left out.  Rows without a stamp are a load
    before all others.

    Returns per load: its stamp, load_rows, total_rows, genders (different values of ``domain``, NULL and
    empty text included), null_dates, min_date, max_date, and customers, the estimated number of different keys.
    """
    spark = target.sparkSession
    stamp = F.col(f"`{batch}`").alias("stamp")
    counts = target.groupBy(stamp).agg(F.count("*").alias("rows"))
    parts = _stored(spark, store)
    new = counts
    if parts is not None:
        same = F.col("c.stamp").eqNullSafe(F.col("p.stamp")) & (F.col("c.rows") == F.col("p.load_rows"))
        new = counts.alias("c").join(parts.alias("p"), same, "left_anti")
    stamps = [r["stamp"] for r in new.collect()]
    if stamps:
        # Literal stamps reach the Parquet reader, which skips the row groups of other loads.
        wanted = F.col(f"`{batch}`").isin([s for s in stamps if s is not None])
        wanted = wanted | F.col(f"`{batch}`").isNull() if None in stamps else wanted
        version = 0 if parts is None else (parts.agg(F.max("version")).first()[0] or 0) + 1
        value, day = F.col(f"`{domain}`"), F.col(f"`{date}`")
        (target.where(wanted).groupBy(stamp).agg(
            F.count("*").alias("load_rows"), F.collect_set(value).alias("domain"), F.max(value.isNull()).alias("domain_null"),
            F.count_if(day.isNull()).alias("null_dates"), F.min(day).alias("min_date"), F.max(day).alias("max_date"),
            F.hll_sketch_agg(F.col(f"`{key}`").cast("string"), SKETCH).alias("keys"), F.lit(version).cast("long").alias("version"))
         .coalesce(1).write.mode("append").parquet(store))
    parts = _stored(spark, store)
    if parts is None:
        return spark.createDataFrame([], f"`{batch}` {dict(target.dtypes)[batch]}, load_rows bigint, total_rows bigint, genders bigint, "
                                         "null_dates bigint, min_date date, max_date date, customers double")
    present = parts.alias("p").join(counts.select("stamp").alias("c"), F.col("c.stamp").eqNullSafe(F.col("p.stamp")), "left_semi")
    # From here on there is a row per load, so one task can put them in order.
    so_far = Window.orderBy(F.asc_nulls_first("stamp")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = present.select(F.struct(F.col("stamp").isNotNull(), "stamp").alias("at"), "stamp", F.explode(
        F.concat(F.transform("domain", lambda v: F.struct(F.lit(False).alias("null"), v.alias("value"))),
                 F.when(F.col("domain_null"), F.array(F.struct(F.lit(True).alias("null"), F.lit(None).cast("string").alias("value"))))
                 .otherwise(F.array().cast("array<struct<null:boolean,value:string>>")))).alias("v"))
    first = first.groupBy("v").agg(F.min_by(F.struct("stamp"), "at").alias("f")).groupBy(F.col("f.stamp").alias("began")).agg(F.count("*").alias("fresh"))
    found = present.join(first, F.col("stamp").eqNullSafe(F.col("began")), "left")
    return found.select(
        F.col("stamp").alias(batch), "load_rows", F.sum("load_rows").over(so_far).alias("total_rows"),
        F.coalesce(F.sum("fresh").over(so_far), F.lit(0)).alias("genders"), F.sum("null_dates").over(so_far).alias("null_dates"),
        F.min("min_date").over(so_far).alias("min_date"), F.max("max_date").over(so_far).alias("max_date"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(so_far)).cast("double").alias("customers"))
