"""Loads whose text values are spread differently from those of all earlier loads."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Under this probability a difference is no ordinary variation.
SIGNIFICANCE = 1e-6


def chi_squared_tail(x: float, degrees: int) -> float:
    """The probability that a chi-squared variable reaches ``x``: the upper incomplete gamma function."""
    if x <= 0 or degrees <= 0:
        return 1.0
    a, x = degrees / 2, x / 2
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:  # a series for the lower part
        term = total = 1 / a
        n = a
        while term > total * 1e-16:
            n += 1
            term *= x / n
            total += term
        return 1 - front * total
    # Lentz's continued fraction for the upper part
    b = x + 1 - a
    c, d = 1e300, 1 / b
    total = d
    for i in range(1, 10_000_000):
        an = -i * (i - a)
        b += 2
        d = 1 / (an * d + b or 1e-300)
        c = b + an / c or 1e-300
        total *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return front * total


def domain_drift(df: DataFrame, columns: Iterable[str], batch: str = "LOAD_TIME", significance: float = SIGNIFICANCE) -> DataFrame:
    """Compare each load's values with those of all earlier loads, column by column, by a G-test.

    Returns, for every load but the earliest and each column: the load's stamp, ``column_name``, ``statistic`` (twice the
    log-likelihood ratio), ``degrees`` of freedom and ``drifted``.  NULL and the
    empty text are values like others; rows without a stamp are left out.

    Rows are counted per load and value at once, with partial aggregation; what
    follows has a row per load and value, not per row of the table.
    """
    columns = list(columns)
    df = df.where(F.col(f"`{batch}`").isNotNull())
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])
    counted = df.select(F.col(f"`{batch}`").alias("stamp"), F.inline(values)).groupBy("stamp", "column_name", "value").agg(F.count("*").alias("n"))
    before = Window.partitionBy("column_name", "value").orderBy("stamp").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("earlier", F.sum("n").over(before))
    loads = counted.groupBy("column_name", "stamp").agg(F.sum("n").alias("own"), F.count_if(F.col("earlier").isNull()).alias("new"))
    so_far = Window.partitionBy("column_name").orderBy("stamp")
    loads = loads.select("column_name", "stamp", "own", F.sum("own").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("rest"),
                         (F.sum("new").over(so_far) - 1).cast("int").alias("degrees")).where("rest IS NOT NULL")
    n, earlier, total = F.col("n"), F.coalesce("earlier", F.lit(0)), F.col("own") + F.col("rest")
    share = (n + earlier) / total
    terms = n * F.log(n / (F.col("own") * share)) + F.when(earlier > 0, earlier * F.log(earlier / (F.col("rest") * share))).otherwise(0)
    # Values that only earlier loads have differ from what is expected by the same factor.
    absent = (F.first("rest") - F.sum(earlier)) * F.log(F.first("own") / F.first("rest") + 1)
    found = (counted.join(loads, ["column_name", "stamp"]).groupBy("stamp", "column_name", "degrees")
             .agg((2 * (F.sum(terms) + absent)).alias("g")))

    @F.pandas_udf("boolean")
    def unlikely(g: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series([d > 0 and chi_squared_tail(x, d) < significance for x, d in zip(g, degrees, strict=True)], dtype=bool)

    statistic = F.when(F.col("degrees") > 0, F.greatest("g", F.lit(0.0))).otherwise(0.0)
    return found.select(F.col("stamp").alias(batch), "column_name", statistic.alias("statistic"), "degrees", unlikely("g", "degrees").alias("drifted"))
