"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.contract import TableContract, load_contracts
from feedloom.sources.configs import FeedSpec


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir`` by name (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_spec(spark: SparkSession, data_dir: str, feed_name: str) -> FeedSpec:
    """Parse one feed's raw JSON config from the etl_configs table.

    Only the one config row reaches the driver; it is the job's parameter.
    """
    rows = (read_table(spark, data_dir, "etl_configs").where(F.col("feed_name") == feed_name)
            .select("config_json").limit(2).collect())
    if not rows:
        raise KeyError(f"no config for feed {feed_name!r}")
    if len(rows) > 1:
        raise ValueError(f"more than one config for feed {feed_name!r}")
    return FeedSpec.from_json(rows[0][0], feed_name)


def contract_of(spark: SparkSession, data_dir: str, target: str) -> TableContract:
    """The declared columns of one target table."""
    contracts = load_contracts(read_table(spark, data_dir, "target_columns"), [target])
    if target not in contracts:
        raise KeyError(f"no declared columns for target {target!r}")
    return contracts[target]


def raw_header_names(files: DataFrame) -> list[str]:
    """Distinct raw header names over the delivered files.

    A handful of names per feed layout; they become column names, so they are
    collected to the driver like any schema.
    """
    names = files.select(F.explode(F.split("header", ",")).alias("n")).distinct().collect()
    return sorted(r["n"] for r in names)


def with_raw_headers(feed: DataFrame, raw_names: list[str]) -> DataFrame:
    """Rename a feed table's text columns back to their raw headers.

    Table columns are named by the raw header lower-cased with spaces as
    underscores; ``file_id`` and ``line_no`` become FILE_ID and LINE_NO so they
    pass through standardization unchanged.
    """
    by_table_name = {n.lower().replace(" ", "_"): n for n in raw_names}
    out = []
    for c in feed.columns:
        if c in ("file_id", "line_no"):
            out.append(c.upper())
        else:
            out.append(by_table_name.get(c, c))
    return feed.toDF(*out)

