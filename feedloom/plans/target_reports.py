"""Jobs that check and profile a loaded target table.

Each job takes a session and the folder of the Parquet tables and returns a
DataFrame; ``loaded_rows`` is the main target's current contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import checks, history, load_history
from feedloom.sources.tables import contract_of, read_table
from feedloom.sources.workspace import new_work_dir

MAIN_TARGET = "ANALYTICS_DB.CRM.POLICYHOLDER_SEGMENTS"


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_rows")


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored rows in the target."""
    return checks.row_count(_target(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str, column: str = "GENDER") -> DataFrame:
    """Rows per distinct value of one target column (GENDER by default)."""
    return checks.value_counts(_target(spark, data_dir), column)


def null_count_job(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("PURCHASE_HISTORY",)) -> DataFrame:
    """NULL counts of chosen columns (PURCHASE_HISTORY by default)."""
    return checks.null_count(_target(spark, data_dir), columns)


def value_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest purchase date, ignoring NULLs."""
    return checks.value_range(_target(spark, data_dir), "PURCHASE_HISTORY")


def load_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load stamp."""
    return checks.load_batches(_target(spark, data_dir))


def value_counts_by_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (load stamp, GENDER) pair."""
    return checks.value_counts_by_load(_target(spark, data_dir))


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state of a customer's data, with the time span in which it was current."""
    return history.key_history(_target(spark, data_dir))


def segment_movement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who stayed in their segmentation group, moved or were new, month by month."""
    return history.group_movement(_target(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every target column."""
    return checks.column_profile(_target(spark, data_dir))


def approx_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-scan profile of every target column with estimated distinct counts."""
    return checks.approx_column_profile(_target(spark, data_dir))


def category_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value distribution of every text column of the target."""
    return checks.category_distribution(_target(spark, data_dir))


def key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-key values that are NULL or repeated."""
    return checks.key_audit(_target(spark, data_dir), ["ID"])


def not_null_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the columns the main target declares NOT NULL."""
    return checks.not_null_audit(_target(spark, data_dir), contract_of(spark, data_dir, MAIN_TARGET))


def validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five post-load checks as one long text table."""
    return checks.validation_report(_target(spark, data_dir))


def duplicate_load_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch, rows that repeat rows of an earlier load."""
    return history.duplicate_load_batches(_target(spark, data_dir))


def write_keyed_table(df: DataFrame, table: str, key: str, location: str, buckets: int | None = None) -> DataFrame:
    """Replace ``table`` with ``df``, bucketed and sorted by ``key``, and read it back.

    Bucketing by the key lets later joins and aggregations on it skip the
    shuffle; overwriting replaces the previous contents and definition.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    db = table.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    df.write.mode("overwrite").bucketBy(n, key).sortBy(key).format("parquet").saveAsTable(table)
    return spark.table(table)


def latest_customer_snapshot_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The latest stored row of every customer, written as a table keyed by CUSTOMER_ID.

    Latest means the greatest LOAD_TIME (NULL earliest), ties broken by the
    larger ID.  The table replaces any previous snapshot of the same name
    (a fresh database under the session's work root by default).
    """
    snap = history.latest_per_key(_target(spark, data_dir), "CUSTOMER_ID", ("LOAD_TIME", "ID"))
    location = new_work_dir(spark, "snapshots")
    name = table or f"snapshots_{location.rsplit('-', 1)[-1]}.customer_latest"
    return write_keyed_table(snap, name, "CUSTOMER_ID", location)


def validation_history_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The target's checks right after each load.

    ``store`` keeps partial results between runs, so that a later run reads only new loads (a fresh folder by default).
    """
    return load_history.validation_history(_target(spark, data_dir), store or new_work_dir(spark, "validation"))


# -- expected results as SQL (DuckDB, tables registered as views by name) ---

# Columns of the main target and their kinds, for SQL built per column.
TARGET_COLUMNS = (
    ("ID", "number"), ("CUSTOMER_ID", "number"), ("AGE", "text"), ("GENDER", "text"),
    ("MARITAL_STATUS", "text"), ("EDUCATION_LEVEL", "text"), ("GEOGRAPHIC_INFORMATION", "text"),
    ("OCCUPATION", "text"), ("INCOME_LEVEL", "number"), ("BEHAVIORAL_DATA_POLICY", "text"),
    ("PURCHASE_HISTORY", "date"), ("INTERACTIONS_WITH_CUSTOMER_SERVICE", "text"),
    ("INSURANCE_PRODUCTS_OWNED_POLICY", "text"), ("COVERAGE_AMOUNT", "number"), ("PREMIUM_AMOUNT", "number"),
    ("POLICY_TYPE", "text"), ("CUSTOMER_PREFERENCES", "text"), ("PREFERRED_COMMUNICATION_CHANNEL", "text"),
    ("PREFERRED_CONTACT_TIME", "text"), ("PREFERRED_LANGUAGE", "text"), ("SEGMENTATION_GROUP", "text"),
    ("LOAD_TIME", "timestamp"),
)


def _as_text_sql(expr: str, kind: str) -> str:
    if kind == "timestamp":
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({expr} AS VARCHAR)"


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM loaded_rows"
VALUE_COUNTS_SQL = "SELECT GENDER, count(*) AS rows FROM loaded_rows GROUP BY GENDER"
NULL_COUNT_SQL = ("SELECT 'PURCHASE_HISTORY' AS column_name, count(*) FILTER (WHERE PURCHASE_HISTORY IS NULL) AS null_rows "
                  "FROM loaded_rows")
VALUE_RANGE_SQL = "SELECT min(PURCHASE_HISTORY) AS min_value, max(PURCHASE_HISTORY) AS max_value FROM loaded_rows"
LOAD_BATCHES_SQL = "SELECT LOAD_TIME, count(*) AS rows FROM loaded_rows GROUP BY LOAD_TIME"
VALUE_COUNTS_BY_LOAD_SQL = "SELECT LOAD_TIME, GENDER, count(*) AS rows FROM loaded_rows GROUP BY LOAD_TIME, GENDER"
KEY_AUDIT_SQL = "SELECT ID, count(*) AS rows FROM loaded_rows GROUP BY ID HAVING count(*) > 1 OR ID IS NULL"
NOT_NULL_AUDIT_SQL = """
SELECT DISTINCT t.column_name,
       (SELECT count(*) FROM loaded_rows WHERE ID IS NULL) AS null_rows
FROM target_columns t
WHERE t.target_table = 'ANALYTICS_DB.CRM.POLICYHOLDER_SEGMENTS' AND NOT t.nullable AND t.column_name = 'ID'
"""
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows, "
    f"count(DISTINCT {c}) AS distinct_values, {_as_text_sql(f'min({c})', k)} AS min_value, "
    f"{_as_text_sql(f'max({c})', k)} AS max_value FROM loaded_rows"
    for c, k in TARGET_COLUMNS)
CATEGORY_DISTRIBUTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM loaded_rows GROUP BY {c}"
    for c, k in TARGET_COLUMNS if k == "text")
CONTENT_COLUMNS = ", ".join(c for c, _ in TARGET_COLUMNS if c not in ("ID", "LOAD_TIME"))
DUPLICATE_LOAD_BATCHES_SQL = f"""
WITH g AS (SELECT {CONTENT_COLUMNS}, LOAD_TIME, count(*) AS n FROM loaded_rows GROUP BY ALL),
m AS (SELECT *, min(LOAD_TIME) OVER (PARTITION BY {CONTENT_COLUMNS}) AS first_time FROM g)
SELECT LOAD_TIME, sum(n)::BIGINT AS rows,
       sum(CASE WHEN LOAD_TIME > first_time THEN n ELSE 0 END)::BIGINT AS repeated_rows
FROM m GROUP BY LOAD_TIME
"""
LATEST_CUSTOMER_SNAPSHOT_SQL = f"""
SELECT * FROM loaded_rows WHERE CUSTOMER_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY LOAD_TIME DESC NULLS LAST, ID DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c, _ in TARGET_COLUMNS if c not in ("ID", "LOAD_TIME", "CUSTOMER_ID"))}) = 1
"""
VALIDATION_REPORT_SQL = """
SELECT 'row_count' AS check_name, NULL AS column_name, NULL AS group_key, CAST(count(*) AS VARCHAR) AS value FROM loaded_rows
UNION ALL SELECT 'value_counts', 'GENDER', GENDER, CAST(count(*) AS VARCHAR) FROM loaded_rows GROUP BY GENDER
UNION ALL SELECT 'null_count', 'PURCHASE_HISTORY', NULL, CAST(count(*) FILTER (WHERE PURCHASE_HISTORY IS NULL) AS VARCHAR) FROM loaded_rows
UNION ALL SELECT 'min', 'PURCHASE_HISTORY', NULL, strftime(min(PURCHASE_HISTORY), '%Y-%m-%d') FROM loaded_rows
UNION ALL SELECT 'max', 'PURCHASE_HISTORY', NULL, strftime(max(PURCHASE_HISTORY), '%Y-%m-%d') FROM loaded_rows
UNION ALL SELECT 'load_batches', 'LOAD_TIME', strftime(LOAD_TIME, '%Y-%m-%d %H:%M:%S'), CAST(count(*) AS VARCHAR)
  FROM loaded_rows GROUP BY LOAD_TIME
"""

STATE_COLUMNS = CONTENT_COLUMNS.replace("CUSTOMER_ID, ", "")
CUSTOMER_HISTORY_SQL = f"""
WITH per_load AS (
    SELECT * FROM loaded_rows WHERE CUSTOMER_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID, LOAD_TIME ORDER BY ID DESC) = 1),
states AS (
    SELECT * FROM (SELECT *, row(1, {STATE_COLUMNS}) AS now, lag(row(1, {STATE_COLUMNS})) OVER (PARTITION BY CUSTOMER_ID ORDER BY LOAD_TIME NULLS FIRST) AS before
                   FROM per_load)
    WHERE now IS DISTINCT FROM before)
SELECT CUSTOMER_ID, LOAD_TIME AS VALID_FROM, lead(LOAD_TIME) OVER (PARTITION BY CUSTOMER_ID ORDER BY LOAD_TIME NULLS FIRST) AS VALID_TO, {STATE_COLUMNS}
FROM states"""
SEGMENT_MOVEMENT_SQL = """
WITH loads AS (SELECT * FROM loaded_rows WHERE CUSTOMER_ID IS NOT NULL AND LOAD_TIME IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(LOAD_TIME)), date_trunc('month', max(LOAD_TIME)), INTERVAL 1 MONTH))::DATE AS month FROM loads),
ends AS (
    SELECT month, CUSTOMER_ID, SEGMENTATION_GROUP AS g FROM months JOIN loads ON LOAD_TIME < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, CUSTOMER_ID ORDER BY LOAD_TIME DESC, ID DESC, SEGMENTATION_GROUP DESC NULLS LAST) = 1)
SELECT e.month, p.CUSTOMER_ID IS NULL AS is_new, p.g AS from_group, e.g AS to_group, count(*) AS customers
FROM ends e LEFT JOIN ends p ON p.CUSTOMER_ID = e.CUSTOMER_ID AND p.month = e.month - INTERVAL 1 MONTH
GROUP BY ALL"""
