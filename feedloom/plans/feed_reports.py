"""Jobs over the raw feed table: cleaning steps, contract checks and audits.

The raw feed table holds one row per delivered data line with the file id and
line number, its text columns named by the raw header lower-cased with spaces
as underscores.  Jobs that clean rows give those columns back their raw header
names first, so a config's rename rules apply exactly as they do to a CSV
file.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import month_first_date
from feedloom.functions.text import GENDER_CODES, recode
from feedloom.operators import clean, contract as ct, feed_audit, runs
from feedloom.operators.contract import Conformed
from feedloom.sources.configs import FeedSpec, config_problems
from feedloom.sources.workspace import new_work_dir
from feedloom.sources.tables import contract_of, feed_spec, raw_header_names, read_table, with_raw_headers

log = logging.getLogger(__name__)

MAIN_FEED = "policyholder_segments"
MAIN_TARGET = "ANALYTICS_DB.CRM.POLICYHOLDER_SEGMENTS"
# The run instant the reproducible reports stamp their loads with.
REPORT_AT = dt.datetime(2024, 7, 20, 2, 30, 45, tzinfo=dt.timezone.utc)

FEED_TEXT_COLUMNS = (
    "customer_id", "age", "gender", "marital_status", "education_level", "geographic_information",
    "occupation", "income_level", "behavioral_data", "purchase_history", "interactions_with_customer_service",
    "insurance_products_owned", "coverage_amount", "premium_amount", "policy_type", "customer_preferences",
    "preferred_communication_channel", "preferred_contact_time", "preferred_language", "segmentation_group", "notes",
)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_feed")


def _text_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("file_id", "line_no")]


def feed_rows(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """The raw feed rows of one feed's files, columns named by raw headers.

    A semi-join on file ids keeps only the feed's files; the delivery log is
    small next to the lines, so the join is planned as a broadcast when the
    optimizer's size estimate allows it.
    """
    files = read_table(spark, data_dir, "feed_files")
    mine = files.where(F.col("feed_name") == feed_name).select("file_id")
    raw = _feed(spark, data_dir).join(mine, "file_id", "left_semi")
    return with_raw_headers(raw, raw_header_names(files))


def cleaned_feed(spark: SparkSession, data_dir: str, feed_name: str = MAIN_FEED,
                 at: dt.datetime = REPORT_AT) -> tuple[DataFrame, FeedSpec]:
    spec = feed_spec(spark, data_dir, feed_name)
    return clean.clean_feed(feed_rows(spark, data_dir, feed_name), spec, at), spec


def conformed_feed(spark: SparkSession, data_dir: str, feed_name: str = MAIN_FEED,
                   at: dt.datetime = REPORT_AT) -> Conformed:
    cleaned, spec = cleaned_feed(spark, data_dir, feed_name, at)
    return ct.conform(cleaned, contract_of(spark, data_dir, spec.target), ("FILE_ID", "LINE_NO"))


# -- single cleaning steps -------------------------------------------------

def standardize_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with raw header names standardized (upper case, '_' for ' ')."""
    files = read_table(spark, data_dir, "feed_files")
    return clean.standardize_names(with_raw_headers(_feed(spark, data_dir), raw_header_names(files)))


def rename_columns_job(spark: SparkSession, data_dir: str, feed_name: str = MAIN_FEED) -> DataFrame:
    """The raw feed under its raw header names, renamed by the feed config's ordered rules."""
    spec = feed_spec(spark, data_dir, feed_name)
    files = read_table(spark, data_dir, "feed_files")
    return clean.rename_columns(with_raw_headers(_feed(spark, data_dir), raw_header_names(files)), spec.rename_cols)


def parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient month-first parse of every raw purchase date."""
    return _feed(spark, data_dir).select("file_id", "line_no",
                                         month_first_date("purchase_history", True).alias("purchase_history"))


def parse_dates_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase dates parsed by the strict rule (two-digit month and day after left-padding)."""
    return _feed(spark, data_dir).select("file_id", "line_no",
                                         month_first_date("purchase_history", False).alias("purchase_history"))


def recode_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender recoded: male to M, female to F (any case), NULL to ''."""
    return _feed(spark, data_dir).select("file_id", "line_no", recode("gender", GENDER_CODES, "").alias("gender"))


def strip_patterns_job(spark: SparkSession, data_dir: str, feed_name: str = MAIN_FEED) -> DataFrame:
    """The feed config's strip rules applied to their columns, named by the config keys."""
    spec = feed_spec(spark, data_dir, feed_name)
    files = read_table(spark, data_dir, "feed_files")
    named = clean.standardize_names(clean.rename_columns(
        with_raw_headers(_feed(spark, data_dir), raw_header_names(files)), spec.rename_cols))
    stripped = clean.strip_patterns(named, spec.remove_from_col)
    return stripped.select(F.col("FILE_ID").alias("file_id"), F.col("LINE_NO").alias("line_no"),
                           *[F.col(f"`{k}`") for k in spec.remove_from_col])


def stamp_load_time_job(spark: SparkSession, data_dir: str, feed_name: str = MAIN_FEED,
                        at: dt.datetime = dt.datetime(2024, 7, 20, 2, 30, 45, 678901, tzinfo=dt.timezone.utc)
                        ) -> DataFrame:
    """Every raw feed row stamped with the run's wall-clock time in the feed's zone."""
    spec = feed_spec(spark, data_dir, feed_name)
    return clean.stamp_load_time(_feed(spark, data_dir).select("file_id", "line_no"), at, spec.time_zone)


def clean_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main feed's rows through its whole cleaning chain."""
    return cleaned_feed(spark, data_dir)[0]


# -- contract checks -------------------------------------------------------

def align_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows matched to the main target's declared columns by name."""
    cleaned, spec = cleaned_feed(spark, data_dir)
    aligned, report = ct.align_columns(cleaned, contract_of(spark, data_dir, spec.target))
    log.info("align_columns: dropped %s, missing %s", list(report.dropped), list(report.missing))
    return aligned


def coerce_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target's whole-number columns converted from the cleaned text, with violations."""
    cleaned, spec = cleaned_feed(spark, data_dir)
    contract = contract_of(spark, data_dir, spec.target)
    aligned, _ = ct.align_columns(cleaned, contract, keep=("FILE_ID", "LINE_NO"))
    nums = [c.name for c in ct.number_columns(contract)]
    return ct.coerce_types(aligned, contract).select("FILE_ID", "LINE_NO", *nums, "cast_violations")


def enforce_widths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned values longer than their declared VARCHAR width."""
    cleaned, spec = cleaned_feed(spark, data_dir)
    contract = contract_of(spark, data_dir, spec.target)
    aligned, _ = ct.align_columns(cleaned, contract, keep=("FILE_ID", "LINE_NO"))
    return ct.width_violations(aligned, contract, ["FILE_ID", "LINE_NO"])


def conform_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows that fit the main target, aligned and converted."""
    return conformed_feed(spark, data_dir).accepted


def quarantine_rejects_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Cleaned rows that would break the main target, with all their reasons.

    The rejected rows (identification, delivered values and reasons) are
    written to a quarantine table instead of failing the load, and read back.
    """
    path = table_path or new_work_dir(spark, "quarantine")
    conformed_feed(spark, data_dir).rejected.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("FILE_ID", "LINE_NO", "reasons")


def reject_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per declared column and kind of violation."""
    rejected = conformed_feed(spark, data_dir).rejected
    parts = F.split(F.col("_r"), ":")
    return (rejected.select(F.explode("reasons").alias("_r")).select(parts.alias("_p"))
            .groupBy(F.element_at("_p", 1).alias("column_name"), F.element_at("_p", 2).alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows")))


def file_row_counts_job(spark: SparkSession, data_dir: str, feed_name: str = MAIN_FEED) -> DataFrame:
    """Per delivered file of the feed: data rows, accepted rows and rejected rows.

    Each row's verdict comes from the same tagged projection, counted per file
    in one aggregation; files without lines show zeros.
    """
    conf = conformed_feed(spark, data_dir, feed_name)
    per_file = (conf.tagged.groupBy(F.col("FILE_ID").alias("file_id"))
                .agg(F.count(F.lit(1)).alias("data_rows"),
                     F.count_if(F.size("reasons") == 0).alias("accepted_rows"),
                     F.count_if(F.size("reasons") > 0).alias("rejected_rows")))
    files = read_table(spark, data_dir, "feed_files").where(F.col("feed_name") == feed_name)
    return files.select("file_id", "file_name").join(per_file, "file_id", "left").select(
        "file_id", "file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("data_rows", "accepted_rows", "rejected_rows")])


def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for every raw feed row appended as one batch to the loaded target.

    Returns rows, distinct_ids, null_ids and clashes with stored keys.
    """
    target = read_table(spark, data_dir, "loaded_rows")
    batch = ct.with_surrogate_key(_feed(spark, data_dir).select("file_id", "line_no"), "ID", ct.max_key(target))
    stored = target.select("ID").distinct().withColumn("_stored", F.lit(True))
    return (batch.join(stored, "ID", "left")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ID").alias("distinct_ids"),
                 F.count_if(F.col("ID").isNull()).alias("null_ids"),
                 F.count_if(F.col("_stored").isNotNull()).alias("clashes")))


# -- audits ----------------------------------------------------------------

def raw_feed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw text column: NULLs, empty and blank texts, distinct values, longest value."""
    feed = _feed(spark, data_dir)
    return feed_audit.raw_feed_profile(feed, _text_columns(feed))


def date_parse_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase-date texts that do not parse, with each rule's result."""
    return feed_audit.date_parse_failures(_feed(spark, data_dir), "purchase_history")


def recode_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw gender value is recoded and whether it fits VARCHAR(1)."""
    return feed_audit.recode_report(_feed(spark, data_dir), "gender")


def resent_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier file line for line."""
    feed = _feed(spark, data_dir)
    return feed_audit.resent_files(read_table(spark, data_dir, "feed_files"), feed, _text_columns(feed))


def late_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after files of a later business date of the same feed."""
    return feed_audit.late_files(read_table(spark, data_dir, "feed_files"))


def run_concurrency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, the other runs of its feed that overlapped it."""
    return runs.run_concurrency(read_table(spark, data_dir, "load_runs"))


def file_load_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run history summary of every delivered file."""
    return runs.file_load_status(read_table(spark, data_dir, "feed_files"), read_table(spark, data_dir, "load_runs"))


def load_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: files delivered, loaded and pending, and hours from arrival to first successful load."""
    return runs.load_latency(read_table(spark, data_dir, "feed_files"), read_table(spark, data_dir, "load_runs"))


def load_history_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and business date: files delivered, loaded, pending and late."""
    files = read_table(spark, data_dir, "feed_files")
    return runs.load_history_rollup(files, read_table(spark, data_dir, "load_runs"), feed_audit.late_files(files))


def config_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feed config checked: syntax, required keys, rename collisions, declared target."""
    return runs.config_validation(read_table(spark, data_dir, "etl_configs"),
                                  read_table(spark, data_dir, "target_columns"))


def header_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file of every usable feed: header names the target drops, declared columns it lacks."""
    configs = read_table(spark, data_dir, "etl_configs").collect()
    targets = {r["target_table"] for r in read_table(spark, data_dir, "target_columns")
               .select("target_table").distinct().collect()}
    specs = {}
    for r in configs:
        if not config_problems(r["config_json"], targets):
            specs[r["feed_name"]] = FeedSpec.from_json(r["config_json"], r["feed_name"])
    contracts = ct.load_contracts(read_table(spark, data_dir, "target_columns"), [s.target for s in specs.values()])
    return feed_audit.header_drift_report(read_table(spark, data_dir, "feed_files"), specs, contracts)



# -- expected results as SQL (DuckDB, tables registered as views by name) ---

def _lenient_sql(x: str) -> str:
    s = f"left(replace({x}, '/', '-'), 10)"
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN "
            f"try_cast(split_part({s}, '-', 3) || '-' || lpad(split_part({s}, '-', 1), 2, '0') || '-' || "
            f"lpad(split_part({s}, '-', 2), 2, '0') AS DATE) END")


def _strict_sql(x: str) -> str:
    s = f"lpad(replace({x}, '/', '-'), 10, '0')"
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN "
            f"try_cast(right({s}, 4) || '-' || left({s}, 2) || '-' || substr({s}, 4, 2) AS DATE) END")


def _recode_sql(x: str) -> str:
    return (f"CASE WHEN lower({x}) = 'male' THEN 'M' WHEN lower({x}) = 'female' THEN 'F' "
            f"WHEN {x} IS NULL THEN '' ELSE {x} END")


def _number_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') "
            f"THEN try_cast(trim({x}) AS DECIMAL(38,0)) END")


# Declared VARCHAR widths and NUMBER columns of the main target.
_WIDTHS = (("AGE", 3), ("GENDER", 1), ("MARITAL_STATUS", 16), ("EDUCATION_LEVEL", 32), ("GEOGRAPHIC_INFORMATION", 32),
           ("OCCUPATION", 16), ("BEHAVIORAL_DATA_POLICY", 1), ("INTERACTIONS_WITH_CUSTOMER_SERVICE", 16),
           ("INSURANCE_PRODUCTS_OWNED_POLICY", 1), ("POLICY_TYPE", 16), ("CUSTOMER_PREFERENCES", 16),
           ("PREFERRED_COMMUNICATION_CHANNEL", 16), ("PREFERRED_CONTACT_TIME", 16), ("PREFERRED_LANGUAGE", 16),
           ("SEGMENTATION_GROUP", 1))
_NUMBERS = ("CUSTOMER_ID", "INCOME_LEVEL", "COVERAGE_AMOUNT", "PREMIUM_AMOUNT")
_ALIGNED = ("CUSTOMER_ID", "AGE", "GENDER", "MARITAL_STATUS", "EDUCATION_LEVEL", "GEOGRAPHIC_INFORMATION", "OCCUPATION",
            "INCOME_LEVEL", "BEHAVIORAL_DATA_POLICY", "PURCHASE_HISTORY", "INTERACTIONS_WITH_CUSTOMER_SERVICE",
            "INSURANCE_PRODUCTS_OWNED_POLICY", "COVERAGE_AMOUNT", "PREMIUM_AMOUNT", "POLICY_TYPE",
            "CUSTOMER_PREFERENCES", "PREFERRED_COMMUNICATION_CHANNEL", "PREFERRED_CONTACT_TIME", "PREFERRED_LANGUAGE",
            "SEGMENTATION_GROUP", "LOAD_TIME")

CLEANED_FEED_SQL = f"""
SELECT file_id AS FILE_ID, line_no AS LINE_NO, customer_id AS CUSTOMER_ID, age AS AGE,
  {_recode_sql('gender')} AS GENDER, marital_status AS MARITAL_STATUS, education_level AS EDUCATION_LEVEL,
  geographic_information AS GEOGRAPHIC_INFORMATION, occupation AS OCCUPATION, income_level AS INCOME_LEVEL,
  regexp_replace(behavioral_data, 'policy', '', 'g') AS BEHAVIORAL_DATA_POLICY,
  {_lenient_sql('purchase_history')} AS PURCHASE_HISTORY,
  interactions_with_customer_service AS INTERACTIONS_WITH_CUSTOMER_SERVICE,
  regexp_replace(insurance_products_owned, 'policy', '', 'g') AS INSURANCE_PRODUCTS_OWNED_POLICY,
  coverage_amount AS COVERAGE_AMOUNT, premium_amount AS PREMIUM_AMOUNT, policy_type AS POLICY_TYPE,
  regexp_replace(customer_preferences, ' Meeting', '', 'g') AS CUSTOMER_PREFERENCES,
  regexp_replace(preferred_communication_channel, ' Meeting', '', 'g') AS PREFERRED_COMMUNICATION_CHANNEL,
  preferred_contact_time AS PREFERRED_CONTACT_TIME, preferred_language AS PREFERRED_LANGUAGE,
  regexp_replace(segmentation_group, 'Segment', '', 'g') AS SEGMENTATION_GROUP, notes AS NOTES,
  TIMESTAMP '2024-07-19 23:30:45' AS LOAD_TIME
FROM policy_feed
WHERE file_id IN (SELECT file_id FROM feed_files WHERE feed_name = 'policyholder_segments')
"""

_REASONS_SQL = "list_sort(list_filter([" + ", ".join(
    [f"CASE WHEN {c} IS NOT NULL AND {_number_sql(c)} IS NULL THEN '{c}:cast' END" for c in _NUMBERS]
    + [f"CASE WHEN length({c}) > {w} THEN '{c}:width' END" for c, w in _WIDTHS]) + "], lambda x: x IS NOT NULL))"

CHECKED_FEED_SQL = f"WITH c AS ({CLEANED_FEED_SQL}) SELECT *, {_REASONS_SQL} AS reasons FROM c"

_RAW_NAMES = {"customer_id": "Customer ID", "interactions_with_customer_service": "Interactions with Customer Service",
              "behavioral_data": "BEHAVIORAL_DATA_POLICY",
              "insurance_products_owned": "INSURANCE_PRODUCTS_OWNED_POLICY"}
RENAME_COLUMNS_SQL = "SELECT file_id AS FILE_ID, line_no AS LINE_NO, " + ", ".join(
    f'{c} AS "{_RAW_NAMES.get(c, c.replace("_", " ").title())}"' for c in FEED_TEXT_COLUMNS) + " FROM policy_feed"
PARSE_DATES_SQL = f"SELECT file_id, line_no, {_lenient_sql('purchase_history')} AS purchase_history FROM policy_feed"
PARSE_DATES_STRICT_SQL = f"SELECT file_id, line_no, {_strict_sql('purchase_history')} AS purchase_history FROM policy_feed"
RECODE_VALUES_SQL = f"SELECT file_id, line_no, {_recode_sql('gender')} AS gender FROM policy_feed"
STRIP_PATTERNS_SQL = """
SELECT file_id, line_no,
  regexp_replace(preferred_communication_channel, ' Meeting', '', 'g') AS PREFERRED_COMMUNICATION_CHANNEL,
  regexp_replace(customer_preferences, ' Meeting', '', 'g') AS CUSTOMER_PREFERENCES,
  regexp_replace(insurance_products_owned, 'policy', '', 'g') AS INSURANCE_PRODUCTS_OWNED_POLICY,
  regexp_replace(behavioral_data, 'policy', '', 'g') AS BEHAVIORAL_DATA_POLICY,
  regexp_replace(segmentation_group, 'Segment', '', 'g') AS SEGMENTATION_GROUP
FROM policy_feed
"""
STAMP_LOAD_TIME_SQL = "SELECT file_id, line_no, TIMESTAMP '2024-07-19 23:30:45' AS LOAD_TIME FROM policy_feed"
STANDARDIZE_NAMES_SQL = "SELECT " + ", ".join(
    f"{c} AS {c.upper()}" for c in ("file_id", "line_no") + FEED_TEXT_COLUMNS) + " FROM policy_feed"
CLEAN_FEED_SQL = CLEANED_FEED_SQL
ALIGN_COLUMNS_SQL = f"SELECT {', '.join(_ALIGNED)} FROM ({CLEANED_FEED_SQL})"
COERCE_TYPES_SQL = (f"SELECT FILE_ID, LINE_NO, {', '.join(f'{_number_sql(c)} AS {c}' for c in _NUMBERS)}, "
                    "list_filter([" + ", ".join(
                        f"CASE WHEN {c} IS NOT NULL AND {_number_sql(c)} IS NULL THEN '{c}' END" for c in _NUMBERS)
                    + f"], lambda x: x IS NOT NULL) AS cast_violations FROM ({CLEANED_FEED_SQL})")
ENFORCE_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT FILE_ID, LINE_NO, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS length, "
    f"{w} AS width FROM ({CLEANED_FEED_SQL}) WHERE length({c}) > {w}" for c, w in _WIDTHS)
CONFORM_FEED_SQL = (f"SELECT FILE_ID, LINE_NO, " + ", ".join(
    _number_sql(c) + f" AS {c}" if c in _NUMBERS else c for c in _ALIGNED)
    + f" FROM ({CHECKED_FEED_SQL}) WHERE len(reasons) = 0")
QUARANTINE_REJECTS_SQL = f"SELECT FILE_ID, LINE_NO, reasons FROM ({CHECKED_FEED_SQL}) WHERE len(reasons) > 0"
REJECT_SUMMARY_SQL = f"""
SELECT split_part(r, ':', 1) AS column_name, split_part(r, ':', 2) AS kind, count(*) AS rows
FROM (SELECT unnest(reasons) AS r FROM ({CHECKED_FEED_SQL})) GROUP BY 1, 2
"""
FILE_ROW_COUNTS_SQL = f"""
SELECT f.file_id, f.file_name, count(c.FILE_ID) AS data_rows,
  count(c.FILE_ID) FILTER (WHERE len(c.reasons) = 0) AS accepted_rows,
  count(c.FILE_ID) FILTER (WHERE len(c.reasons) > 0) AS rejected_rows
FROM feed_files f LEFT JOIN ({CHECKED_FEED_SQL}) c ON c.FILE_ID = f.file_id
WHERE f.feed_name = 'policyholder_segments'
GROUP BY f.file_id, f.file_name
"""
SURROGATE_KEY_SQL = "SELECT count(*) AS rows, count(*) AS distinct_ids, 0 AS null_ids, 0 AS clashes FROM policy_feed"
RAW_FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows, "
    f"count(*) FILTER (WHERE {c} = '') AS empty_rows, "
    f"count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '[ \\t\\r\\n]+')) AS blank_rows, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length FROM policy_feed"
    for c in FEED_TEXT_COLUMNS)
DATE_PARSE_FAILURES_SQL = f"""
SELECT raw_value, rows, {_lenient_sql('raw_value')} AS lenient_date, {_strict_sql('raw_value')} AS strict_date
FROM (SELECT purchase_history AS raw_value, count(*) AS rows FROM policy_feed
      WHERE purchase_history IS NOT NULL GROUP BY 1)
WHERE {_lenient_sql('raw_value')} IS NULL OR {_strict_sql('raw_value')} IS NULL
"""
RECODE_REPORT_SQL = f"""
SELECT gender AS raw_value, {_recode_sql('gender')} AS recoded, count(*) AS rows,
       length({_recode_sql('gender')}) <= 1 AS fits
FROM policy_feed GROUP BY gender
"""
LATE_FILES_SQL = """
SELECT f.file_id, f.feed_name, f.feed_date, f.arrived_at, count(*) AS earlier_arrivals
FROM feed_files f JOIN feed_files g
  ON g.feed_name = f.feed_name AND g.feed_date > f.feed_date AND g.arrived_at < f.arrived_at
GROUP BY ALL
"""
RUN_CONCURRENCY_SQL = """
WITH r AS (SELECT run_id, feed_name, started_at,
                  coalesce(ended_at, started_at + INTERVAL 2880 MINUTE) AS ended FROM load_runs)
SELECT a.run_id, a.feed_name,
       count(b.run_id) FILTER (WHERE b.run_id <> a.run_id AND b.started_at < a.ended AND a.started_at < b.ended)
         AS concurrent
FROM r a JOIN r b ON a.feed_name = b.feed_name
GROUP BY a.run_id, a.feed_name
"""
FILE_LOAD_STATUS_SQL = """
SELECT f.file_id, count(r.run_id) AS runs,
  arg_max(r.state, (r.started_at, r.run_id)) AS last_state,
  coalesce(bool_or(r.state = 'SUCCEEDED'), false) AS loaded,
  NOT coalesce(bool_or(r.state = 'SUCCEEDED'), false) AND NOT coalesce(bool_or(r.state = 'RUNNING'), false) AS pending
FROM feed_files f LEFT JOIN load_runs r ON r.file_id = f.file_id
GROUP BY f.file_id
"""
LOAD_LATENCY_SQL = """
WITH done AS (SELECT file_id, min(ended_at) AS done FROM load_runs WHERE state = 'SUCCEEDED' GROUP BY file_id),
st AS (SELECT f.file_id,
         coalesce(bool_or(r.state = 'SUCCEEDED'), false) AS loaded,
         NOT coalesce(bool_or(r.state = 'SUCCEEDED'), false) AND NOT coalesce(bool_or(r.state = 'RUNNING'), false) AS pending
       FROM feed_files f LEFT JOIN load_runs r ON r.file_id = f.file_id GROUP BY f.file_id)
SELECT f.feed_name, count(*) AS files, count(*) FILTER (WHERE st.loaded) AS loaded_files,
       count(*) FILTER (WHERE st.pending) AS pending_files,
       avg((epoch_us(d.done) - epoch_us(f.arrived_at)) / 3.6e9) AS avg_hours_to_load,
       max((epoch_us(d.done) - epoch_us(f.arrived_at)) / 3.6e9) AS max_hours_to_load
FROM feed_files f JOIN st ON st.file_id = f.file_id LEFT JOIN done d ON d.file_id = f.file_id
GROUP BY f.feed_name
"""
LOAD_HISTORY_ROLLUP_SQL = f"""
WITH late AS ({LATE_FILES_SQL}),
st AS (SELECT f.file_id,
         coalesce(bool_or(r.state = 'SUCCEEDED'), false) AS loaded,
         NOT coalesce(bool_or(r.state = 'SUCCEEDED'), false) AND NOT coalesce(bool_or(r.state = 'RUNNING'), false) AS pending
       FROM feed_files f LEFT JOIN load_runs r ON r.file_id = f.file_id GROUP BY f.file_id)
SELECT f.feed_name, f.feed_date, count(*) AS files, count(*) FILTER (WHERE st.loaded) AS loaded_files,
       count(*) FILTER (WHERE st.pending) AS pending_files, count(late.file_id) AS late_files
FROM feed_files f JOIN st ON st.file_id = f.file_id LEFT JOIN late ON late.file_id = f.file_id
GROUP BY f.feed_name, f.feed_date
"""
RESENT_FILES_SQL = """
WITH files AS (
  SELECT f.file_id, f.feed_name, f.header, f.arrived_at, count(p.line_no) AS n
  FROM feed_files f LEFT JOIN policy_feed p ON p.file_id = f.file_id GROUP BY ALL),
pairs AS (
  SELECT a.file_id, b.file_id AS other, b.arrived_at AS other_at, a.n
  FROM files a JOIN files b ON a.feed_name = b.feed_name AND a.header = b.header AND a.n = b.n
   AND (b.arrived_at < a.arrived_at OR (b.arrived_at = a.arrived_at AND b.file_id < a.file_id))),
same AS (
  SELECT pr.file_id, pr.other, pr.other_at, pr.n, count(pa.line_no) AS matched
  FROM pairs pr
  LEFT JOIN policy_feed pa ON pa.file_id = pr.file_id
  LEFT JOIN policy_feed pb ON pb.file_id = pr.other AND pb.line_no = pa.line_no
    AND pb.customer_id IS NOT DISTINCT FROM pa.customer_id AND pb.age IS NOT DISTINCT FROM pa.age
    AND pb.gender IS NOT DISTINCT FROM pa.gender AND pb.marital_status IS NOT DISTINCT FROM pa.marital_status
    AND pb.education_level IS NOT DISTINCT FROM pa.education_level
    AND pb.geographic_information IS NOT DISTINCT FROM pa.geographic_information
    AND pb.occupation IS NOT DISTINCT FROM pa.occupation AND pb.income_level IS NOT DISTINCT FROM pa.income_level
    AND pb.behavioral_data IS NOT DISTINCT FROM pa.behavioral_data
    AND pb.purchase_history IS NOT DISTINCT FROM pa.purchase_history
    AND pb.interactions_with_customer_service IS NOT DISTINCT FROM pa.interactions_with_customer_service
    AND pb.insurance_products_owned IS NOT DISTINCT FROM pa.insurance_products_owned
    AND pb.coverage_amount IS NOT DISTINCT FROM pa.coverage_amount
    AND pb.premium_amount IS NOT DISTINCT FROM pa.premium_amount AND pb.policy_type IS NOT DISTINCT FROM pa.policy_type
    AND pb.customer_preferences IS NOT DISTINCT FROM pa.customer_preferences
    AND pb.preferred_communication_channel IS NOT DISTINCT FROM pa.preferred_communication_channel
    AND pb.preferred_contact_time IS NOT DISTINCT FROM pa.preferred_contact_time
    AND pb.preferred_language IS NOT DISTINCT FROM pa.preferred_language
    AND pb.segmentation_group IS NOT DISTINCT FROM pa.segmentation_group AND pb.notes IS NOT DISTINCT FROM pa.notes
  WHERE pb.file_id IS NOT NULL OR pa.file_id IS NULL
  GROUP BY ALL)
SELECT file_id, arg_min(other, (other_at, other)) AS original_file_id
FROM same WHERE matched = n GROUP BY file_id
"""
