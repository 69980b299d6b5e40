"""Feed job configs: one JSON document per feed.

A config names the warehouse target (``snowflake_db``, ``snowflake_schema``,
``snowflake_table``), the sink session (``sfWarehouse``, ``sfRole``), the
ordered rename rules (raw header to new name) and the ordered strip rules
(standardized column name to regular expression).  Optional keys name the date
columns, the gender columns and the time zone of the load stamp.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from zoneinfo import available_timezones

from feedloom.functions.text import duplicate_names, rename_names, standardize_name
from feedloom.functions.time import DEFAULT_ZONE

# Keys every config must carry.
REQUIRED_KEYS = (
    "snowflake_db",
    "snowflake_schema",
    "snowflake_table",
    "sfWarehouse",
    "sfRole",
    "rename_cols",
    "remove_from_col",
)

# The 20 raw headers of the policyholder segmentation feed, in standard order.
STANDARD_HEADERS = (
    "Customer ID",
    "Age",
    "Gender",
    "Marital Status",
    "Education Level",
    "Geographic Information",
    "Occupation",
    "Income Level",
    "Behavioral Data",
    "Purchase History",
    "Interactions with Customer Service",
    "Insurance Products Owned",
    "Coverage Amount",
    "Premium Amount",
    "Policy Type",
    "Customer Preferences",
    "Preferred Communication Channel",
    "Preferred Contact Time",
    "Preferred Language",
    "Segmentation Group",
)


class ConfigError(ValueError):
    """A feed config that cannot drive a load."""


def parse_config_object(text: str) -> dict | None:
    """The config as a dict, or None when the text is not one JSON object."""
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def config_problems(text: str, declared_targets: set[str] | None = None,
                    headers: tuple[str, ...] = STANDARD_HEADERS) -> list[str]:
    """Every problem of a raw config, sorted by code point; empty when usable.

    ``malformed_json`` stops the checks.  Otherwise: ``missing:KEY`` per absent
    required key, ``collision:NAME`` per standardized name that two or more
    headers share after the renames, and ``no_target`` when the three name keys
    are present but ``declared_targets`` lacks DB.SCHEMA.TABLE.
    """
    obj = parse_config_object(text)
    if obj is None:
        return ["malformed_json"]
    problems = [f"missing:{k}" for k in REQUIRED_KEYS if k not in obj]
    renames = obj.get("rename_cols")
    if isinstance(renames, dict):
        names = [standardize_name(n) for n in rename_names(list(headers), renames)]
        problems += [f"collision:{n}" for n in duplicate_names(names, case_sensitive=True)]
    if declared_targets is not None and all(k in obj for k in REQUIRED_KEYS[:3]):
        if target_name(obj) not in declared_targets:
            problems.append("no_target")
    return sorted(set(problems))


def target_name(obj: dict) -> str:
    return f"{obj['snowflake_db']}.{obj['snowflake_schema']}.{obj['snowflake_table']}"


@dataclass(frozen=True)
class FeedSpec:
    """A parsed, checked feed config; an immutable job parameter on the driver."""

    feed_name: str
    database: str
    schema: str
    table: str
    warehouse: str
    role: str
    rename_cols: dict = field(default_factory=dict)
    remove_from_col: dict = field(default_factory=dict)
    date_columns: tuple = ("PURCHASE_HISTORY",)
    gender_columns: tuple = ("GENDER",)
    time_zone: str = DEFAULT_ZONE

    @property
    def target(self) -> str:
        return f"{self.database}.{self.schema}.{self.table}"

    @property
    def sink_options(self) -> dict:
        """Session options a warehouse connector takes besides credentials."""
        return {
            "sfDatabase": self.database,
            "sfSchema": self.schema,
            "sfWarehouse": self.warehouse,
            "sfRole": self.role,
        }

    @classmethod
    def from_json(cls, text: str, feed_name: str = "") -> FeedSpec:
        """Parse a raw config; raise ConfigError on bad JSON or a missing key."""
        obj = parse_config_object(text)
        if obj is None:
            raise ConfigError(f"config of feed {feed_name!r} is not one JSON object")
        missing = [k for k in REQUIRED_KEYS if k not in obj]
        if missing:
            raise ConfigError(f"config of feed {feed_name!r} lacks required keys: {', '.join(missing)}")
        kinds = {"rename_cols": dict, "remove_from_col": dict, "date_columns": list, "gender_columns": list, "time_zone": str}
        wrong = [k for k, kind in kinds.items() if not isinstance(obj.get(k) or kind(), kind)]
        if wrong:
            raise ConfigError(f"config of feed {feed_name!r} has values of the wrong type: {', '.join(wrong)}")
        if obj.get("time_zone") and obj["time_zone"] not in available_timezones():
            raise ConfigError(f"config of feed {feed_name!r} names an unknown time zone")
        return cls(
            feed_name=feed_name,
            database=obj["snowflake_db"],
            schema=obj["snowflake_schema"],
            table=obj["snowflake_table"],
            warehouse=obj["sfWarehouse"],
            role=obj["sfRole"],
            rename_cols=dict(obj["rename_cols"] or {}),
            remove_from_col=dict(obj["remove_from_col"] or {}),
            date_columns=tuple(obj.get("date_columns", ("PURCHASE_HISTORY",))),
            gender_columns=tuple(obj.get("gender_columns", ("GENDER",))),
            time_zone=obj.get("time_zone") or DEFAULT_ZONE,
        )
