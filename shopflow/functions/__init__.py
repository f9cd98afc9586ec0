"""Column-expression helpers shared by the models (all JVM-side built-ins)."""

from shopflow.functions.time import (
    date_key,
    day_diff,
    epoch_seconds,
    iso_week_label,
    parse_utc_timestamp,
    second_diff,
    year_month,
    year_month_day,
)
from shopflow.functions.columns import earliest_entry, earliest_value, latest_entry, latest_value, strict_cast

__all__ = [
    "date_key",
    "earliest_entry",
    "day_diff",
    "earliest_value",
    "epoch_seconds",
    "iso_week_label",
    "latest_entry",
    "latest_value",
    "parse_utc_timestamp",
    "second_diff",
    "strict_cast",
    "year_month",
    "year_month_day",
]
