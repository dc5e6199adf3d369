"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from stationflow.functions.timefmt import (
    day_of_instant_before,
    duration_micros,
    iso_utc_text,
    parse_event_time,
    window_end,
)
from stationflow.functions.hashing import hash_bucket
from stationflow.functions.validate import event_fields, raw_fields, reject_reason

__all__ = [
    "day_of_instant_before",
    "duration_micros",
    "event_fields",
    "hash_bucket",
    "iso_utc_text",
    "parse_event_time",
    "raw_fields",
    "reject_reason",
    "window_end",
]
