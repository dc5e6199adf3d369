"""Event-time expressions.

Times are instants in UTC. Window lengths are written the way the feature
table labels them ('30m', '60m', '5h', '24h', '14d').
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}

# ISO-8601 date-time accepted on the wire: date, 'T', time, an optional fraction
# of up to six digits, then an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def duration_micros(length: str) -> int:
    """'30m' -> microseconds. Accepts s, m, h and d units."""
    m = re.fullmatch(r"(\d+)([smhd])", length.strip())
    if not m:
        raise ValueError(f"bad duration {length!r}; use forms like '30m' or '5h'")
    return int(m.group(1)) * _UNIT_MICROS[m.group(2)]


def spark_interval(length: str) -> str:
    """'30m' -> '30 minutes', the form window() and INTERVAL literals take."""
    seconds = duration_micros(length) // 1_000_000
    return f"{seconds} seconds"


def window_end(ts: Column, length: str) -> Column:
    """End of the epoch-aligned half-open window [start, end) holding ts."""
    step = duration_micros(length)
    micros = F.unix_micros(ts)
    return F.timestamp_micros((F.floor(micros / F.lit(step)) + F.lit(1)) * F.lit(step))


def day_of_instant_before(ts: Column) -> Column:
    """UTC date of the instant one microsecond before ts (a window ending at
    midnight belongs to the day before)."""
    return F.to_date(F.timestamp_micros(F.unix_micros(ts) - F.lit(1)))


def parse_event_time(text: Column) -> Column:
    """Wire time text -> instant, or null when the shape or the value is bad.

    'Z' means UTC, an explicit offset is honoured, and a naive time is UTC, so
    the result never depends on the session time zone.
    """
    shaped = text.rlike(ISO_EVENT_TIME)
    zoned = (
        F.when(text.endswith("Z"), F.concat(F.regexp_replace(text, "Z$", ""), F.lit("+00:00")))
        .when(text.rlike(r"[+-]\d{2}:\d{2}$"), text)
        .otherwise(F.concat(text, F.lit("+00:00")))
    )
    parsed = F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(shaped, parsed)


def parse_day_first_time(text: Column) -> Column:
    """'DD/MM/YYYY HH:MM', meaning UTC -> instant, or null when the shape or the value is bad."""
    shaped = text.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$")
    return F.when(shaped, F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("dd/MM/yyyy HH:mmXXX")))


def parse_iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' -> date, or null when the shape or the date is bad."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def iso_utc_text(ts: Column) -> Column:
    """Instant -> ISO text in UTC ending in 'Z', with a six-digit fraction only
    when the microseconds are not zero. Assumes a UTC session (ensure_utc)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, F.concat(whole, F.lit("Z"))).otherwise(
        F.concat(whole, F.lit("."), frac, F.lit("Z"))
    )
