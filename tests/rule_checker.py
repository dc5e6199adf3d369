"""A plain-Python statement of the message validation rules, used to check
the Spark expressions row by row."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re

TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
MISSING = object()


def parse_ts(text):
    m = TS.match(text)
    if not m:
        return None
    frac = (m.group(7) or ".0")[1:].ljust(6, "0")
    zone = m.group(8) or "Z"
    try:
        t = dt.datetime(*(int(m.group(i)) for i in range(1, 7)), int(frac))
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t


def to_long(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        r = int(v)
        return r if -(2**63) <= r < 2**63 else None
    if isinstance(v, str):
        s = v.strip()
        if re.fullmatch(r"[+-]?\d+", s):
            r = int(s)
            return r if -(2**63) <= r < 2**63 else None
        return None
    return None


def validate(text):
    """(event tuple or None, reason or None)."""
    try:
        doc = json.loads(text) if text is not None else None
    except (ValueError, RecursionError):
        doc = None
    if not isinstance(doc, dict):
        return None, "bad_json"
    get = lambda k: doc.get(k, MISSING)
    for key, reason in (("event_id", "missing_event_id"), ("station_id", "missing_station_id"), ("kind", "missing_kind")):
        if not isinstance(get(key), str):
            return None, reason
    ts_raw = get("ts_iso")
    ts = parse_ts(ts_raw) if isinstance(ts_raw, str) else None
    if ts is None:
        return None, "bad_ts"
    delta = to_long(get("delta"))
    if delta is None:
        return None, "bad_delta"
    d = get("event_date")
    if d is MISSING or d is None:
        event_date = ts.date()
    else:
        try:
            if not (isinstance(d, str) and DATE.match(d)):
                raise ValueError
            event_date = dt.date.fromisoformat(d)
        except ValueError:
            return None, "bad_event_date"
    city = get("city_id")
    city = city if isinstance(city, str) else None
    return (doc["event_id"], doc["station_id"], city, ts, doc["kind"], delta, event_date), None


def decode(data):
    """(text or None, reason or None) for a base64 envelope."""
    if not B64.fullmatch(data):
        return None, "bad_base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return None, "bad_base64"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_utf8"
