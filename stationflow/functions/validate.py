"""Validation of JSON event messages.

A message is valid when it is a JSON object whose event_id, station_id and kind
are non-null strings, whose ts_iso is a well-formed time, whose delta converts
to a whole number, and whose event_date, when given, is a valid date. The JSON
text is parsed once into a VARIANT and every field is read from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.timefmt import parse_day_first_time, parse_event_time, parse_iso_date

# Checks in the order they are applied; a message is rejected with the first
# one it fails.
REJECT_REASONS = [
    "bad_json",
    "missing_event_id",
    "missing_station_id",
    "missing_kind",
    "bad_ts",
    "bad_delta",
    "bad_event_date",
]


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def _is_string(doc: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(_field(doc, name)) == F.lit("STRING"), F.lit(False))


def _string(doc: Column, name: str) -> Column:
    return F.when(_is_string(doc, name), F.try_variant_get(doc, f"$.{name}", "string"))


def _truncated_text(doc: Column, name: str) -> Column:
    """The whole part of a quoted decimal number."""
    text = _string(doc, name)
    return F.when(text.rlike(r"^-?\d+\.\d+$"), F.substring_index(text, ".", 1).try_cast("bigint"))


def raw_fields(doc: Column, old_forms: bool = False) -> dict[str, Column]:
    """First pass over a parsed message: the string fields (null unless the
    JSON value is a string), delta as a whole number, and whether a non-null
    event_date was given. Whole-number conversion: integers as they are,
    other numbers truncated toward zero, true/false as 1/0, quoted integers
    by value; with ``old_forms`` quoted decimals truncated toward zero;
    anything else null."""
    delta = F.try_variant_get(doc, "$.delta", "long")
    date_raw = F.try_variant_get(doc, "$.event_date", "variant")
    return {
        "event_id": _string(doc, "event_id"),
        "station_id": _string(doc, "station_id"),
        "city_id": _string(doc, "city_id"),
        "kind": _string(doc, "kind"),
        "ts_text": _string(doc, "ts_iso"),
        "date_text": _string(doc, "event_date"),
        "delta": F.coalesce(delta, _truncated_text(doc, "delta")) if old_forms else delta,
        "event_date_given": date_raw.isNotNull() & ~F.coalesce(F.is_variant_null(date_raw), F.lit(True)),
    }


def event_fields(text: Column, raw: dict[str, Column], doc: Column, old_forms: bool = False) -> dict[str, Column]:
    """Second pass: event columns from the first pass's columns ``raw``.

    ``is_object`` says whether the text is a JSON object; the event columns are
    null where the field is missing or malformed. With ``old_forms`` a time may
    also be written day first.
    """
    ts = parse_event_time(raw["ts_text"])
    if old_forms:
        ts = F.coalesce(ts, parse_day_first_time(raw["ts_text"]))
    given_date = parse_iso_date(raw["date_text"])
    date_given = raw["event_date_given"]
    return {
        "is_object": doc.isNotNull() & text.rlike(r"^\s*\{"),
        "event_id": raw["event_id"],
        "station_id": raw["station_id"],
        "city_id": raw["city_id"],
        "ts_iso": ts,
        "kind": raw["kind"],
        "delta": raw["delta"],
        "event_date": F.when(date_given, given_date).otherwise(F.to_date(ts)),
        "event_date_ok": ~date_given | given_date.isNotNull(),
    }


def reject_reason(fields: dict[str, Column]) -> Column:
    """The first failing check of a parsed message, or null when it is valid."""
    return (
        F.when(~fields["is_object"], F.lit("bad_json"))
        .when(fields["event_id"].isNull(), F.lit("missing_event_id"))
        .when(fields["station_id"].isNull(), F.lit("missing_station_id"))
        .when(fields["kind"].isNull(), F.lit("missing_kind"))
        .when(fields["ts_iso"].isNull(), F.lit("bad_ts"))
        .when(fields["delta"].isNull(), F.lit("bad_delta"))
        .when(~fields["event_date_ok"], F.lit("bad_event_date"))
    )
