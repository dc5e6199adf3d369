"""Ingestion operators: envelopes -> message text -> validated events, the
reverse encoding for replays, and small text and JSON helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stationflow.functions.timefmt import duration_micros, iso_utc_text, parse_event_time
from stationflow.functions.validate import event_fields, raw_fields, reject_reason
from stationflow.schemas import RAW_EVENT_COLUMNS
from stationflow.session import accept_repeated_keys, ensure_utc

# Standard base64: groups of four from A-Z a-z 0-9 + /, '=' padding at the end.
# \z is the very end; $ would also allow a line break after it.
BASE64_TEXT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def parse_json(text: Column) -> Column:
    """The text's one JSON value as a VARIANT, or null when it is malformed.

    The parser stops at the end of the first value, so the text is parsed as
    the first item of an array whose second is a hash of the text: anything
    after the value then breaks the array or displaces the hash.
    """
    mark = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))


def decode_envelope(df: DataFrame, col: str = "data") -> DataFrame:
    """Add ``text`` (the UTF-8 text inside the base64 payload, or null) and
    ``reason`` (null, 'bad_base64' or 'bad_utf8')."""
    data = F.col(col)
    raw = F.when(data.rlike(BASE64_TEXT), F.try_to_binary(data, F.lit("base64")))
    return (
        df.withColumn("_raw", raw)
        .withColumn(
            "reason",
            F.when(F.col("_raw").isNull(), F.lit("bad_base64"))
            .when(~F.is_valid_utf8(F.col("_raw").cast("string")), F.lit("bad_utf8")),
        )
        .withColumn("text", F.when(F.col("reason").isNull(), F.col("_raw").cast("string")))
        .drop("_raw")
    )


def parse_events(df: DataFrame, col: str = "value", counts: Observation | str | None = None,
                 old_forms: bool = False) -> DataFrame:
    """Parse and validate JSON message text.

    Adds the event columns (event_id, station_id, city_id, ts_iso, kind,
    delta, event_date) and ``reject_reason``, null for valid messages. The
    text is parsed once per row; unknown keys are ignored. Each field is
    computed once as a column and the checks read those columns. With
    ``old_forms`` times written day first and quoted decimal deltas are valid too.

    The numbers of valid and rejected messages are observed right after
    validation, under ``counts`` (an Observation, or a metric name for
    streams; a fresh name when omitted). Observing also fixes the plan's
    shape: Catalyst never pushes a later filter on reject_reason beneath it,
    where the filter would re-run every check with the JSON parse inlined.
    """
    accept_repeated_keys(df.sparkSession)
    with_doc = df.withColumn("_doc", parse_json(F.col(col)))
    raw = raw_fields(F.col("_doc"), old_forms)
    first = with_doc.select("*", *[raw[k].alias(f"_r_{k}") for k in raw])
    fields = event_fields(F.col(col), {k: F.col(f"_r_{k}") for k in raw}, F.col("_doc"), old_forms)
    staged = first.select("*", *[fields[k].alias(f"_f_{k}") for k in fields])
    staged_fields = {k: F.col(f"_f_{k}") for k in fields}
    checked = staged.withColumn("reject_reason", reject_reason(staged_fields))
    valid = F.col("reject_reason").isNull()
    out = checked.select(
        *df.columns,
        *[F.when(valid, F.col(f"_f_{c}")).alias(c) for c in RAW_EVENT_COLUMNS],
        "reject_reason",
    )
    if counts is None:
        counts = f"parsed_messages_{uuid.uuid4().hex[:8]}"
    return out.observe(
        counts,
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def split_invalid_events(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid events in the raw table's columns, rejected input rows with
    their reason). Both come from the same parsed frame; no row is lost or
    counted twice."""
    valid = parsed.where(F.col("reject_reason").isNull()).select(*RAW_EVENT_COLUMNS)
    input_cols = [c for c in parsed.columns if c not in RAW_EVENT_COLUMNS]
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(*input_cols)
    return valid, rejected


def encode_events(events: DataFrame, envelope: bool = False) -> DataFrame:
    """Event rows -> wire JSON messages (``value``); base64 when ``envelope``.

    ts_iso becomes UTC ISO text ending in 'Z', event_date 'YYYY-MM-DD', and a
    null city_id is written as JSON null, so validating the message gives the
    row back.
    """
    body = F.struct(
        F.col("event_id"),
        F.col("station_id"),
        F.col("city_id"),
        iso_utc_text(F.col("ts_iso")).alias("ts_iso"),
        F.col("kind"),
        F.col("delta").cast("bigint").alias("delta"),
        F.date_format(F.col("event_date"), "yyyy-MM-dd").alias("event_date"),
    )
    value = F.to_json(body, {"ignoreNullFields": "false"})
    if envelope:
        return events.select(F.base64(F.encode(value, "UTF-8")).alias("data"))
    return events.select(value.alias("value"))


def debug_line(df: DataFrame) -> Column:
    """Values of every column in ascending name order joined by commas; a
    null prints as None. No header, quoting or escaping."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in sorted(df.columns)]
    return F.concat_ws(",", *parts)


def debug_lines(df: DataFrame) -> DataFrame:
    return df.select(debug_line(df).alias("line"))


def filter_delimited(lines: DataFrame, index: int, equals: str, col: str = "line") -> DataFrame:
    """Keep lines whose comma-separated field ``index`` (0-based) equals the
    value exactly; lines with too few fields are dropped."""
    fields = F.split(F.col(col), ",", -1)
    return lines.where((F.size(fields) > F.lit(index)) & (F.get(fields, index) == F.lit(equals)))


def explode_json_records(df: DataFrame, col: str, path: str, element_type: str,
                         keep: list[str] | None = None) -> DataFrame:
    """One row per element of the array at ``path`` in stored JSON documents.

    Documents that do not parse as a JSON object, or whose value at ``path``
    is missing, null or not an array of ``element_type``, give no rows. The
    output keeps ``keep`` columns, the 0-based ``position`` and the element as
    ``item``.
    """
    accept_repeated_keys(df.sparkSession)
    doc = parse_json(F.col(col))
    is_object = F.col(col).rlike(r"^\s*\{") & doc.isNotNull()
    items = F.when(is_object, F.try_variant_get(doc, path, f"array<{element_type}>"))
    return df.select(*(keep or []), F.posexplode(items).alias("position", "item")).withColumn(
        "position", F.col("position").cast("int")
    )


def explode_people(replies: DataFrame, ok_status: int = 200) -> DataFrame:
    """One row per person listed in a stored web-service reply, with a greeting
    line. Replies that fail, do not parse as a JSON object, or list nobody give
    no rows."""
    ok = replies.where(F.col("status") == F.lit(ok_status))
    return (
        explode_json_records(ok, "body", "$.people", "struct<craft:string,name:string>", ["reply_id"])
        .select("reply_id", "position", F.col("item.craft").alias("craft"), F.col("item.name").alias("name"))
        .withColumn(
            "line",
            F.concat(F.col("name"), F.lit(" is currently in space flying on the "), F.col("craft"), F.lit("! Hello! :)")),
        )
    )


def with_event_time(df: DataFrame, col: str = "ts_iso") -> DataFrame:
    """Make ``col`` an event-time instant and derive a missing event_date.

    ISO text is parsed by the wire rules (naive means UTC; malformed gives
    null), a timestamp is kept, and a timestamp without zone is read as UTC.
    Other types raise TypeError.
    """
    kind = dict(df.dtypes)[col]
    if kind == "string":
        ts = parse_event_time(F.col(col))
    elif kind == "timestamp":
        ts = F.col(col)
    elif kind == "timestamp_ntz":
        ensure_utc(df.sparkSession)
        ts = F.col(col).cast("timestamp")
    else:
        raise TypeError(f"{col} is {kind}; expected ISO text or a timestamp")
    out = df.withColumn(col, ts)
    if "event_date" in df.columns:
        return out.withColumn("event_date", F.coalesce(F.col("event_date").cast("date"), F.to_date(F.col(col))))
    return out.withColumn("event_date", F.to_date(F.col(col)))


def filter_kind(df: DataFrame, kind: str) -> DataFrame:
    """Rows whose kind equals ``kind`` exactly (case and blanks matter)."""
    return df.where(F.col("kind") == F.lit(kind))


def arrival_delays(messages: DataFrame, on_time: str = "5m") -> DataFrame:
    """Per event day: how long valid messages took to arrive.

    Copies of a message (equal msg_id) count once. The 99th percentile is the
    smallest delay that at least 99% do not exceed. Only delays close to it are
    ranked: those between two approximate percentiles just below and above it.
    """
    valid = parse_events(messages).where(F.col("reject_reason").isNull())
    delay = F.unix_micros("publish_ts") - F.unix_micros("ts_iso")
    events = valid.select("msg_id", "publish_ts", F.to_date("ts_iso").alias("event_day"), delay.alias("delay")).dropDuplicates(["msg_id"])
    after_day = F.col("publish_ts") >= F.date_add("event_day", 1).cast("timestamp")
    days = events.groupBy("event_day").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("delay") < duration_micros(on_time)).alias("n_on_time"),
        F.count_if(after_day).alias("n_after_day"),
        F.max("delay").alias("max_delay_us"),
        F.percentile_approx("delay", [0.98998, 0.99002], 100_000).alias("near"),
    )
    # Slower messages count as one delay, so a day leaves few delays to rank, however many messages it has.
    delay = F.least("delay", F.col("near")[1] + 1)
    slow = events.join(days.select("event_day", "n_events", "near"), "event_day").where(F.col("delay") >= F.col("near")[0])
    slow = slow.groupBy("event_day", delay.alias("delay")).agg(F.count("*").alias("n"), F.first("n_events").alias("n_events"))
    slower = F.sum("n").over(Window.partitionBy("event_day").orderBy(F.desc("delay")))
    # At most one in a hundred may take longer.
    p99 = slow.withColumn("n_as_slow", slower).where(F.col("n_as_slow") > F.floor(F.col("n_events") / 100))
    p99 = p99.groupBy("event_day").agg(F.max("delay").alias("p99_delay_us"))
    return days.join(p99, "event_day").select("event_day", "n_events", "n_on_time", "n_after_day", "p99_delay_us", "max_delay_us")
