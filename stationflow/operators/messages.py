"""Broker records to parsed messages and flat observation rows.

A record is ``(topic, partition, offset, timestamp, key, value)`` as the
Kafka source gives it.  Every function keeps one output row per input record
(nothing is dropped for bad content) and works on batch and streaming frames.

The JSON parse is the expensive step, so it is done once per record: the
parsed struct is produced by a generator (``explode`` of a one-element
array).  Catalyst cannot push a filter on parsed fields below a generator,
which stops it from copying the parse into every later filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.convert import date_prefix
from stationflow.functions.json import is_unglued, is_malformed, parse_json, utf8_text
from stationflow.schemas import CORRUPT_COLUMN, IMPERIAL, MESSAGE_WITH_CORRUPT, OBSERVATION, RECORD_ID

TEXT = "value_text"
MESSAGE = "message"
HELD = "held_fields"

#: Flat observation columns in the order of the wide table.
WIDE_COLUMNS = [
    "station_id", "obs_time_utc", "obs_time_local", "neighborhood", "software_type",
    "solar_radiation", "lon", "realtime_frequency", "epoch", "lat", "uv", "windir",
    "humidity", "qc_status", "temp", "heat_index", "city", "dewpt", "wind_chill",
    "wind_speed", "wind_gust", "pressure", "precip_rate", "precip_total", "elev", "country",
]


#: The message fields each wide column reads ("imperial." marks a member
#: of the imperial block, "city" the message's own member).
SOURCE_FIELDS = {
    "station_id": ["stationID"], "obs_time_utc": ["obsTimeUtc"], "obs_time_local": ["obsTimeLocal"],
    "neighborhood": ["neighborhood"], "software_type": ["softwareType"],
    "solar_radiation": ["solarRadiation"], "lon": ["lon"], "realtime_frequency": ["realtimeFrequency"],
    "epoch": ["epoch"], "lat": ["lat"], "uv": ["uv"], "windir": ["windir", "winddir"],
    "humidity": ["humidity"], "qc_status": ["qcStatus"], "temp": ["imperial.temp"],
    "heat_index": ["imperial.heatIndex"], "city": ["city"], "dewpt": ["imperial.dewpt"],
    "wind_chill": ["imperial.windChill"], "wind_speed": ["imperial.windSpeed"],
    "wind_gust": ["imperial.windGust"], "pressure": ["imperial.pressure"],
    "precip_rate": ["imperial.precipRate"], "precip_total": ["imperial.precipTotal"],
    "elev": ["imperial.elev"], "country": ["country"],
}


def message_schema(columns: list[str], compat: bool = False,
                   extra_fields: tuple[str, ...] = ()) -> T.StructType:
    """The part of the message schema that ``columns`` read.

    The JSON reader skips members outside the schema without converting
    them, so a job parsing only what it uses spends markedly less time in
    the parse, which dominates the cost of every observation job.  Values
    of the fields kept are the same as under the full schema.
    """
    wanted = set(extra_fields)
    for c in columns:
        wanted.update(SOURCE_FIELDS[c])
        if compat and c in ("heat_index", "dewpt"):
            wanted.add("imperial.temp")
    imperial = [f for f in IMPERIAL.fields if f"imperial.{f.name}" in wanted]
    obs = [f for f in OBSERVATION.fields if f.name in wanted and f.name != "imperial"]
    if imperial:
        obs.append(T.StructField("imperial", T.StructType(imperial)))
    fields = []
    if obs:
        fields.append(T.StructField("observations", T.ArrayType(T.StructType(obs))))
    if "city" in wanted or not fields:
        fields.append(T.StructField("city", T.StringType()))
    return T.StructType(fields)


def decode_messages(records: DataFrame) -> DataFrame:
    """Record bytes to UTF-8 text with the broker time; other columns dropped
    except the record identity (topic, partition, offset)."""
    return records.select(*RECORD_ID, utf8_text(F.col("value")).alias(TEXT), "timestamp")


def with_message(records: DataFrame, keep_value: bool = False,
                 schema: T.StructType = MESSAGE_WITH_CORRUPT) -> DataFrame:
    """Add the decoded text and the parsed message struct to each record.

    By default the struct holds ``observations``, ``city`` and the
    corrupt-record text; a narrower ``schema`` parses only what a job reads.
    Columns other than ``key`` and (unless asked) ``value`` are kept.
    """
    cols = [c for c in records.columns if c not in ("key", "value", TEXT, MESSAGE)]
    if keep_value:
        cols.append("value")
    decoded = records.select(*cols, utf8_text(F.col("value")).alias(TEXT))
    if CORRUPT_COLUMN in schema.fieldNames():
        struct = parse_json(F.col(TEXT), schema)
    else:
        struct = F.from_json(F.col(TEXT), schema)
    # Text with more after its first object is no message; the reader would
    # otherwise return that first object.
    struct = F.when(is_unglued(F.col(TEXT)), struct)
    return decoded.select("*", F.explode(F.array(struct)).alias(MESSAGE))


def first_observation(message: str = MESSAGE) -> Column:
    """The first element of ``observations``; NULL when absent or empty."""
    return F.get(F.col(f"{message}.observations"), 0)


#: Text fields of an observation.  The JSON reader stores an object or
#: array found in a text field as its JSON text instead of failing it.
TEXT_FIELDS = ["stationID", "obsTimeUtc", "obsTimeLocal", "neighborhood", "softwareType",
               "country", "solarRadiation", "realtimeFrequency", "uv"]


def _may_hold_container(text: Column) -> Column:
    return F.startswith(text, F.lit("{")) | F.startswith(text, F.lit("["))


def _no_container(text: Column) -> Column:
    """The text, or NULL if it is a whole JSON object or array."""
    holds = F.json_object_keys(text).isNotNull() | F.json_array_length(text).isNotNull()
    return F.when(_may_hold_container(text), F.when(~holds, text)).otherwise(text)


def _is_container(value) -> Column:
    kind = F.schema_of_variant(value)
    return F.startswith(kind, F.lit("OBJECT")) | F.startswith(kind, F.lit("ARRAY"))


def _container_at(path: str) -> Column:
    """True when the record text holds an object or array at ``path``.

    Only evaluated for the rare rows whose parsed text looks like one, so
    the second parse costs nothing on ordinary records.
    """
    return F.coalesce(_is_container(F.try_variant_get(F.try_parse_json(F.col(TEXT)), path, "variant")),
                      F.lit(False))


def text_member(value: Column, path: str) -> Column:
    """A parsed text field, NULL when the JSON held an object or array there."""
    # The second parse sits in a branch value, never in a condition, so it
    # is neither run nor hoisted out as a common expression for other rows.
    checked = F.when(_container_at(path), F.lit(None).cast("string")).otherwise(value)
    return F.when(F.coalesce(_may_hold_container(value), F.lit(False)), checked).otherwise(value)


def holds_container_text(message: Column) -> Column:
    """True when an observation's text field or the city holds an object or
    array, a wrong kind of value the JSON reader does not flag itself."""
    obs = message.getField("observations")
    suspicious = F.coalesce(F.exists(obs, lambda o: _any_may_hold(o)), F.lit(False)) | \
        F.coalesce(_may_hold_container(message.getField("city")), F.lit(False))

    def precise() -> Column:
        v = F.try_parse_json(F.col(TEXT))
        arr = F.try_variant_get(v, "$.observations", "array<variant>")
        in_obs = F.exists(arr, lambda e: _any_container(e))
        in_city = _is_container(F.try_variant_get(v, "$.city", "variant"))
        return F.coalesce(in_obs, F.lit(False)) | F.coalesce(in_city, F.lit(False))

    return F.when(suspicious, precise()).otherwise(F.lit(False))


def _any_may_hold(o: Column) -> Column:
    cond = F.lit(False)
    for f in TEXT_FIELDS:
        cond = cond | F.coalesce(_may_hold_container(o.getField(f)), F.lit(False))
    return cond


def _any_container(e: Column) -> Column:
    cond = F.lit(False)
    for f in TEXT_FIELDS:
        cond = cond | F.coalesce(_is_container(F.try_variant_get(e, f"$.{f}", "variant")), F.lit(False))
    return cond


def with_held(parsed: DataFrame, names: list[str], message: str = MESSAGE) -> DataFrame:
    """``parsed`` with ``HELD``: which text fields of the first observation, or the city, hold an object or array.

    It is NULL unless the text of one of the wide columns ``names`` looks
    like one, so only then the record is parsed again.  The one-element
    ``explode`` keeps that from being repeated for every column.
    """
    fields = {f: first_observation(message).getField(f) for c in names for f in SOURCE_FIELDS[c] if f in TEXT_FIELDS}
    if "city" in names:
        fields["city"] = F.col(f"{message}.city")
    record = F.try_parse_json(F.col(TEXT))
    at = lambda f: "$.city" if f == "city" else f"$.observations[0].{f}"
    holds = [F.when(_is_container(F.try_variant_get(record, at(f), "variant")), F.lit(f)) for f in fields]
    looks = reduce(Column.__or__, [F.coalesce(_may_hold_container(v), F.lit(False)) for v in fields.values()], F.lit(False))
    held = F.when(looks, F.array_compact(F.array(*holds))) if fields else F.lit(None).cast("array<string>")
    return parsed.withColumn(HELD, F.explode(F.array(held)))


def flat_columns(message: str = MESSAGE, compat: bool = False,
                 columns: list[str] | None = None, held: str | None = HELD) -> list[Column]:
    """Wide columns (all 26 unless ``columns`` names some), in wide order,
    read from a parsed message.

    ``compat`` reproduces the legacy tables, in which heat index and dew
    point are copies of the temperature.  The JSON reader stores an object
    or array found in a text field as its text; such a field is NULL.  The
    column ``held``, as ``with_held`` adds it, tells it from text that only
    looks like one; without it (``held`` None) both are NULL.
    """
    def text(field: str) -> Column:
        value = F.col(f"{message}.city") if field == "city" else first_observation(message).getField(field)
        return _no_container(value) if held is None else F.when(
            F.col(held).isNull() | ~F.array_contains(held, field), value)

    names = [c for c in WIDE_COLUMNS if columns is None or c in columns]
    o = first_observation(message)
    imp = o.getField("imperial")
    temp = imp.getField("temp")
    exprs = {
        "station_id": text("stationID"),
        "obs_time_utc": date_prefix(o.getField("obsTimeUtc")),
        "obs_time_local": text("obsTimeLocal"),
        "neighborhood": text("neighborhood"),
        "software_type": text("softwareType"),
        "solar_radiation": text("solarRadiation"),
        "lon": o.getField("lon"),
        "realtime_frequency": text("realtimeFrequency"),
        "epoch": o.getField("epoch"),
        "lat": o.getField("lat"),
        "uv": text("uv"),
        "windir": F.coalesce(o.getField("windir"), o.getField("winddir")),
        "humidity": o.getField("humidity"),
        "qc_status": o.getField("qcStatus"),
        "temp": temp,
        "heat_index": temp if compat else imp.getField("heatIndex"),
        "city": text("city"),
        "dewpt": temp if compat else imp.getField("dewpt"),
        "wind_chill": imp.getField("windChill"),
        "wind_speed": imp.getField("windSpeed"),
        "wind_gust": imp.getField("windGust"),
        "pressure": imp.getField("pressure"),
        "precip_rate": imp.getField("precipRate"),
        "precip_total": imp.getField("precipTotal"),
        "elev": imp.getField("elev"),
        "country": text("country"),
    }
    return [exprs[name].alias(name) for name in names]


def flatten_records(records: DataFrame, compat: bool = False,
                    keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp"),
                    extra: dict[str, Column] | None = None,
                    columns: list[str] | None = None,
                    extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Records to flat observation rows: ``keep`` columns, then wide columns.

    ``columns`` limits the wide columns (and so the fields parsed); ``extra``
    adds named expressions over the parsed message, whose message fields
    must be listed in ``extra_fields`` (e.g. ``obsTimeUtc`` for the raw UTC
    time text).
    """
    names = [c for c in WIDE_COLUMNS if columns is None or c in columns]
    schema = message_schema(names, compat, extra_fields)
    parsed = with_held(with_message(records, keep_value="value" in keep, schema=schema), names)
    extras = [e.alias(n) for n, e in (extra or {}).items()]
    return parsed.select(*keep, *flat_columns(MESSAGE, compat, names), *extras)


def flat_observations(records: DataFrame, compat: bool = False) -> DataFrame:
    """One flat row per record: identity, broker time and the 26 fields."""
    cols = ["topic", "partition", "offset", "timestamp"]
    flat = flatten_records(records, compat=compat, keep=tuple(cols))
    return flat.select(*cols[:4], *[c for c in WIDE_COLUMNS])


def is_corrupt(text: Column, message: Column) -> Column:
    """Non-empty text that is not a JSON object, or that holds a value of the
    wrong kind for the schema (including an object or array in a text field)."""
    return is_malformed(text, message) | (
        text.isNotNull() & (text != F.lit("")) & holds_container_text(message))


def parse_messages(records: DataFrame) -> DataFrame:
    """Flag malformed records and describe the parsed message shape.

    ``is_corrupt``: non-empty text that is not a JSON object, or a schema
    field holding the wrong kind of value.  ``n_observations`` is the array
    length when ``observations`` is an array.
    """
    parsed = with_message(records)
    n_obs = F.size(F.col(f"{MESSAGE}.observations"))
    n_obs = F.when(F.col(f"{MESSAGE}.observations").isNotNull(), n_obs)
    return parsed.select(
        *RECORD_ID, "timestamp",
        is_corrupt(F.col(TEXT), F.col(MESSAGE)).alias("is_corrupt"),
        n_obs.alias("n_observations"),
        (n_obs > 1).alias("has_second_observation"),
        text_member(F.col(f"{MESSAGE}.city"), "$.city").alias("city"),
    )


def expand_message(records: DataFrame) -> DataFrame:
    """The parsed message as columns: the observation array intact and the city."""
    parsed = with_message(records)
    return parsed.select(*RECORD_ID, "timestamp",
                         F.col(f"{MESSAGE}.observations").alias("observations"),
                         F.col(f"{MESSAGE}.city").alias("city"))


def encode_messages(expanded: DataFrame) -> DataFrame:
    """Serialise expanded messages to JSON text, writing NULL fields as null.

    Parsing the text with the message schema gives back the same
    observations and city; members outside the schema are not carried.
    """
    body = F.struct(F.col("observations").alias("observations"), F.col("city").alias("city"))
    text = F.to_json(body, {"ignoreNullFields": "false"})
    return expanded.select(*[c for c in expanded.columns if c not in ("observations", "city")],
                           text.alias(TEXT))


def is_object(text: Column, message: Column) -> Column:
    """True when the text is one complete JSON object.

    A cleanly parsed message is one; only records the parse flagged (bad
    text or a mistyped field) need the separate object test.
    """
    from stationflow.functions.json import is_json_object

    clean = message.isNotNull() & message.getField("_corrupt_record").isNull()
    return F.when(clean, F.lit(True)).otherwise(is_json_object(text))


def message_checks(records: DataFrame, with_flat: bool = False) -> DataFrame:
    """Per record: empty, object, corrupt and observation-shape flags, with
    the identity, broker time, value bytes and the key fields; with
    ``with_flat`` also the 26 wide columns, from the same parse."""
    parsed = with_message(records, keep_value=True)
    if with_flat:
        parsed = with_held(parsed, WIDE_COLUMNS)
    text, msg = F.col(TEXT), F.col(MESSAGE)
    obs = msg.getField("observations")
    n_obs = F.when(obs.isNotNull(), F.size(obs))
    first = F.get(obs, 0)
    empty = F.col("value").isNull() | (F.length(F.col("value")) == 0)
    flat = [c.alias(f"flat_{n}") for c, n in zip(flat_columns(MESSAGE), WIDE_COLUMNS)] if with_flat else []
    return parsed.select(
        *RECORD_ID, "timestamp", "value", *flat,
        empty.alias("is_empty"),
        (~empty & is_object(text, msg)).alias("is_object"),
        is_corrupt(text, msg).alias("is_corrupt"),
        n_obs.alias("n_observations"),
        first.isNull().alias("no_observation"),
        first.getField("stationID").alias("station_id"),
        first.getField("epoch").alias("epoch"))


def message_outcome_counts(records: DataFrame) -> DataFrame:
    """Per topic: records, empty, corrupt, non-object, without observation,
    with extra observations, and distinct payloads."""
    checks = message_checks(records)
    c = F.col
    return checks.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(c("is_empty"), 1)).alias("n_empty"),
        F.count(F.when(c("is_corrupt"), 1)).alias("n_corrupt"),
        F.count(F.when(~c("is_empty") & ~c("is_object"), 1)).alias("n_not_object"),
        F.count(F.when(c("is_object") & c("no_observation"), 1)).alias("n_without_observation"),
        F.count(F.when(c("n_observations") > 1, 1)).alias("n_multi_observation"),
        # Digests stand for the payloads, which would otherwise cross the shuffle.
        F.countDistinct(F.sha2("value", 256)).alias("n_distinct_values"))


def quarantine_reason(checks: DataFrame) -> Column:
    """The first reason a record cannot be used, NULL for usable records."""
    c = F.col
    return (F.when(c("is_empty"), F.lit("empty"))
            .when(~c("is_object"), F.lit("not_object"))
            .when(c("is_corrupt"), F.lit("malformed"))
            .when(c("no_observation"), F.lit("no_observation"))
            .when(c("station_id").isNull(), F.lit("no_station"))
            .when(c("epoch").isNull(), F.lit("no_time")))


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be used as observations, with the reason."""
    checks = message_checks(records)
    rows = checks.select(*RECORD_ID, "timestamp", quarantine_reason(checks).alias("reason"), "value")
    return rows.where(F.col("reason").isNotNull())


QUARANTINE, CLEAN = "quarantine", "clean"


def split_records(records: DataFrame) -> DataFrame:
    """Every record once, marked ``kind`` quarantine (with its reason and
    bytes) or clean (with its flat observation columns), from one parse.

    Written with ``partitionBy("kind")`` this fills both tables in one pass;
    each reads back by pruning to its partition.
    """
    checks = message_checks(records, with_flat=True)
    reason = quarantine_reason(checks)
    bad = reason.isNotNull()
    return checks.select(
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(CLEAN)).alias("kind"),
        *RECORD_ID, "timestamp", reason.alias("reason"),
        F.when(bad, F.col("value")).alias("value"),
        *[F.when(~bad, F.col(f"flat_{c}")).alias(c) for c in WIDE_COLUMNS])
