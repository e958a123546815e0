"""Recorded or live service replies: classification, bodies and candidates.

A reply row carries ``status`` (NULL when the request raised), ``error``
and ``body``.  Bodies are JSON text and are parsed with Catalyst's JSON
reader; nothing here leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.json import is_json_object
from stationflow.schemas import LOCATION_FIELDS

DATA, NO_CONTENT, FAILURE, TRANSPORT_ERROR = "data", "no_content", "failure", "transport_error"


def outcome(status: Column) -> Column:
    """data (200), no_content (204), failure (other status) or transport_error."""
    return (F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
            .when(status == 200, F.lit(DATA))
            .when(status == 204, F.lit(NO_CONTENT))
            .otherwise(F.lit(FAILURE)))


def body_is_object(body: Column) -> Column:
    """True when the body is one complete JSON object."""
    return is_json_object(body)


def classify_responses(replies: DataFrame, keys: tuple[str, ...] = ("request_id", "station_id")) -> DataFrame:
    """Every reply with its outcome; status and error copied unchanged."""
    return replies.select(*keys, "status", "error", outcome(F.col("status")).alias("outcome"))


def successful_responses(replies: DataFrame) -> DataFrame:
    """Replies with status 200 whose body is a JSON object."""
    return replies.where((F.col("status") == 200) & body_is_object(F.col("body")))


def attach_address(successful: DataFrame) -> DataFrame:
    """The reply body with member ``city`` set to the polled address.

    Polls are tagged row by row, never by a join on station id, so an id
    polled under two addresses gives two messages.  A body without a
    ``city`` member (the usual case) gets one spliced in before its closing
    brace, so every other member keeps its exact text.  A body that has one
    is rebuilt with its members read generically and ``city`` replaced; if
    its member names repeat, the new ``city`` is appended last, which JSON
    readers take as the member's value.  A NULL address gives JSON null.
    """
    body = F.col("body")
    keys = F.json_object_keys(body)
    city_json = F.to_json(F.array(F.col("address")))
    value = F.substring(city_json, F.lit(2), F.length(city_json) - F.lit(2))
    # JSON white space after the closing brace.
    trimmed = F.rtrim(body, F.lit(" \t\r\n"))
    head = F.substring(trimmed, F.lit(1), F.length(trimmed) - F.lit(1))
    member = F.concat(F.lit('"city": '), value)
    spliced = F.when(F.size(keys) == 0, F.concat(F.lit("{"), member, F.lit("}"))).otherwise(
        F.concat(head, F.lit(", "), member, F.lit("}")))
    repeated = F.size(keys) != F.size(F.array_distinct(keys))
    members = F.from_json(body, "map<string,variant>")
    city = F.from_json(F.to_json(F.create_map(F.lit("city"), F.col("address"))), "map<string,variant>")
    rebuilt = F.to_json(F.map_concat(F.map_filter(members, lambda k, v: k != F.lit("city")), city))
    message = F.when(F.array_contains(keys, "city") & ~repeated, rebuilt).otherwise(spliced)
    return successful.select("request_id", "station_id", F.col("address").alias("city"),
                             message.alias("message"))


def latest_reports(successful: DataFrame) -> DataFrame:
    """Per station, its latest reply whose first observation is present.

    Latest is the greatest (requested_at, request_id); the maximum is a
    built-in aggregate, so a station polled very often is reduced in each
    task before the shuffle.
    """
    from stationflow.operators.messages import message_schema

    schema = message_schema(["temp", "humidity", "wind_speed"], extra_fields=("obsTimeUtc",))
    o = F.get(F.from_json(F.col("body"), schema).getField("observations"), 0)
    rows = successful.select(
        "station_id", "requested_at", "request_id",
        F.explode(F.array(o)).alias("o"))
    rows = rows.where(F.col("o").isNotNull())
    best = F.max(F.struct(
        "requested_at", "request_id",
        F.col("o.obsTimeUtc").alias("obs_time_utc"), F.col("o.imperial.temp").alias("temp"),
        F.col("o.humidity").alias("humidity"), F.col("o.imperial.windSpeed").alias("wind_speed")))
    out = rows.groupBy("station_id").agg(best.alias("r"))
    return out.select("station_id", "r.requested_at", "r.obs_time_utc", "r.temp", "r.humidity",
                      "r.wind_speed")


def _reader(kind: str) -> Callable[[Column], Column]:
    """Reads a JSON value as text or number; NULL if it is not of that kind."""
    kinds = "^STRING" if kind == "string" else "^(BIGINT|DOUBLE|FLOAT|DECIMAL)"
    return lambda value: F.when(F.schema_of_variant(value).rlike(kinds), F.try_variant_get(value, "$", kind))


def search_candidates(searches: DataFrame) -> DataFrame:
    """One row per candidate of each successful search reply.

    The eight parallel arrays are aligned by index; a shorter or missing
    array gives NULL in the slots it lacks.  Elements are read one by one,
    so one of the wrong kind leaves only its own slot NULL.
    """
    ok = successful_responses(searches)
    members = ", ".join(f"{name}: variant" for name, _ in LOCATION_FIELDS)
    reply = F.from_json(F.col("body"), f"location struct<{members}>")
    parsed = ok.select("request_id", "query", F.explode(F.array(reply)).alias("r")).where("r.location is not null")
    arrays = [F.coalesce(F.transform(F.try_variant_get(F.col(f"r.location.{name}"), "$", "array<variant>"),
                                     _reader(dtype.simpleString())),
                         F.array().cast(f"array<{dtype.simpleString()}>")).alias(name) for name, dtype in LOCATION_FIELDS]
    zipped = F.arrays_zip(*arrays)
    out = parsed.select("request_id", "query", F.posexplode(zipped).alias("position", "c"))
    return out.select("request_id", "query", F.col("position").cast("int").alias("position"),
                      *[F.col(f"c.{name}").alias(name) for name, _ in LOCATION_FIELDS])


def match_city(candidates: DataFrame) -> DataFrame:
    """Candidates whose city equals the searched name exactly: same code
    points, so case, accents, white space and Unicode form all count."""
    return candidates.where(F.col("city") == F.col("query"))


def with_station_id(candidates: DataFrame) -> DataFrame:
    """Candidates that carry a station id; no deduplication."""
    return candidates.where(F.col("pwsId").isNotNull())


def exact_city_matches(candidates: DataFrame) -> DataFrame:
    """Candidates whose city equals the query exactly and that carry an id."""
    return with_station_id(match_city(candidates))


def failed_lookups(searches: DataFrame) -> DataFrame:
    """Searches that raised (no status, an error text), for a later retry."""
    failed = searches.where(F.col("status").isNull() & F.col("error").isNotNull())
    return failed.select("request_id", F.col("query").alias("name"))


def search_outcome_counts(searches: DataFrame) -> DataFrame:
    """Searches by outcome with candidates found and exact matches kept."""
    candidates = search_candidates(searches)
    per_request = candidates.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_c"),
        F.count(F.when((F.col("city") == F.col("query")) & F.col("pwsId").isNotNull(), 1)).alias("n_m"))
    rows = searches.select("request_id", "query", outcome(F.col("status")).alias("outcome"))
    rows = rows.join(per_request, "request_id", "left")
    return rows.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("query").alias("n_distinct_queries"),
        F.coalesce(F.sum("n_c"), F.lit(0)).cast("long").alias("n_candidates"),
        F.coalesce(F.sum("n_m"), F.lit(0)).cast("long").alias("n_matches"))
