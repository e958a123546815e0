"""Fixed schemas of the records, messages and tables handled here.

Every field is nullable: the feeds are dirty and a missing value must never
fail a job.  Parsing always uses these explicit schemas, never inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Column the JSON parser fills with the raw text of a malformed record.
CORRUPT_COLUMN = "_corrupt_record"

#: Measurements in imperial units: °F, mph, inHg, inches and feet.
IMPERIAL_FIELDS = ["temp", "heatIndex", "dewpt", "windChill", "windSpeed",
                   "windGust", "pressure", "precipRate", "precipTotal", "elev"]

IMPERIAL = T.StructType([T.StructField(name, T.FloatType()) for name in IMPERIAL_FIELDS])

#: One observation as the current-observation service returns it.  Wind
#: direction arrives under ``windir`` or ``winddir``; both are read.
OBSERVATION = T.StructType([
    T.StructField("stationID", T.StringType()),
    T.StructField("obsTimeUtc", T.StringType()),
    T.StructField("obsTimeLocal", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("softwareType", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("solarRadiation", T.StringType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("realtimeFrequency", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("uv", T.StringType()),
    T.StructField("windir", T.FloatType()),
    T.StructField("winddir", T.FloatType()),
    T.StructField("humidity", T.FloatType()),
    T.StructField("qcStatus", T.IntegerType()),
    T.StructField("imperial", IMPERIAL),
])

#: A tagged message: the observations and the polled station's address.
MESSAGE = T.StructType([
    T.StructField("observations", T.ArrayType(OBSERVATION)),
    T.StructField("city", T.StringType()),
])

#: MESSAGE plus the column that flags malformed text.
MESSAGE_WITH_CORRUPT = T.StructType(
    MESSAGE.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

#: A broker record, as the Kafka source delivers it.
BROKER_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

RECORD_ID = ["topic", "partition", "offset"]

#: The station catalog in its fixed column order.
STATION_CATALOG = T.StructType([
    T.StructField("pwsId", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("locId", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
])

CATALOG_COLUMNS = [f.name for f in STATION_CATALOG.fields]

#: The location search reply: eight parallel arrays, one slot per candidate.
LOCATION_FIELDS = [
    ("pwsId", T.StringType()), ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()), ("countryCode", T.StringType()),
    ("country", T.StringType()), ("locId", T.StringType()),
    ("address", T.StringType()), ("city", T.StringType()),
]

#: A recorded or live service call: what was asked and what came back.
CALL_RESULT = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def wide_schema() -> T.StructType:
    """Types of the 26 wide columns, in wide order."""
    types = {
        "obs_time_utc": T.DateType(), "lon": T.FloatType(), "epoch": T.LongType(),
        "lat": T.FloatType(), "windir": T.FloatType(), "humidity": T.FloatType(),
        "qc_status": T.IntegerType(), "temp": T.FloatType(), "heat_index": T.FloatType(),
        "dewpt": T.FloatType(), "wind_chill": T.FloatType(), "wind_speed": T.FloatType(),
        "wind_gust": T.FloatType(), "pressure": T.FloatType(), "precip_rate": T.FloatType(),
        "precip_total": T.FloatType(), "elev": T.FloatType(),
    }
    from stationflow.operators.messages import WIDE_COLUMNS

    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in WIDE_COLUMNS])
