"""Live calls to the observation and location-search services.

Each target row becomes one HTTP GET made inside a task (``mapInPandas``),
so calls spread over the cluster; the result columns ``status``, ``body``
and ``error`` match the recorded reply tables.  A failed call only marks
its own row.  Calls are side effects: every action over the result calls
again, so persist or write the result once before using it twice.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HttpTransport:
    """GET with a timeout, a bounded retry on transport errors and a pause
    between calls of one task (a per-task rate limit)."""

    timeout_s: float = 10.0
    retries: int = 2
    pause_s: float = 0.0
    headers: dict[str, str] = field(default_factory=dict)

    def get(self, url: str, params: dict[str, str]) -> tuple[int | None, str | None, str | None]:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        last_error = None
        for attempt in range(self.retries + 1):
            try:
                req = urllib.request.Request(full, headers=self.headers)
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    body = resp.read().decode("utf-8", "replace")
                    return resp.status, body or None, None
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", "replace") if err.fp else None
                return err.code, body or None, None
            except Exception as err:
                last_error = f"{type(err).__name__}: {err}"
                if attempt < self.retries:
                    time.sleep(min(2 ** attempt, 8))
            finally:
                if self.pause_s:
                    time.sleep(self.pause_s)
        return None, None, last_error


_RESULT = "status int, body string, error string"


#: Tasks that share the calls of one sweep, however few files its targets came from.
CALL_TASKS = 64


def _call_all(df: DataFrame, url: str | None, make_params, transport: HttpTransport,
              partitions: int, keep: list[str]) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    schema = f"{schema}, requested_at timestamp, {_RESULT}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {c: [] for c in keep}
            out.update(requested_at=[], status=[], body=[], error=[])
            for row in batch.itertuples(index=False):
                values = dict(zip(batch.columns, row))
                out["requested_at"].append(pd.Timestamp.now(tz="UTC"))
                if not url:
                    status, body, error = None, None, "no service endpoint configured"
                else:
                    status, body, error = transport.get(url, make_params(values))
                for c in keep:
                    out[c].append(values[c])
                out["status"].append(status)
                out["body"].append(body)
                out["error"].append(error)
            frame = pd.DataFrame(out)
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return df.select(*keep).repartition(partitions).mapInPandas(run, schema)


def fetch_observations(stations: DataFrame, url: str | None, api_key: str | None = None,
                       transport: HttpTransport | None = None, partitions: int = CALL_TASKS) -> DataFrame:
    """One current-observation request per catalog row (``pwsId``, ``address``)."""
    targets = stations.select(F.col("pwsId").alias("station_id"), "address")

    def params(row):
        p = {"stationId": row["station_id"], "format": "json", "units": "e"}
        if api_key:
            p["apiKey"] = api_key
        return p

    return _call_all(targets, url, params, transport or HttpTransport(), partitions,
                     ["station_id", "address"])


def search_locations(names: DataFrame, url: str | None, api_key: str | None = None,
                     transport: HttpTransport | None = None, partitions: int = CALL_TASKS) -> DataFrame:
    """One location search per name (``line_no``, ``name``)."""
    rows = names.select("line_no", F.col("name").alias("query"))

    def params(row):
        p = {"query": row["query"], "language": "en-US", "format": "json"}
        if api_key:
            p["apiKey"] = api_key
        return p

    return _call_all(rows, url, params, transport or HttpTransport(), partitions, ["line_no", "query"])


# Tasks receive this module's helpers by value, so executors can run them
# without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
