"""Alarms for stations that send nothing new, kept up to date by a stream."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationflow.operators.messages import flatten_records

_STATE = "epochs binary, heard binary, edge long, closed binary"
_SILENCES = "station_id string, last_heard long, next_heard long, clock long"
_NEVER = -(1 << 63)


def silences(heard: np.ndarray, quiet: int) -> np.ndarray:
    """Pairs of times between which nothing was heard for more than ``quiet``."""
    line = np.sort(heard)
    ends = np.flatnonzero(np.diff(line) > quiet)
    return np.stack([line[ends], line[ends + 1]], axis=1)


def _listen(quiet: int, remember: int):
    """The state function of a station: takes its messages, gives all its silences and when it was last heard."""
    def listen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        epochs, heard, edge, closed = state.get if state.exists else (b"", b"", _NEVER, b"")
        epochs, heard, closed = (np.frombuffer(b, np.int64) for b in (epochs, heard, closed))
        clock = _NEVER
        for batch in batches:
            clock = max(clock, int(batch["heard"].max()))
            new = batch[batch["epoch"].notna()] if key[0] is not None else batch[:0]
            epochs = np.concatenate([epochs, new["epoch"].to_numpy(np.int64)])
            heard = np.concatenate([heard, new["heard"].to_numpy(np.int64)])
            # An observation is heard when it first arrives.
            order = np.lexsort((heard, epochs))
            epochs, first = np.unique(epochs[order], return_index=True)
            heard = heard[order][first]
        if len(heard):
            # What lies far back is forgotten, but for its silences and its end.
            old = heard < heard.max() - remember
            if old.any():
                past = np.append(heard[old], edge) if edge != _NEVER else heard[old]
                closed, edge = np.append(closed, silences(past, quiet).ravel()), int(past.max())
                epochs, heard = epochs[~old], heard[~old]
            state.update((epochs.tobytes(), heard.tobytes(), edge, closed.tobytes()))
            line = np.append(heard, edge) if edge != _NEVER else heard
            pairs = np.concatenate([closed.reshape(-1, 2), silences(line, quiet)])
        else:
            pairs = np.zeros((0, 2), np.int64)
        last = [int(heard.max())] if len(heard) else [None]
        yield pd.DataFrame({"station_id": key[0], "last_heard": pd.array([*pairs[:, 0].tolist(), *last], "Int64"),
                            "next_heard": pd.array([*pairs[:, 1].tolist(), None], "Int64"), "clock": clock})

    return listen


class SilenceTable:
    """Each station's silences and when it was last heard, written whole by each batch.

    Batches write to two folders in turn, so the table before stays until
    the next one is complete, a repeated batch writes the same once more,
    and the disk holds two copies at most.  A row without a station has the
    latest broker time.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def _read(self, spark: SparkSession, side: int) -> DataFrame | None:
        try:
            return spark.read.parquet(os.path.join(self.path, f"side={side}"))
        except AnalysisException:
            return None

    def merge(self, changed: DataFrame, batch_id: int) -> None:
        """Puts in the rows of all stations that a batch heard."""
        spark = changed.sparkSession
        rows = changed.where("station_id is not null").select("station_id", "last_heard", "next_heard")
        clock = changed.agg(F.max("clock").alias("last_heard"))
        before = self._read(spark, (batch_id + 1) % 2)
        if before is not None:
            rows = rows.unionByName(before.where("station_id is not null").drop("batch").join(
                rows.select("station_id").distinct(), "station_id", "left_anti"))
            clock = clock.unionByName(before.where("station_id is null").select("last_heard")).agg(F.max("last_heard").alias("last_heard"))
        every = rows.unionByName(clock, allowMissingColumns=True).withColumn("batch", F.lit(batch_id).cast("long"))
        every.write.mode("overwrite").parquet(os.path.join(self.path, f"side={batch_id % 2}"))

    def alarms(self, spark: SparkSession, quiet_s: int) -> DataFrame:
        """``station_id, last_heard, opened, closed`` as of the latest broker time; ``closed`` is NULL while it lasts."""
        sides = {s.agg(F.max("batch")).first()[0]: s for s in map(lambda n: self._read(spark, n), (0, 1)) if s is not None}
        if not sides:
            return spark.createDataFrame([], "station_id string, last_heard timestamp, opened timestamp, closed timestamp")
        rows, quiet = sides[max(sides)], quiet_s * 1_000_000
        clock = rows.where("station_id is null").agg(F.max("last_heard")).first()[0]
        over = rows.where("station_id is not null").where(
            F.coalesce("next_heard", F.lit(clock)) - F.col("last_heard") > quiet)
        return over.select("station_id", F.timestamp_micros("last_heard").alias("last_heard"),
                           F.timestamp_micros(F.col("last_heard") + quiet).alias("opened"),
                           F.timestamp_micros("next_heard").alias("closed"))


def silence_alarms(records: DataFrame, table: SilenceTable, checkpoint: str, quiet_s: int = 86_400,
                   remember_s: int = 100 * 86_400, trigger: dict | None = None) -> StreamingQuery:
    """Stream records into a table of silences longer than ``quiet_s`` seconds of broker time.

    A station is heard when an observation first arrives, however old it is;
    repeats within ``remember_s`` seconds are no news.  The state of a
    station holds when each of its observations of that time first arrived,
    so the order of records and their division into batches do not matter.
    Alarms of stations that stay silent follow from the latest broker time
    of all records, usable or not, and need no message of their own.
    """
    flat = flatten_records(records, keep=("timestamp",), columns=["station_id", "epoch"])
    news = flat.select(F.when(F.col("epoch").isNotNull(), F.col("station_id")).alias("station_id"), "epoch",
                       F.unix_micros("timestamp").alias("heard"))
    listened = news.groupBy("station_id").applyInPandasWithState(
        _listen(quiet_s * 1_000_000, remember_s * 1_000_000), _SILENCES, _STATE, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.merge(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (listened.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).queryName("silence_alarms"))
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


# Tasks receive this module's helpers by value, so executors can run them
# without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
