"""Weather alerts kept up to date by a stream, whatever order observations arrive in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.alerts import DEFAULT_RULES, AlertRule, day_runs, join_days, rule_readings
from stationflow.operators.messages import WIDE_COLUMNS, flatten_records
from stationflow.sinks.sliced import SlicedTable, day_slice

_ARRIVAL = ("timestamp", "topic", "partition", "offset")


def _earliest(rows: DataFrame) -> DataFrame:
    """Each station observation once: its earliest arrival."""
    rest = [*_ARRIVAL, *[c for c in rows.columns if c not in ("slice", "station_id", "epoch", *_ARRIVAL)]]
    return rows.groupBy("slice", "station_id", "epoch").agg(F.min(F.struct(*rest)).alias("r")).select("slice", "station_id", "epoch", "r.*")


class AlertTables:
    """Under ``path``, the readings of each day and the runs that they form, in danger or not."""

    def __init__(self, path: str, rules: tuple[AlertRule, ...] = DEFAULT_RULES) -> None:
        self.rules, self.columns = rules, [c for c in WIDE_COLUMNS if c in {r.reading for r in rules}]
        self.readings = SlicedTable(os.path.join(path, "readings"), ", ".join([
            "station_id string, epoch long, timestamp timestamp, topic string, partition int, offset long", *[f"{c} float" for c in self.columns]]), _earliest)
        self.runs = SlicedTable(os.path.join(path, "runs"), "station_id string, rule string, met boolean, started long, n_obs long, level float",
                                lambda runs: runs)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts so far; puts in order the few runs of each station and day."""
        return join_days(self.runs.current(spark).drop("slice"), self.rules)


def weather_alerts(records: DataFrame, tables: AlertTables, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream observations into tables of alerts.

    A batch merges its observations into their days and works out the runs
    of those days again; other days stay.  No observation is too late, and
    repeats change nothing.
    """
    flat = flatten_records(records, keep=_ARRIVAL, columns=["station_id", "epoch", *tables.columns])
    rows = flat.where(F.col("station_id").isNotNull() & F.col("epoch").isNotNull()).withColumn("slice", day_slice(F.col("epoch")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.readings.put(_earliest(batch), batch_id)
            # Also those that an earlier attempt at this batch wrote.
            days = {r.slice for r in batch.select("slice").distinct().collect()}
            if days:
                stored = tables.readings.current(batch.sparkSession, days)
                runs = day_runs(rule_readings(stored, tables.rules)).withColumn("slice", day_slice(F.col("started")))
                tables.runs.put(runs, batch_id, replace=True)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName("weather_alerts")
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
