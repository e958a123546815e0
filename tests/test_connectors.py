"""What is asked of connectors that are not installed here, by stand-ins that record it."""
from types import SimpleNamespace

from stationflow.sinks.broker import publish, publish_stream
from stationflow.sinks.documents import stream_to_documents_native
from stationflow.sources.broker import read_topic, read_topic_batch


class Recorder:
    """Takes the calls of a reader or writer and keeps their settings."""

    def __init__(self):
        self.settings = {}

    def option(self, key, value):
        self.settings[key] = value
        return self

    def options(self, **more):
        self.settings.update(more)
        return self

    def format(self, name):
        return self.option("format", name)

    def queryName(self, name):
        return self.option("queryName", name)

    def trigger(self, **how):
        return self.option("trigger", how)

    def load(self):
        return self.settings

    save = start = load


class Rows:
    """A frame that only hands out its writer and notes the columns selected."""

    def __init__(self):
        self.write = self.writeStream = Recorder()

    def select(self, *columns):
        self.columns = len(columns)
        return self


def test_topics_are_read_from_the_first_offset():
    got = read_topic(SimpleNamespace(readStream=Recorder()), "host:9092", ["a", "b"], max_offsets_per_trigger=5, failOnDataLoss="false")
    assert got == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "a,b", "startingOffsets": "earliest",
                   "maxOffsetsPerTrigger": "5", "failOnDataLoss": "false"}
    got = read_topic_batch(SimpleNamespace(read=Recorder()), "host:9092", "a")
    assert got["endingOffsets"] == "latest" and got["startingOffsets"] == "earliest"


def test_records_are_published_unkeyed(spark):
    rows = Rows()
    publish(rows, "host:9092", "weather")
    assert rows.columns == 1 and rows.write.settings == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "topic": "weather"}
    rows = Rows()
    publish_stream(rows, "host:9092", "/shared/checkpoint")
    assert rows.columns == 2 and rows.write.settings["checkpointLocation"] == "/shared/checkpoint" and "topic" not in rows.write.settings


def test_native_document_stream():
    rows = Rows()
    stream_to_documents_native(rows, "/shared/checkpoint", "weather", {"continuous": "10 seconds"}, database="d")
    assert rows.write.settings == {"format": "mongodb", "queryName": "weather", "checkpointLocation": "/shared/checkpoint",
                                   "database": "d", "trigger": {"continuous": "10 seconds"}}
