import os
import tempfile

import pytest

from stationflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stationflow-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="sf-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables")
    return path


def records_frame(spark, values, topic="temperature", start_ts=1_704_067_200):
    """Broker records built from byte payloads, offsets in order."""
    import datetime

    rows = []
    for i, v in enumerate(values):
        ts = datetime.datetime.fromtimestamp(start_ts + i, tz=datetime.timezone.utc)
        rows.append((topic, 0, i, ts, None, v))
    from stationflow.schemas import BROKER_RECORD

    return spark.createDataFrame(rows, BROKER_RECORD)
