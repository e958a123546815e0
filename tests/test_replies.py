import datetime
import json
import os

import pyarrow.parquet as pq
import pytest


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_city_names_trailing_white_space(spark):
    # Made-up name lines.
    lines = spark.createDataFrame([(1, "Oslo  \t"), (2, " Lund "), (3, ""), (4, "A b　")], "line_no long, value string")
    from stationflow.operators.names import clean_names
    got = [r.name for r in clean_names(lines).orderBy("line_no").collect()]
    assert got == ["Oslo", " Lund", "", "A b"]


def test_attach_address_replaces_or_appends_city(spark):
    import datetime

    from stationflow.operators.responses import attach_address, successful_responses
    # Made-up bodies: no city, a city to replace, repeated member names, an empty object.
    bodies = ['{"observations": [{"stationID": "S", "lat": 1.50}]}', '{"city": "old", "x": 1}',
              '{"city": "a", "city": "b", "y": [1, 2]}', '{}', '  {"z": "q\\\\"}\r\n\t ']
    ts = datetime.datetime(2024, 1, 1)
    rows = [(i, "S", f'Addr "{i}", X', ts, 200, None, b) for i, b in enumerate(bodies)]
    rows.append((9, "S", None, ts, 200, None, '{"k": 1}'))
    polls = spark.createDataFrame(rows, "request_id long, station_id string, address string, "
                                        "requested_at timestamp, status int, error string, body string")
    out = {r.request_id: json.loads(r.message) for r in attach_address(successful_responses(polls)).collect()}
    assert out[0] == {"observations": [{"stationID": "S", "lat": 1.5}], "city": 'Addr "0", X'}
    assert out[1] == {"city": 'Addr "1", X', "x": 1}
    assert out[2]["city"] == 'Addr "2", X' and out[2]["y"] == [1, 2]
    assert out[3] == {"city": 'Addr "3", X'}
    assert out[4] == {"z": "q\\", "city": 'Addr "4", X'}
    assert out[9] == {"k": 1, "city": None}
