"""Plain-Python statements of what the jobs compute, for row-by-row checks.

They read small tables whole and are only meant for tests.
"""

from __future__ import annotations

import datetime
import json
import math
import struct

WIDE = ["station_id", "obs_time_utc", "obs_time_local", "neighborhood", "software_type",
        "solar_radiation", "lon", "realtime_frequency", "epoch", "lat", "uv", "windir",
        "humidity", "qc_status", "temp", "heat_index", "city", "dewpt", "wind_chill",
        "wind_speed", "wind_gust", "pressure", "precip_rate", "precip_total", "elev", "country"]
_IMPERIAL = {"temp": "temp", "heat_index": "heatIndex", "dewpt": "dewpt", "wind_chill": "windChill",
             "wind_speed": "windSpeed", "wind_gust": "windGust", "pressure": "pressure",
             "precip_rate": "precipRate", "precip_total": "precipTotal", "elev": "elev"}


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def as_float(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return f32(float(v))
    return {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}.get(v)


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return json.dumps(v)
    return None


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def date10(s):
    if s is None:
        return None
    try:
        return datetime.date.fromisoformat(s[:10])
    except ValueError:
        return None


def flat_row(value: bytes | None, compat: bool = False) -> dict:
    out = dict.fromkeys(WIDE)
    if value is None:
        return out
    try:
        d = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return out
    if not isinstance(d, dict):
        return out
    out["city"] = as_text(d.get("city"))
    obs = d.get("observations")
    o = obs[0] if isinstance(obs, list) and obs and isinstance(obs[0], dict) else None
    if o is None:
        return out
    imp = o.get("imperial") if isinstance(o.get("imperial"), dict) else {}
    out.update(
        station_id=as_text(o.get("stationID")), obs_time_utc=date10(as_text(o.get("obsTimeUtc"))),
        obs_time_local=as_text(o.get("obsTimeLocal")), neighborhood=as_text(o.get("neighborhood")),
        software_type=as_text(o.get("softwareType")), solar_radiation=as_text(o.get("solarRadiation")),
        lon=as_float(o.get("lon")), realtime_frequency=as_text(o.get("realtimeFrequency")),
        epoch=as_int(o.get("epoch")), lat=as_float(o.get("lat")), uv=as_text(o.get("uv")),
        humidity=as_float(o.get("humidity")), qc_status=as_int(o.get("qcStatus")),
        country=as_text(o.get("country")))
    w = as_float(o.get("windir"))
    out["windir"] = w if w is not None else as_float(o.get("winddir"))
    for col, key in _IMPERIAL.items():
        out[col] = as_float(imp.get(key))
    if compat:
        out["heat_index"] = out["dewpt"] = out["temp"]
    return out


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def runs(times: list[int], gap: int) -> list[tuple[int, int, int]]:
    """Sorted distinct times cut where the gap exceeds ``gap``: (start, end, n)."""
    out = []
    for t in sorted(set(times)):
        if out and t - out[-1][1] <= gap:
            s, _, n = out[-1]
            out[-1] = (s, t, n + 1)
        else:
            out.append((t, t, 1))
    return out


_TEXT = {"stationID", "obsTimeUtc", "obsTimeLocal", "neighborhood", "softwareType", "country",
         "solarRadiation", "realtimeFrequency", "uv"}
_FLOAT = {"lon", "lat", "windir", "winddir", "humidity"}
_INT = {"epoch", "qcStatus"}
_SPECIAL = {"NaN", "Infinity", "-Infinity"}


def _bad_number(v, integral=False):
    if v is None:
        return False
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return True
    if isinstance(v, str):
        return integral or v not in _SPECIAL
    if integral:
        return not isinstance(v, int)
    return False


def message_shape(value: bytes | None) -> dict:
    """is_empty, is_object, is_corrupt, n_observations, first observation."""
    out = {"is_empty": value is None or len(value) == 0, "is_object": False, "is_corrupt": False,
           "n_observations": None, "first": None}
    if out["is_empty"]:
        return out
    try:
        d = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        out["is_corrupt"] = True
        return out
    if not isinstance(d, dict):
        out["is_corrupt"] = True
        return out
    out["is_object"] = True
    bad = isinstance(d.get("city"), (dict, list))
    obs = d.get("observations")
    if obs is not None and not isinstance(obs, list):
        bad = True
    if isinstance(obs, list):
        out["n_observations"] = len(obs)
        out["first"] = obs[0] if obs and isinstance(obs[0], dict) else None
        for o in obs:
            if o is None:
                continue
            if not isinstance(o, dict):
                bad = True
                continue
            for k, v in o.items():
                if k in _TEXT and isinstance(v, (dict, list)):
                    bad = True
                elif k in _FLOAT and _bad_number(v):
                    bad = True
                elif k in _INT and _bad_number(v, integral=True):
                    bad = True
                elif k == "imperial" and v is not None:
                    if not isinstance(v, dict):
                        bad = True
                    else:
                        bad = bad or any(_bad_number(x) for x in v.values())
    out["is_corrupt"] = bad
    return out
