"""A plain-Python decoder of message bodies, used as a brute-force check of the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = [
    "timestamp",
    "server_id",
    "server_name",
    "server_type",
    "location",
    "cpu_usage",
    "memory_usage",
    "disk_io",
    "network_in",
    "network_out",
]
MEASURES = FIELDS[5:]
IDENTITY = FIELDS[1:5]
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


class Number(float):
    """A JSON number that remembers its spelling."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _constant(name):
    return {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}[name]


def decode(data: bytes):
    """Return (fields, None) for a decodable body, else (None, reason)."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None, "utf8"
    if text.strip() == "":
        return None, "empty"
    try:
        obj, _ = json.JSONDecoder(parse_constant=_constant, parse_float=Number, parse_int=Number).raw_decode(text.lstrip())
    except ValueError:
        return None, "json"
    if not isinstance(obj, dict):
        return None, "json"
    if set(obj) - set(FIELDS):
        return None, "key"
    out = {}
    for name in MEASURES:
        v = obj.get(name)
        if v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
            out[name] = None if v is None else float(v)
        elif v == "NaN":
            out[name] = math.nan
        else:
            return None, "measure"
    for name in IDENTITY:
        v = obj.get(name)
        if v is not None and not isinstance(v, (str, Number)):
            return None, "identity"
        out[name] = v.text if isinstance(v, Number) else v
    ts = obj.get("timestamp")
    if ts is None:
        out["timestamp"] = None
    else:
        m = ISO.match(ts) if isinstance(ts, str) else None
        if not m:
            return None, "timestamp"
        try:
            base = dt.datetime.fromisoformat(m.group(1))
        except ValueError:
            return None, "timestamp"
        frac = m.group(2) or ""
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        value = base.replace(microsecond=micros)
        zone = m.group(3)
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        out["timestamp"] = value
    return out, None
