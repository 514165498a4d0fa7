"""Plain-Python reading of landed envelopes, used as a brute-force check of the Spark jobs."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
TIME_TEXT = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$")


def records(base_dir, topic):
    """Distinct records of a topic as dicts (first copy of each record id)."""
    rows = pq.read_table(os.path.join(base_dir, "envelopes.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if r["topic"] == topic:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def text(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def obj(b):
    t = text(b)
    if t is None or not t.lstrip().startswith("{"):
        return None
    try:
        v = json.loads(t)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def event_time(s):
    if not isinstance(s, str) or not TIME_TEXT.match(s):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def user_events(base_dir):
    """Decoded user events: (partition, offset) -> dict of typed fields."""
    out = {}
    for r in records(base_dir, "user_events"):
        v = obj(r["value"])
        if v is None:
            continue
        uid = v.get("userId")
        t = event_time(v.get("timestamp"))
        if not (isinstance(uid, str) and INT_TEXT.match(uid)) or t is None:
            continue
        out[(r["partition"], r["offset"])] = {
            "user_id": int(uid),
            "event_time": t,
            "api_key": v.get("api_key") if isinstance(v.get("api_key"), str) else None,
            "type": v.get("type") if isinstance(v.get("type"), str) else None,
            "place": v.get("place") if isinstance(v.get("place"), str) else None,
        }
    return out
