"""Small sequential Python models of the row rules, used as brute-force test oracles."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

FIELDS = [
    "schema_version", "tracking_id", "trace_id", "site_id", "user_id", "pims_id", "pims",
    "feedback_boolean", "feedback_score_1", "feedback_score_2", "feedback_comment_1",
    "feedback_comment_2", "timestamp", "source_app", "service_name", "consumer_id", "request_id",
]
REQUIRED = ["schema_version", "tracking_id", "pims", "timestamp"]
BOOL_WORDS = {"true": True, "yes": True, "on": True, "t": True, "y": True, "1": True,
              "false": False, "no": False, "off": False, "f": False, "n": False, "0": False}
NUMERIC = re.compile(r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?)\s*$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[Tt ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,6})\d*)?)?(Z|z|[+-]\d{2}(?::?\d{2})?)?)?$")


class Fail(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Fail("duplicate key")
    return dict(pairs)


def _const(name):
    raise Fail("constant " + name)


def _epoch(x: float) -> dt.datetime:
    if abs(x) > 2e10:
        x = x / 1000
    micros = int(round(x * 1_000_000))
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def parse(body: str):
    """Return (fields dict with 'timestamp_text') or None when the body does not parse."""
    try:
        obj = json.loads(body, object_pairs_hook=_pairs, parse_constant=_const)
    except (Fail, ValueError):
        return None
    if not isinstance(obj, dict) or set(obj) - set(FIELDS):
        return None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            if f in REQUIRED:
                return None
            out[f] = None
            continue
        if f == "feedback_boolean":
            if isinstance(v, bool):
                out[f] = v
            elif isinstance(v, (int, float)) and v in (0, 1):
                out[f] = bool(v)
            elif isinstance(v, str) and v.lower() in BOOL_WORDS:
                out[f] = BOOL_WORDS[v.lower()]
            else:
                return None
        elif f in ("feedback_score_1", "feedback_score_2"):
            if isinstance(v, bool):
                out[f] = 1.0 if v else 0.0
            elif isinstance(v, (int, float)):
                out[f] = float(v)
            elif isinstance(v, str) and NUMERIC.match(v):
                out[f] = float(v.strip())
            else:
                return None
        elif f == "timestamp":
            if isinstance(v, bool):
                return None
            if isinstance(v, (int, float)):
                out[f] = _epoch(float(v))
                out["timestamp_text"] = None
            elif isinstance(v, str) and NUMERIC.match(v) and not math.isnan(float(v.strip())):
                out[f] = _epoch(float(v.strip()))
                out["timestamp_text"] = v
            elif isinstance(v, str) and ISO.match(v):
                m = ISO.match(v)
                y, mo, d, h, mi, s, fr, z = m.groups()
                try:
                    local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                                        int((fr or "0").ljust(6, "0")))
                except ValueError:
                    return None
                off = zone_offset(z)
                if off is not None and (abs(off) >= 86400 or len(z) > 3 and z[-2:] >= "60"):
                    return None
                out[f] = local.replace(tzinfo=dt.timezone.utc) - dt.timedelta(seconds=off or 0)
                out["timestamp_text"] = v
            else:
                return None
        else:
            if not isinstance(v, str):
                return None
            out[f] = v
    out.setdefault("timestamp_text", None)
    return out


def zone_offset(z):
    if not z:
        return None
    if z in ("Z", "z"):
        return 0
    sign = -1 if z[0] == "-" else 1
    digits = z[1:].replace(":", "")
    return sign * (int(digits[:2]) * 3600 + int(digits[2:4] or 0) * 60)


def _blank(s):
    return not s.strip()


def errors(p) -> list[str]:
    e = []
    if p["schema_version"] not in ("v1",):
        e.append("schema_version must be one of ['v1']")
    if _blank(p["tracking_id"]):
        e.append("tracking_id is required")
    if _blank(p["pims"]):
        e.append("pims is required")
    text = p["timestamp_text"]
    if text is not None and ISO.match(text):
        off = zone_offset(ISO.match(text).group(8))
        if off is None:
            e.append("timestamp must include timezone (ISO-8601 UTC)")
        elif off != 0:
            e.append("timestamp must be UTC (ISO-8601 with Z)")
    for f in ["tracking_id", "trace_id", "site_id", "user_id", "pims_id", "pims", "source_app",
              "service_name", "consumer_id", "request_id"]:
        if p[f] is not None and len(p[f]) > 255:
            e.append(f"{f} exceeds max length 255")
    for f in ["feedback_score_1", "feedback_score_2"]:
        v = p[f]
        if v is not None and (math.isnan(v) or v < 1 or v > 5):
            e.append(f"{f} must be between 1 and 5")
    for f in ["feedback_comment_1", "feedback_comment_2"]:
        if p[f] and len(p[f]) > 2000:
            e.append(f"{f} exceeds max length")
    return e


def canonical(p) -> str:
    d = {f: p.get(f) for f in FIELDS}
    ts = d["timestamp"]
    if ts is not None:
        d["timestamp"] = ts.astimezone(dt.timezone.utc)
    return json.dumps(d, sort_keys=True, default=str)


def payload_hash(p) -> str:
    return hashlib.sha256(canonical(p).encode("utf-8")).hexdigest()


def rate_limit(times, limit, window):
    """(allowed, retry_after) per event for one key, events given in decision order."""
    admitted = []
    out = []
    for t in times:
        admitted = [a for a in admitted if a >= t - window]
        if len(admitted) >= limit:
            out.append((False, max(int(math.floor(admitted[0] + window - t)) + 1, 1)))
        else:
            admitted.append(t)
            out.append((True, 0))
    return out
