"""Plain-Python statements of the Bronze line and field rules, for brute-force checks."""

from __future__ import annotations

import json
import math

INT64 = (-(2 ** 63), 2 ** 63 - 1)
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def classify(line: str):
    """('blank' | 'bad' | 'record', object or None) for one Bronze line."""
    text = line.strip()
    if text == "":
        return "blank", None
    if text.endswith(","):
        text = text[:-1]
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad", None
    return ("record", obj) if isinstance(obj, dict) else ("bad", None)


def _integer(v, bounds):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if bounds[0] <= v <= bounds[1] else None
    if isinstance(v, float) and math.isfinite(v) and v.is_integer():
        return int(v) if bounds[0] <= v <= bounds[1] else None
    return None


def typed(v, kind: str):
    if kind == "bigint":
        return _integer(v, INT64)
    if kind == "int":
        return _integer(v, INT32)
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    if kind == "array<int>":
        if not isinstance(v, list):
            return None
        out = [None if e is None else _integer(e, INT32) for e in v]
        return None if any(o is None and e is not None for o, e in zip(out, v)) else out
    raise ValueError(kind)


BRONZE_KINDS = [("id", "bigint"), ("title", "string"), ("original_title", "string"), ("release_date", "string"),
                ("original_language", "string"), ("genre_ids", "array<int>"), ("popularity", "double"),
                ("vote_average", "double"), ("vote_count", "bigint"), ("adult", "boolean"), ("overview", "string"),
                ("source_page", "int"), ("ingestion_timestamp", "string")]


def fields(obj, kinds=BRONZE_KINDS):
    return tuple(typed(obj.get(name), kind) if isinstance(obj, dict) else None for name, kind in kinds)
