"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def assert_same_rows(got, want, columns, key, rel=1e-9, abs_=1e-9):
    """Rows match one to one by ``key``; values agree within float tolerance."""
    idx = [columns.index(k) for k in key]

    def keyed(rows, side):
        out = {}
        for r in rows:
            k = tuple(r[i] for i in idx)
            assert k not in out, f"{side}: duplicate key {k}"
            out[k] = r
        return out

    g, w = keyed(got, "spark"), keyed(want, "oracle")
    missing = sorted(set(w) - set(g), key=str)[:5]
    extra = sorted(set(g) - set(w), key=str)[:5]
    assert not missing and not extra, f"keys differ: missing {missing} extra {extra} ({len(g)} vs {len(w)})"
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c, a, b in zip(columns, gr, wr):
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"


def assert_same_multiset(got, want, rel=1e-9, abs_=1e-9):
    """Keyless comparison: the same rows, each the same number of times."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    gs = sorted(got, key=repr)
    ws = sorted(want, key=repr)
    bad = [(a, b) for a, b in zip(gs, ws) if not _close(list(a), list(b), rel, abs_)]
    assert not bad, f"{len(bad)} mismatches, first: {bad[:2]}"
