"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter, defaultdict


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _coarse(v):
    """The row with every float blanked out: rows are grouped on everything else."""
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _float_key(v):
    if isinstance(v, float):
        return (0, -1e308 if math.isnan(v) else v)
    if isinstance(v, tuple):
        return tuple(_float_key(x) for x in v)
    return (1, 0)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, other_rows, columns=None, rel: float = 1e-9, show: int = 5):
    """Assert the Spark result and ``other_rows`` hold the same multiset of rows (floats to ``rel``)."""
    if columns is not None:
        spark_df = spark_df.select(*columns)
    mine = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in other_rows]
    km, kt = Counter(_coarse(r) for r in mine), Counter(_coarse(r) for r in theirs)
    problems = []
    if km != kt:
        problems.append(f"only in spark: {list((km - kt).items())[:show]}")
        problems.append(f"only in other: {list((kt - km).items())[:show]}")
    else:
        gm, gt = defaultdict(list), defaultdict(list)
        for r in mine:
            gm[_coarse(r)].append(r)
        for r in theirs:
            gt[_coarse(r)].append(r)
        for k, rows in gm.items():
            a = sorted(rows, key=_float_key)
            b = sorted(gt[k], key=_float_key)
            for x, y in zip(a, b):
                if not _close(x, y, rel):
                    problems.append(f"differ: {x} vs {y}")
                    break
            if len(problems) >= show:
                break
    if problems:
        raise AssertionError(f"rows differ: spark {len(mine)} vs other {len(theirs)}\n" + "\n".join(problems))
