"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import tempfile

from wakat.sources.tables import TABLES, read_table


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", str(x)) for x in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(left, right) -> tuple[bool, str]:
    """Compare two row multisets, floats with a small tolerance."""
    a = sorted((tuple(norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(same_value(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: {ra} vs {rb}"
    return True, ""


def folder_with(spark, root, **changed):
    """A copy of the tables in ``root`` with some of them replaced."""
    folder = tempfile.mkdtemp(prefix="wakat-test-tables-")
    for name in TABLES:
        changed.get(name, read_table(spark, root, name)).write.parquet(f"{folder}/{name}.parquet")
    return folder
