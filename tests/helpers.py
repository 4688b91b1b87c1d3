"""Row normalisation for comparing Spark results with other engines."""

from __future__ import annotations

import decimal
import math


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return norm(v.item(), places)
        except (ValueError, AttributeError):
            return v
    return v


def rows(records, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in records), key=repr)


def spark_rows(df, places: int = 6):
    return rows([tuple(r) for r in df.collect()], places)
