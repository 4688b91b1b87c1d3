"""Projection, equality filters, sorting and paging of entity tables.

Filters arrive as a map of text values, as from a query string. They are
typed on the driver against the spec, so a malformed value refuses the
whole query before any data is read, and the typed literal reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.functions.text import DATE_SHAPE, DATETIME_SHAPE, DECIMAL_SHAPE, INTEGER_SHAPE, VISIBLE_CHAR
from tessera.functions.time import literal
from tessera.spec import Field, Spec

MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 20

_INT_RANGES = {"int": (-(2 ** 31), 2 ** 31 - 1)}
_LONG_RANGE = (-(2 ** 63), 2 ** 63 - 1)


class BadRequest(ValueError):
    """A request that is refused as a whole (HTTP 400)."""


def camel(name: str) -> str:
    """snake_case to camelCase."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def output_name(spec: Spec, column: str) -> str:
    """API name of a stored column: the key is ``id``, references end in ``Id``."""
    if column == spec.key:
        return "id"
    return camel(column)


def project_input(df: DataFrame, spec: Spec) -> DataFrame:
    """Only the writable fields: no key, audit columns or version."""
    return df.select(*spec.field_names)


def project_output(df: DataFrame, spec: Spec) -> DataFrame:
    """Key, fields, version and audit columns under their camelCase API names."""
    return df.select(*[F.col(c).alias(output_name(spec, c)) for c in spec.all_columns])


def _resolve_field(spec: Spec, name: str) -> Field | None:
    targets = {f.name: f for f in spec.fields}
    if name in targets:
        return targets[name]
    for f in spec.fields:
        if camel(f.name) == name:
            return f
    if name in (spec.key, "id"):
        return Field(spec.key, "long")
    return None


def typed_literal(f: Field, text: str):
    """Convert filter text to the field's type or raise :class:`BadRequest`."""
    t = f.type
    if f.is_text:
        return text
    if t in ("int", "long", "bigint", "reference"):
        if not re.fullmatch(INTEGER_SHAPE, text):
            raise BadRequest(f"{f.name}: {text!r} is not an integer")
        value = int(text)
        lo, hi = _INT_RANGES.get(t, _LONG_RANGE)
        if not lo <= value <= hi:
            raise BadRequest(f"{f.name}: {text!r} is out of range")
        return value
    if t.startswith("decimal"):
        if not re.fullmatch(DECIMAL_SHAPE, text):
            raise BadRequest(f"{f.name}: {text!r} is not a decimal")
        return decimal.Decimal(text)
    if t in ("float", "double"):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text):
            raise BadRequest(f"{f.name}: {text!r} is not a number")
        return float(text)
    if t == "boolean":
        return text.lower() == "true"
    if t == "date":
        if not re.fullmatch(DATE_SHAPE, text):
            raise BadRequest(f"{f.name}: {text!r} is not a date")
        try:
            return dt.date.fromisoformat(text)
        except ValueError as exc:
            raise BadRequest(f"{f.name}: {text!r} is not a date") from exc
    if t in ("datetime", "timestamp"):
        if not re.fullmatch(DATETIME_SHAPE, text):
            raise BadRequest(f"{f.name}: {text!r} is not a date-time")
        try:
            return dt.datetime.fromisoformat(text)
        except ValueError as exc:
            raise BadRequest(f"{f.name}: {text!r} is not a date-time") from exc
    raise BadRequest(f"{f.name}: cannot filter on type {t}")


def equality_condition(spec: Spec, params: Mapping[str, str]) -> Column:
    """AND of one typed equality per usable entry. Unknown keys and values
    with no character above U+0020 are skipped; no entry means all rows."""
    cond = F.lit(True)
    for key, text in params.items():
        if text is None or not re.search(VISIBLE_CHAR, text):
            continue
        f = _resolve_field(spec, key)
        if f is None:
            continue
        value = typed_literal(f, text)
        if f.type == "float":
            lit = F.lit(value).cast("float")
        elif f.type.startswith("decimal"):
            lit = F.lit(value).cast(f"decimal(38,{max(-value.as_tuple().exponent, 0)})")
        else:
            lit = literal(value)
        cond = cond & (F.col(f.name) == lit)
    return cond


def filter_equals(df: DataFrame, spec: Spec, params: Mapping[str, str]) -> DataFrame:
    """Rows matching every typed equality of ``params``."""
    return df.where(equality_condition(spec, params))


def filter_by_parent(df: DataFrame, reference: str, parent_id: int) -> DataFrame:
    """Rows of one parent, by the foreign key alone (no join)."""
    return df.where(F.col(reference) == F.lit(parent_id))


def sort_columns(df: DataFrame, spec: Spec, keys: Sequence[tuple[str, str]]) -> list[Column]:
    """Sort expressions: nulls last ascending and first descending, the
    primary key appended to break ties. Unknown fields raise BadRequest."""
    out = []
    names = set(df.columns)
    for name, direction in keys:
        f = _resolve_field(spec, name)
        column = f.name if f is not None else name
        if column not in names:
            raise BadRequest(f"cannot sort by unknown field {name!r}")
        d = direction.lower()
        if d not in ("asc", "desc"):
            raise BadRequest(f"bad sort direction {direction!r}")
        out.append(F.col(column).asc_nulls_last() if d == "asc" else F.col(column).desc_nulls_first())
    if spec.key not in [k for k, _ in keys]:
        out.append(F.col(spec.key).asc())
    return out


def sort_rows(df: DataFrame, spec: Spec, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """The table in a total order."""
    return df.orderBy(*sort_columns(df, spec, keys))


def check_paging(page: int, size: int) -> None:
    if page < 0:
        raise BadRequest("page must not be negative")
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise BadRequest(f"size must be between 1 and {MAX_PAGE_SIZE}")


def list_page(df: DataFrame, spec: Spec, params: Mapping[str, str], page: int = 0,
              size: int = DEFAULT_PAGE_SIZE, sort: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One zero-based page of the filtered rows in a total order, with a
    ``position`` column from 1. Planned as a top-k (TakeOrderedAndProject):
    each task keeps only its best (page + 1) * size rows."""
    check_paging(page, size)
    order = sort_columns(df, spec, sort or [(spec.key, "asc")])
    rows = filter_equals(df, spec, params).orderBy(*order).offset(page * size).limit(size)
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def page_totals(df: DataFrame, spec: Spec, params: Mapping[str, str], size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """(total_elements, total_pages) of the filtered rows; no rows means no pages."""
    check_paging(0, size)
    n = filter_equals(df, spec, params).agg(F.count(F.lit(1)).alias("total_elements"))
    return n.select("total_elements", F.ceil(F.col("total_elements") / F.lit(size)).cast("long").alias("total_pages"))


def normalize_upper(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Upper-case text columns (Unicode upper case), others unchanged."""
    wanted = set(columns)
    return df.select(*[F.upper(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])
