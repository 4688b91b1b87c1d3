"""Table specs: declared types and row rules of an entity table.

A spec is plain data. Operators turn it into Column expressions, so a
wide table costs one projection, not one pass per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field
from typing import Any

from pyspark.sql import types as T

# Declared type names and their Spark types. ``string`` without a length
# bound is stored in a 255-character column; ``text`` has no bound.
STRING_STORAGE_LENGTH = 255


def spark_type(declared: str) -> T.DataType:
    """The Spark type of a declared type name such as ``decimal(12,2)``."""
    name = declared.strip().lower()
    if name.startswith("decimal"):
        inner = name[len("decimal"):].strip("() ")
        if inner:
            precision, scale = (int(x) for x in inner.split(","))
            return T.DecimalType(precision, scale)
        return T.DecimalType(19, 4)
    simple = {
        "string": T.StringType(), "text": T.StringType(), "enum": T.StringType(),
        "int": T.IntegerType(), "long": T.LongType(), "bigint": T.LongType(),
        "reference": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
        "boolean": T.BooleanType(), "date": T.DateType(),
        "datetime": T.TimestampNTZType(), "timestamp": T.TimestampNTZType(),
    }
    return simple[name]


@dataclass(frozen=True)
class Field:
    """One column and its rules."""

    name: str
    type: str = "string"
    required: bool = False
    not_blank: bool = False
    positive: bool = False
    min: float | int | None = None
    max: float | int | None = None
    max_length: int | None = None
    min_length: int | None = None
    values: tuple[str, ...] | None = None
    default: Any = None
    unique: bool = False
    index: bool = False
    references: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.type)

    @property
    def is_text(self) -> bool:
        return self.type in ("string", "text", "enum")

    @property
    def is_floating(self) -> bool:
        return self.type in ("float", "double")

    @property
    def is_numeric(self) -> bool:
        return self.type in ("int", "long", "bigint", "float", "double") or self.type.startswith("decimal")


@dataclass(frozen=True)
class Spec:
    """An entity table: key column, writable fields and bookkeeping columns."""

    name: str
    key: str
    fields: tuple[Field, ...]
    composite_unique: tuple[tuple[str, ...], ...] = ()
    version: str = "version"
    created: str | None = "created_at"
    updated: str | None = "updated_at"
    extra: dict = dc_field(default_factory=dict)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.name} has no field {name!r}")

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def all_columns(self) -> list[str]:
        cols = [self.key, *self.field_names, self.version]
        for c in (self.created, self.updated):
            if c:
                cols.append(c)
        return cols

    def schema(self) -> T.StructType:
        parts = [T.StructField(self.key, T.LongType(), False)]
        parts += [T.StructField(f.name, f.spark_type, True) for f in self.fields]
        parts.append(T.StructField(self.version, T.LongType(), False))
        for c in (self.created, self.updated):
            if c:
                parts.append(T.StructField(c, T.TimestampNTZType(), True))
        return T.StructType(parts)
