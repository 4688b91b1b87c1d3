"""Strictly typed decoding of JSON object payloads.

Spark's ``from_json`` converts a JSON number to a string field and, in
some modes, nulls a whole record for one bad field. Payloads are parsed
into a VARIANT instead, and each field is taken only when its JSON type is
the declared one, so a wrong type nulls that field alone.

Parsing is the costly part, so :func:`decode_columns` parses each payload
once and extracts the fields once, behind a ``Generate`` node: the
optimizer pushes later filters on the decoded fields down to that node but
not below it, where they would have to re-parse the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Variant type names that count as a JSON number.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# An object begins with '{' after JSON white space: space, tab, line feed, carriage return.
OBJECT_BEGINS = r"^[ \t\n\r]*\{"
PARSED, RAW, NO_PAYLOAD = "__variant", "__array", "__no_payload"


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def parse_objects(df: DataFrame, payload: str, alias: str) -> DataFrame:
    """Add ``alias``: the payload as VARIANT if the whole text is one JSON object, else null.

    The parser stops after the first value and ignores the rest of the text. So the payload is
    parsed as the first item of an array whose second and last is a hash of the payload. Text
    after the object makes the array invalid, shortens it, or puts something else in the hash's place."""
    end, raw = F.xxhash64(payload), F.col(RAW)
    array = F.concat(F.lit("["), F.col(payload), F.lit(","), end.cast("string"), F.lit("]"))
    whole = (F.try_variant_get(raw, "$[1]", "bigint") == end) & F.variant_get(raw, "$[2]", "variant").isNull()
    # The parsed array is a column of its own, so that each text is parsed once.
    return df.withColumn(RAW, F.when(F.col(payload).rlike(OBJECT_BEGINS), F.try_parse_json(array))).select(
        *df.columns, F.when(whole, F.variant_get(raw, "$[0]", "variant")).alias(alias))


def allow_repeated_fields(spark: SparkSession) -> None:
    """Let objects repeat a field name, as JSON does; the last value counts. By default Spark refuses such text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def typed_field(variant: Column, name: str, kind: str) -> Column:
    """Field ``name`` (exact case) as ``kind``: 'string', 'number' (double),
    'integer' (bigint) or 'boolean'; null when missing, JSON null or of
    another JSON type, and when the value is not an object."""
    raw = F.variant_get(variant, _path(name), "variant")
    vtype = F.schema_of_variant(raw)
    if kind == "string":
        return F.when(vtype == "STRING", F.variant_get(raw, "$", "string"))
    if kind == "number":
        return F.when(vtype.rlike(NUMBER_TYPES), F.try_variant_get(raw, "$", "double"))
    if kind == "integer":
        return F.when(vtype.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), F.try_variant_get(raw, "$", "bigint"))
    if kind == "boolean":
        return F.when(vtype == "BOOLEAN", F.variant_get(raw, "$", "boolean"))
    raise ValueError(f"unknown field kind {kind!r}")




def decode_columns(df: DataFrame, payload: str, fields: Sequence[tuple[str, str, str]],
                   keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, then ``tombstone`` (null payload), ``decodable``
    (null payload or a JSON object) and one typed column per
    ``(column, json_name, kind)`` triple. Undecodable payloads give null
    fields."""
    allow_repeated_fields(df.sparkSession)
    parsed = parse_objects(df.select(*dict.fromkeys([*keep, payload])), payload, PARSED).select(
        *keep, F.col(payload).isNull().alias(NO_PAYLOAD), PARSED)
    decoded = F.struct(
        F.col(NO_PAYLOAD).alias("tombstone"),
        (F.col(NO_PAYLOAD) | F.col(PARSED).isNotNull()).alias("decodable"),
        *[typed_field(F.col(PARSED), json_name, kind).alias(out) for out, json_name, kind in fields])
    # A one-element inline keeps the extraction in one Generate node.
    return parsed.select(*keep, F.inline(F.array(decoded)))
