"""JSON checks built on Spark's VARIANT type, so validation stays in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null for text that is not one JSON value.

    The parser ignores what follows a value, so the text is read as the first member of an array
    whose last is the text's length: anything after the value breaks the array or moves the
    length.  The array is named once, so it is parsed once."""
    length = F.length(text)
    members = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), length, F.lit("]"))))
    whole = F.filter(members, lambda m: F.try_variant_get(m, "$[1]", "int") == length)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def kind(v: Column, path: str) -> Column:
    """The JSON kind at ``path``: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<...>,
    ARRAY<...>, VOID (JSON null), or null when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def kind_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind_of(v).startswith("OBJECT"), F.lit(False))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == "BIGINT", F.lit(False))


def is_number(v: Column, path: str) -> Column:
    k = kind(v, path)
    return F.coalesce((k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL"), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == "STRING", F.lit(False))


def is_boolean(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == "BOOLEAN", F.lit(False))


def is_null_or_absent(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.isNull() | (k == "VOID")


def get(v: Column, path: str, spark_type: str) -> Column:
    return F.try_variant_get(v, path, spark_type)
