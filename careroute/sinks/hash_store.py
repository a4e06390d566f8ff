"""A keyed store of hashes (namespace -> field -> JSON document) kept as tables.

Each namespace is a keyed table of its own under ``root``.  Publishing keeps every earlier field
that is not published again and writes only documents that are new or differ as parsed JSON,
so publishing the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.sinks.keyed_table import read_keyed, write_changes
from careroute.sinks.versioned import write_version

KEY = ("namespace", "field")
STATE_COLUMNS = ("namespace", "field", "value", "written_at")


def canonical_json(c):
    """JSON text in one canonical form (sorted keys, no spacing, unescaped text, numbers by
    value); null if the text is not JSON.  Two documents with scalar members are equal as
    parsed JSON when these are equal."""
    v = J.parse(c)

    def member(_, m):
        number = F.try_variant_get(m, "$", "double")
        whole = F.try_variant_get(m, "$", "bigint")
        is_number = J.is_number(m, "$")
        return F.when(is_number & (whole == number), whole.cast("string")).when(is_number, number.cast("string")).otherwise(F.to_json(m))

    members = F.transform_values(F.try_variant_get(v, "$", "map<string,variant>"), member)
    return F.when(J.is_object(v), F.to_json(members)).otherwise(F.to_json(v))


def namespace_root(root: str, namespace: str) -> str:
    return f"{root.rstrip('/')}/namespace={namespace}"


def read_namespace(spark: SparkSession, root: str, namespace: str) -> DataFrame | None:
    return read_keyed(spark, namespace_root(root, namespace), KEY)


def changed_documents(old: DataFrame | None, docs: DataFrame, namespace: str) -> DataFrame:
    """Those of ``docs`` (field, value) that ``old`` lacks or holds with another meaning, as store rows."""
    new = docs.select(F.lit(namespace).alias("namespace"), "field", "value", F.current_timestamp().alias("written_at"))
    if old is None:
        return new
    held = old.select("field", F.col("value").alias("_held"), F.lit(True).alias("_known"))
    same = F.col("_known") & canonical_json(F.col("_held")).eqNullSafe(canonical_json(F.col("value")))
    return new.join(held, "field", "left").where(~F.coalesce(same, F.lit(False))).select(*STATE_COLUMNS)


def publish(spark: SparkSession, docs: DataFrame, root: str, namespace: str) -> DataFrame:
    """Put new and changed ``docs`` into the namespace and return its whole state as read back.

    Only those documents are written, so a run that changes little writes little."""
    changed = changed_documents(read_namespace(spark, root, namespace), docs, namespace)
    write_changes(changed, namespace_root(root, namespace), KEY)
    return read_namespace(spark, root, namespace).select(*STATE_COLUMNS)


def seed(spark: SparkSession, state: DataFrame, root: str) -> None:
    """Load an existing hash-state table (namespace, field, value, written_at) into the store."""
    rows = state.select(*STATE_COLUMNS).dropDuplicates(["namespace", "field"])
    for ns in [r[0] for r in rows.select("namespace").distinct().collect()]:
        write_version(rows.where(F.col("namespace") == ns), namespace_root(root, ns))
