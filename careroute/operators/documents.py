"""JSON documents of located people, as published to the keyed store, and their decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.operators.roles import located_role_keys
from careroute.sinks.hash_store import canonical_json

# Hash names of the keyed store, per role.
PATIENT_HASH = "joined_table"
COUNCILLOR_HASH = "joined_table_1"

DOC_FIELDS = ("account_id", "region", "lat", "lng", "user_id", "id")


def location_documents(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """One JSON document per account holding the role (see ``documents_of``)."""
    return documents_of(located_role_keys(roles, accounts))


def documents_of(located: DataFrame) -> DataFrame:
    """One JSON document per account of ``located`` role rows: ``field`` (account id as text) and
    ``value`` ``{"account_id","region","lat","lng","user_id","id"}`` with nulls omitted.
    When several role rows share an account, the greatest role id wins (a grouped max)."""
    best = located.groupBy("account_id").agg(F.max(F.struct("id", "user_id", "region", "lat", "lng")).alias("b"))
    doc = best.select("account_id", "b.*").select(*DOC_FIELDS)
    return doc.select(F.col("account_id").cast("string").alias("field"), F.to_json(F.struct(*DOC_FIELDS)).alias("value"))


def rows_to_json(df: DataFrame) -> DataFrame:
    """One compact JSON object per row (``value``), columns in order, null columns omitted."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def key_json_documents(docs: DataFrame, key: str = "account_id") -> DataFrame:
    """Pair each JSON document (``value``) with its ``key`` member as text (``field``)."""
    return docs.select(F.get_json_object(F.col("value"), f"$.{key}").alias("field"), "value")


def decode_documents(hash_state: DataFrame) -> DataFrame:
    """Members of each stored document as columns (null when absent, null or of the wrong
    kind), and ``key_mismatch`` when the field is not the document's account id."""
    v = F.col("_v")

    def integer(name):
        return F.when(J.is_integer(v, f"$.{name}"), J.get(v, f"$.{name}", "bigint"))

    def number(name):
        return F.when(J.is_number(v, f"$.{name}"), J.get(v, f"$.{name}", "double"))

    field_int = F.when(F.col("field").rlike(r"^[+-]?[0-9]+$"), F.col("field").try_cast("bigint"))
    out = hash_state.select("namespace", "field", J.parse(F.col("value")).alias("_v")).select(
        "namespace",
        "field",
        integer("account_id").alias("account_id"),
        F.when(J.is_string(v, "$.region"), J.get(v, "$.region", "string")).alias("region"),
        number("lat").alias("lat"),
        number("lng").alias("lng"),
        integer("user_id").alias("user_id"),
        integer("id").alias("id"),
        field_int.alias("_fi"),
    )
    same = F.col("_fi").isNotNull() & F.col("account_id").isNotNull() & (F.col("_fi") == F.col("account_id"))
    return out.withColumn("key_mismatch", ~same).drop("_fi")


def change_set(new_docs: DataFrame, hash_state: DataFrame) -> DataFrame:
    """What publishing ``new_docs`` (namespace, field, value) would do to ``hash_state``:
    added, kept (old only; it stays), unchanged (equal as parsed JSON) or changed."""
    old = hash_state.select("namespace", "field", "value").dropDuplicates(["namespace", "field"])
    o = old.select("namespace", "field", canonical_json(F.col("value")).alias("_old"), F.lit(True).alias("_o"))
    n = new_docs.select("namespace", "field", canonical_json(F.col("value")).alias("_new"), F.lit(True).alias("_n"))
    j = o.join(n, ["namespace", "field"], "full_outer")
    change = (
        F.when(F.col("_o").isNull(), "added")
        .when(F.col("_n").isNull(), "kept")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged")
        .otherwise("changed")
    )
    return j.select("namespace", "field", change.alias("change"))
