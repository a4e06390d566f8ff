"""Land raw JSON records (one object per row) as typed tables plus a quarantine.

Records are parsed once into Spark's VARIANT type; every check and conversion is a
built-in expression, so validation runs in the JVM at scan speed.  A rejected record
leaves only its ``landing_id`` and a reason: no record text (which may hold a password
or national identity) is ever copied into the quarantine or an error message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.schemas import ACCOUNT_TEXT_FIELDS


def _V() -> Column:
    return F.col("_v")


TYPED_ACCOUNT_COLUMNS = ("landing_id", "id", "email", "street", "lat", "lng", "place_id", "region", "role", "is_active")


def _digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]+$")


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first check that fails, or null when all pass."""
    out = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        out = F.when(~ok, F.lit(reason)).otherwise(out)
    return out


def _location_ok(strict: bool) -> Column:
    numeric = J.is_object(J.get(_V(), "$.address.location", "variant")) & J.is_number(_V(), "$.address.location.lat") & J.is_number(
        _V(), "$.address.location.lng"
    )
    return numeric if strict else (J.is_null_or_absent(_V(), "$.address.location") | numeric)


def _address_ok(strict: bool) -> Column:
    obj = (
        J.is_object(J.get(_V(), "$.address", "variant"))
        & J.is_string(_V(), "$.address.address")
        & J.is_string(_V(), "$.address.placeId")
        & J.is_string(_V(), "$.address.region")
    )
    return obj if strict else (J.is_null_or_absent(_V(), "$.address") | obj)


def account_checks(strict: bool = False) -> list[tuple[Column, str]]:
    """Ordered (check, reason) pairs of the account record rules."""
    if strict:
        id_ok = J.is_integer(_V(), "$.id") | J.is_string(_V(), "$.id")
        active_ok = J.is_boolean(_V(), "$.is_active")
    else:
        id_text = J.get(_V(), "$.id", "string")
        id_ok = J.is_integer(_V(), "$.id") | (
            J.is_string(_V(), "$.id") & F.coalesce(_digits(id_text), F.lit(False)) & id_text.try_cast("bigint").isNotNull()
        )
        active_text = F.lower(J.get(_V(), "$.is_active", "string"))
        active_ok = J.is_boolean(_V(), "$.is_active") | (
            J.is_string(_V(), "$.is_active") & F.coalesce(active_text.isin("true", "false"), F.lit(False))
        )
    checks = [(J.is_object(_V()), "not_json_object"), (id_ok, "bad_id")]
    checks += [(J.is_string(_V(), f"$.{f}"), f"bad_{f}") for f in ACCOUNT_TEXT_FIELDS]
    checks += [(active_ok, "bad_is_active"), (_address_ok(strict), "bad_address"), (_location_ok(strict), "bad_location")]
    return checks


def _typed_id() -> Column:
    return F.when(J.is_integer(_V(), "$.id"), J.get(_V(), "$.id", "bigint")).otherwise(J.get(_V(), "$.id", "string").try_cast("bigint"))


def _typed_active() -> Column:
    return F.when(J.is_boolean(_V(), "$.is_active"), J.get(_V(), "$.is_active", "boolean")).otherwise(
        F.lower(J.get(_V(), "$.is_active", "string")) == "true"
    )


def validate_accounts(records: DataFrame, strict: bool = False) -> DataFrame:
    """Landed account rows with ``reason`` (null when valid) and the parsed record ``_v``."""
    parsed = records.where(F.col("collection") == "account").select("landing_id", "collection", J.parse(F.col("record")).alias("_v"))
    return parsed.withColumn("reason", _first_failure(account_checks(strict)))


def _typed_account_columns() -> list[Column]:
    def s(path):
        return J.get(_V(), path, "string")

    address = F.when(
        ~J.is_null_or_absent(_V(), "$.address"),
        F.struct(
            s("$.address.address").alias("address"),
            F.when(
                ~J.is_null_or_absent(_V(), "$.address.location"),
                F.struct(
                    J.get(_V(), "$.address.location.lat", "double").alias("lat"),
                    J.get(_V(), "$.address.location.lng", "double").alias("lng"),
                ),
            ).alias("location"),
            s("$.address.placeId").alias("placeId"),
            s("$.address.region").alias("region"),
        ),
    )
    return [
        _typed_id().alias("id"),
        *[s(f"$.{f}").alias(f) for f in ("created", "updated", "email", "password", "first_name", "last_name", "gender", "phone_number")],
        address.alias("address"),
        s("$.national_identity").alias("national_identity"),
        s("$.role").alias("role"),
        _typed_active().alias("is_active"),
    ]


ACCOUNT_FIELDS = (
    "id", "created", "updated", "email", "password", "first_name", "last_name", "gender", "phone_number",
    "address", "national_identity", "role", "is_active",
)


def land_accounts(records: DataFrame) -> DataFrame:
    """Every landed account row once: ``landing_id, collection, outcome, reason`` and the
    typed account fields (null unless valid).

    Nothing here filters, so each record is parsed exactly once; write it partitioned by
    ``outcome`` ('valid' or 'quarantine') to get the typed table and the quarantine in one
    pass, with valid plus quarantined equal to landed by construction."""
    checked = validate_accounts(records)
    typed = checked.select("landing_id", "collection", "reason", *_typed_account_columns())
    ok = F.col("reason").isNull()
    return typed.select(
        "landing_id",
        "collection",
        F.when(ok, "valid").otherwise("quarantine").alias("outcome"),
        "reason",
        *[F.when(ok, F.col(f)).alias(f) for f in ACCOUNT_FIELDS],
    )


def typed_accounts(validated: DataFrame) -> DataFrame:
    """Valid rows in the declared nested account shape, keyed by ``landing_id``.

    ``validated`` is the output of ``validate_accounts`` (parsed ``_v`` and ``reason``);
    materialize it first when it is used more than once."""
    return validated.where(F.col("reason").isNull()).select("landing_id", *_typed_account_columns())


def flat_accounts(typed: DataFrame) -> DataFrame:
    """The typed accounts flattened to the report columns (no sensitive fields)."""
    return typed.select(
        "landing_id",
        "id",
        "email",
        F.col("address.address").alias("street"),
        F.col("address.location.lat").alias("lat"),
        F.col("address.location.lng").alias("lng"),
        F.col("address.placeId").alias("place_id"),
        F.col("address.region").alias("region"),
        "role",
        "is_active",
    )


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("landing_id", "collection", "reason")


STRICT_COLUMNS = ("landing_id", "id", "region", "latitude", "longitude", "is_active")


def _strict_columns() -> list[Column]:
    id_text = F.when(J.is_integer(_V(), "$.id"), J.get(_V(), "$.id", "bigint").cast("string")).otherwise(
        J.get(_V(), "$.id", "string")
    )
    return [
        id_text.alias("id"),
        J.get(_V(), "$.address.region", "string").alias("region"),
        J.get(_V(), "$.address.location.lat", "double").alias("latitude"),
        J.get(_V(), "$.address.location.lng", "double").alias("longitude"),
        J.get(_V(), "$.is_active", "boolean").alias("is_active"),
    ]


def land_strict_accounts(records: DataFrame) -> DataFrame:
    """Every landed account row once under the strict variant, with ``outcome`` and
    ``reason``; typed fields are null unless the row passes.  No filter, one parse."""
    checked = validate_accounts(records, strict=True)
    typed = checked.select("landing_id", "collection", "reason", *_strict_columns())
    ok = F.col("reason").isNull()
    return typed.select(
        "landing_id", "collection",
        F.when(ok, "valid").otherwise("quarantine").alias("outcome"),
        "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in STRICT_COLUMNS if c != "landing_id"],
    )


# Role records (patients, councillors): open schemas.

ROLE_COLLECTIONS = ("patient", "councillor")


def parsed_roles(records: DataFrame) -> DataFrame:
    return records.where(F.col("collection").isin(*ROLE_COLLECTIONS)).select(
        "landing_id", "collection", "record", J.parse(F.col("record")).alias("_v")
    )


def validate_roles(records: DataFrame) -> DataFrame:
    p = parsed_roles(records)
    reason = F.when(~J.is_object(_V()), "not_json_object").when(~J.is_integer(_V(), "$.id"), "bad_id")
    return p.withColumn("reason", reason)


def role_fields(records: DataFrame) -> DataFrame:
    """One row per (collection, top-level field): the inferred Spark type and how many
    records hold the field with a non-null value.

    BIGINT when every non-null value is a JSON integer, DOUBLE when all are numbers and some
    are not integers, BOOLEAN when all are booleans, otherwise STRING (also when every value
    is null)."""
    objs = parsed_roles(records).where(J.is_object(_V())).select("collection", "_v")
    members = objs.sparkSession.sql(
        "SELECT t.collection, e.key AS field, schema_of_variant(e.value) AS kind "
        "FROM {objs} AS t, LATERAL variant_explode(t._v) AS e",
        objs=objs,
    )
    k = F.col("kind")
    non_null = k != "VOID"
    numeric = (k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")
    g = members.groupBy("collection", "field").agg(
        F.count(F.when(non_null, 1)).alias("present"),
        F.count(F.when(k == "BIGINT", 1)).alias("_int"),
        F.count(F.when(numeric, 1)).alias("_num"),
        F.count(F.when(k == "BOOLEAN", 1)).alias("_bool"),
    )
    p = F.col("present")
    spark_type = (
        F.when(p == 0, "STRING")
        .when(F.col("_int") == p, "BIGINT")
        .when(F.col("_num") == p, "DOUBLE")
        .when(F.col("_bool") == p, "BOOLEAN")
        .otherwise("STRING")
    )
    return g.select("collection", "field", spark_type.alias("spark_type"), "present")


def role_table_ddl(fields: list[tuple[str, str]]) -> str:
    """A struct DDL from (field, type) pairs; names are quoted."""
    cols = ", ".join("`{}`: {}".format(name.replace("`", "``"), t) for name, t in sorted(fields))
    return f"STRUCT<{cols}>"


def typed_role_table(validated: DataFrame, collection: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Valid records of one collection typed with every field any of them carries.

    Column names ignore case, so of fields that differ only in case the second gets the
    suffix ``_2``, the third ``_3``."""
    names, seen = ["landing_id"], {"landing_id": 1}
    for name, _ in sorted(fields):
        seen[name.lower()] = n = seen.get(name.lower(), 0) + 1
        names.append(name if n == 1 else f"{name}_{n}")
    ddl = role_table_ddl(fields)
    rows = validated.where((F.col("collection") == collection) & F.col("reason").isNull())
    return rows.select("landing_id", F.from_json(F.col("record"), ddl).alias("r")).select("landing_id", "r.*").toDF(*names)


def role_summary(validated: DataFrame) -> DataFrame:
    """Valid role rows as ``landing_id, collection, id, user_id, created, specialty``.

    ``user_id`` is the JSON integer, or a string of decimal digits (spaces around allowed),
    else null."""
    uid_text = F.regexp_replace(J.get(_V(), "$.user_id", "string"), r"^\s+|\s+$", "")
    user_id = F.when(J.is_integer(_V(), "$.user_id"), J.get(_V(), "$.user_id", "bigint")).when(
        J.is_string(_V(), "$.user_id") & F.coalesce(_digits(uid_text), F.lit(False)), uid_text.try_cast("bigint")
    )

    def text(name):
        return F.when(J.is_string(_V(), f"$.{name}"), J.get(_V(), f"$.{name}", "string"))

    return validated.where(F.col("reason").isNull()).select(
        "landing_id",
        "collection",
        J.get(_V(), "$.id", "bigint").alias("id"),
        user_id.alias("user_id"),
        text("created").alias("created"),
        text("specialty").alias("specialty"),
    )


def latest_landings(rows: DataFrame, records: DataFrame, key: Column) -> DataFrame:
    """Of ``rows`` with one ``collection`` and ``key``, the one fetched last (ties: greatest
    landing_id).  Rows with a null key drop."""
    fetched = records.select("landing_id", "fetched_at").distinct()
    keyed = rows.withColumn("_key", key).where("_key is not null").join(fetched, "landing_id")
    rest = [c for c in rows.columns if c not in ("landing_id", "collection")]
    latest = F.max(F.struct("fetched_at", "landing_id", *rest))
    return keyed.groupBy("collection", "_key").agg(latest.alias("_r")).select("collection", "_r.*").select(*rows.columns)
