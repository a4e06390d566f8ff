"""Role rows (patients, councillors) joined to their accounts' current locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.operators.accounts import current_accounts, current_points


def located_roles(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Role rows whose ``user_id`` is a current account: ``account_id, region, lat, lng``
    followed by every column of the role row, in table order.  Inner join; null and
    unknown ``user_id`` rows drop."""
    pts = current_points(accounts).drop("located")
    joined = pts.join(roles, pts["account_id"] == roles["user_id"], "inner")
    return joined.select("account_id", "region", "lat", "lng", *[roles[c] for c in roles.columns])


def located_role_keys(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id, region, lat, lng, user_id, id`` for role rows with a current account."""
    return located_roles(roles.select("user_id", "id"), accounts)


def role_locations(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every role row with what its account tells about it (left join):
    ``id, user_id, account_found, located, lat, lng, region``."""
    pts = current_points(accounts)
    r = roles.select("id", "user_id")
    joined = r.join(pts, r["user_id"] == pts["account_id"], "left")
    return joined.select(
        "id",
        "user_id",
        F.col("account_id").isNotNull().alias("account_found"),
        F.coalesce(F.col("located"), F.lit(False)).alias("located"),
        "lat",
        "lng",
        "region",
    )


def orphan_role_rows(accounts: DataFrame, patients: DataFrame, councillors: DataFrame) -> DataFrame:
    """Role rows whose ``user_id`` is null or names no account, with the reason."""
    roles = patients.select(F.lit("patient").alias("role"), "id", "user_id").unionByName(
        councillors.select(F.lit("councillor").alias("role"), "id", "user_id")
    )
    ids = accounts.select(F.col("id").alias("account_id"))
    unknown = roles.where(F.col("user_id").isNotNull()).join(ids, F.col("user_id") == F.col("account_id"), "left_anti")
    return (
        roles.where(F.col("user_id").isNull())
        .withColumn("reason", F.lit("null_user_id"))
        .unionByName(unknown.withColumn("reason", F.lit("unknown_account")))
    )


def accounts_with_many_patients(accounts: DataFrame, patients: DataFrame) -> DataFrame:
    """Accounts with two or more patient rows, and those rows' ids in ascending order."""
    ids = accounts.select(F.col("id").alias("account_id"))
    p = patients.select("id", "user_id").where(F.col("user_id").isNotNull())
    known = p.join(ids, p["user_id"] == ids["account_id"], "left_semi")
    g = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("patient_rows"), F.array_sort(F.collect_list("id")).alias("patient_ids")
    )
    return g.where("patient_rows >= 2").select(F.col("user_id").alias("account_id"), "patient_rows", "patient_ids")


def role_text_mismatch(accounts: DataFrame, patients: DataFrame, councillors: DataFrame) -> DataFrame:
    """Current accounts whose stated role disagrees with the role rows pointing at them."""
    cur = current_accounts(accounts).select(
        F.col("id").alias("account_id"), F.lower(F.trim("role")).alias("stated_role")
    )
    pc = patients.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("patient_rows")
    )
    cc = councillors.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("councillor_rows")
    )
    j = (
        cur.join(pc, "account_id", "left")
        .join(cc, "account_id", "left")
        .fillna(0, ["patient_rows", "councillor_rows"])
    )
    s = F.col("stated_role")
    bad = (
        ((s == "patient") & (F.col("patient_rows") == 0))
        | ((s == "councillor") & (F.col("councillor_rows") == 0))
        | (~s.isin("patient", "councillor") & (F.col("patient_rows") + F.col("councillor_rows") > 0))
    )
    return j.where(bad).select("account_id", "stated_role", "patient_rows", "councillor_rows")


def dual_role_users(patients: DataFrame, councillors: DataFrame) -> DataFrame:
    """Each councillor row paired with each patient row of the same non-null user."""
    c = councillors.select("user_id", F.col("id").alias("councillor_id")).where(F.col("user_id").isNotNull())
    p = patients.select("user_id", F.col("id").alias("patient_id")).where(F.col("user_id").isNotNull())
    return c.join(p, "user_id").select("user_id", "councillor_id", "patient_id")


def preview_located(located: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` located rows by (account_id, id); planned as a top-k, not a full sort."""
    return located.orderBy("account_id", "id").limit(n)


def decimal_id(column: str) -> Column:
    """An id given as text, read as a decimal integer; null for any other text."""
    text = F.regexp_replace(F.col(column).cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def role_accounts_aliased(account_points: DataFrame, roles: DataFrame, role: str) -> DataFrame:
    """Join account points whose ``account_id`` may be text (``"41"``, ``" 041 "``) to a
    role's integer ``user_id``: ``account_id, region, latitude, longitude, <role>_id,
    <role>_user_id``.  Text that is not a decimal integer matches nothing and never fails;
    the cast applies to the account side once, so the role key stays a plain column."""
    pts = account_points.select(
        "account_id",
        "region",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        decimal_id("account_id").alias("_key"),
    )
    r = roles.select(F.col("id").alias(f"{role}_id"), F.col("user_id").alias(f"{role}_user_id"))
    return pts.join(r, pts["_key"] == r[f"{role}_user_id"], "inner").drop("_key")
