"""Batches of 'where is this patient or councillor' questions, with ids given as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.operators.accounts import current_points


def strip_space(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def location_lookup_batch(lookups: DataFrame, patients: DataFrame, councillors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Coordinates and a status per lookup: invalid_request (both or neither id set),
    not_found, unknown_account, no_location or ok.  Id text that is not a decimal integer
    matches nothing and never fails the job; 0 is a real id."""
    p_set, c_set = F.col("patient_id").isNotNull(), F.col("councillor_id").isNotNull()
    kind = F.when(p_set == c_set, F.lit(None)).when(p_set, "patient").otherwise("councillor")
    text = strip_space(F.coalesce(F.col("patient_id"), F.col("councillor_id")))
    rid = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    q = lookups.select("lookup_id", kind.alias("kind"), rid.alias("rid"))
    roles = patients.select(F.lit("patient").alias("r_kind"), F.col("id").alias("r_id"), "user_id").unionByName(
        councillors.select(F.lit("councillor").alias("r_kind"), F.col("id").alias("r_id"), "user_id")
    )
    pts = current_points(accounts)
    j = q.join(roles, (q["kind"] == roles["r_kind"]) & (q["rid"] == roles["r_id"]), "left").join(
        pts, F.col("user_id") == pts["account_id"], "left"
    )
    status = (
        F.when(F.col("kind").isNull(), "invalid_request")
        .when(F.col("r_id").isNull(), "not_found")
        .when(F.col("account_id").isNull(), "unknown_account")
        .when(~F.col("located"), "no_location")
        .otherwise("ok")
    )
    ok = status == "ok"
    return j.select(
        "lookup_id", F.when(ok, F.col("lat")).alias("latitude"), F.when(ok, F.col("lng")).alias("longitude"), status.alias("status")
    )


def role_location(located: DataFrame, patient_id=None, councillor_id=None) -> DataFrame:
    """``latitude, longitude`` of one patient or one councillor (exactly one id must be given)."""
    if (patient_id is None) == (councillor_id is None):
        raise ValueError("give exactly one of patient_id and councillor_id")
    rid = patient_id if patient_id is not None else councillor_id
    return located.where(F.col("id") == F.lit(str(rid)).try_cast("bigint")).select(
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude")
    )
