"""People behind several accounts: one location for all their role rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions.geo import has_point
from careroute.operators.accounts import account_identity_groups, current_accounts


def merge_duplicate_people(accounts: DataFrame, patients: DataFrame, councillors: DataFrame) -> DataFrame:
    """Every role row with its person and that person's latest known location.

    Accounts linked by an e-mail or a national identity are one person, named by their smallest
    id.  Of the person's current accounts, one with a point counts before others, then the
    latest updated, then the smallest id.  Role rows without a known account drop.  Returns role, id,
    user_id, person_id, accounts (how many the person has), region, lat and lng."""
    current = current_accounts(accounts)
    groups = account_identity_groups(accounts).select("id", F.col("group_id").alias("person_id"))
    members = current.join(groups, "id", "left").withColumn("person_id", F.coalesce("person_id", "id"))
    order = F.struct(has_point(F.col("lat"), F.col("lng")), "updated_ts", -F.col("id"))
    people = members.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"), F.max_by(F.struct("region", "lat", "lng"), order).alias("at"))
    known = members.select(F.col("id").alias("user_id"), "person_id")
    roles = patients.select(F.lit("patient").alias("role"), "id", "user_id").unionByName(councillors.select(F.lit("councillor").alias("role"), "id", "user_id"))
    return roles.join(known, "user_id").join(people, "person_id").select("role", "id", "user_id", "person_id", "accounts", "at.*")
