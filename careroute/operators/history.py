"""Answers as they stood when a request was made, from the versions of that time.

Account versions and stored routes each hold from their own instant until the next one of the
same account or leg.  A request takes the one that held at ``requested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions.geo import has_point
from careroute.functions.ordering import as_of
from careroute.operators.accounts import current_row_order
from careroute.operators.routing import ANSWER_COLUMNS, LEG, answer_status, distinct_requests, usable_routes


def account_versions(accounts: DataFrame) -> DataFrame:
    """``user_id, since, lat, lng, region`` of every account version.

    Of versions with one ``updated`` instant, the one that current reports would pick counts."""
    rows = accounts.select("id", current_row_order(accounts).alias("v")).where(F.col("v.updated_ts").isNotNull())
    versions = rows.groupBy("id", F.col("v.updated_ts").alias("since")).agg(F.max("v").alias("v"))
    return versions.select(F.col("id").alias("user_id"), "since", "v.lat", "v.lng", "v.region")


def route_versions(route_responses: DataFrame) -> DataFrame:
    """``LEG, since, distance, travel_time_s`` of every usable stored route."""
    first = F.min(F.struct("response_id", "distance", "travel_time_s"))
    versions = usable_routes(route_responses).groupBy(*LEG, F.col("fetched_at").alias("since")).agg(first.alias("r"))
    return versions.select(*LEG, "since", "r.distance", "r.travel_time_s")


def _located_then(requests: DataFrame, roles: DataFrame, versions: DataFrame, role: str) -> DataFrame:
    """Add what the account of the request's ``role`` said at ``requested_at``."""
    p, v = role[0], F.col("version")
    who = roles.select(F.col("id").alias(f"{role}_id"), "user_id", F.lit(True).alias("_found"))
    found = as_of(requests.join(who, f"{role}_id", "left"), versions, ["user_id"], "requested_at", "since")
    return found.withColumns({
        f"{role}_lat": v["lat"], f"{role}_lng": v["lng"], f"{role}_region": v["region"],
        f"{p}_found": F.col("_found").isNotNull(),
        f"{p}_account": v.isNotNull(),
        f"{p}_located": has_point(v["lat"], v["lng"]),
    }).drop("user_id", "_found", "version")


def answers_when_asked(
    pair_requests: DataFrame, patients: DataFrame, councillors: DataFrame, accounts: DataFrame, route_responses: DataFrame
) -> DataFrame:
    """The answer each distinct request could get at ``requested_at``, shaped as ``pair_routes``.

    An account without a version by then is unknown, a leg not yet fetched has no route."""
    reqs = distinct_requests(pair_requests.select("request_id", "patient_id", "councillor_id", "requested_at"))
    versions = account_versions(accounts)
    located = _located_then(_located_then(reqs, patients, versions, "patient"), councillors, versions, "councillor")
    leg = {"from_lat": "patient_lat", "from_lng": "patient_lng", "to_lat": "councillor_lat", "to_lng": "councillor_lng"}
    legs = located.withColumns({name: F.col(c) for name, c in leg.items()})
    answered = as_of(legs, route_versions(route_responses), LEG, "requested_at", "since")
    answered = answered.withColumn("status", answer_status(F.col("version").isNotNull()))
    ok = F.col("status") == "ok"
    return answered.withColumns({
        "distance": F.when(ok, F.col("version.distance")), "travelTimeInSeconds": F.when(ok, F.col("version.travel_time_s")),
    }).select(*ANSWER_COLUMNS)
