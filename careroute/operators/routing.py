"""Route answers for patient-councillor requests.

The work is keyed on what decides the answer: a request's answer depends only on its
(patient_id, councillor_id) pair, and a route only on its leg (four exact coordinates).
So requests are de-duplicated by ``request_id``, reduced to distinct pairs, the pairs are
resolved against roles, accounts and stored routes, and the answers join back.  The
joins run on the much smaller pair and leg sets; the request table is shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.functions.geo import haversine_m, leg_text
from careroute.operators.roles import role_locations

LEG = ("from_lat", "from_lng", "to_lat", "to_lng")

_LEN = "$.routes[0].summary.lengthInMeters"
_TIME = "$.routes[0].summary.travelTimeInSeconds"

STATUS_ORDER = ("unknown_patient", "unknown_councillor", "unknown_account", "no_location", "no_route", "ok")


def usable_routes(route_responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose first route has integer length and time.

    The body is parsed once into a VARIANT; later routes are ignored.
    """
    v = J.parse(F.col("body"))
    parsed = route_responses.select(*LEG, "response_id", "fetched_at", "status_code", v.alias("_v"))
    ok = (F.col("status_code") == 200) & J.is_integer(F.col("_v"), _LEN) & J.is_integer(F.col("_v"), _TIME)
    return parsed.where(ok).select(
        *LEG,
        "response_id",
        "fetched_at",
        J.get(F.col("_v"), _LEN, "bigint").alias("distance"),
        J.get(F.col("_v"), _TIME, "bigint").alias("travel_time_s"),
    )


def latest_usable_per_leg(route_responses: DataFrame) -> DataFrame:
    """One usable answer per leg: latest ``fetched_at``, ties to the smallest ``response_id``.

    A grouped max over (fetched_at, -response_id, ...) combines map-side, so a leg fetched
    many times costs one row per task in the shuffle.
    """
    u = usable_routes(route_responses)
    best = F.max(F.struct("fetched_at", (-F.col("response_id")).alias("neg_id"), "distance", "travel_time_s"))
    return u.groupBy(*LEG).agg(best.alias("b")).select(
        *LEG,
        F.col("b.distance").alias("distance"),
        F.col("b.travel_time_s").alias("travel_time_s"),
        F.col("b.fetched_at").alias("fetched_at"),
        (-F.col("b.neg_id")).alias("response_id"),
    )


def route_latest_per_leg(route_responses: DataFrame) -> DataFrame:
    """Latest usable answer per leg plus the count of all responses of the leg."""
    counts = route_responses.groupBy(*LEG).agg(F.count(F.lit(1)).alias("responses"))
    best = latest_usable_per_leg(route_responses).drop("response_id")
    return best.join(counts, list(LEG), "inner")


def distinct_requests(pair_requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated deliveries are identical copies."""
    return pair_requests.dropDuplicates(["request_id"])


def located_role_frames(patients: DataFrame, councillors: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each patient and councillor resolves to, ready to join to pairs."""
    p = role_locations(patients, accounts).select(
        F.col("id").alias("_pid"),
        F.col("account_found").alias("p_account"),
        F.col("located").alias("p_located"),
        F.col("lat").alias("patient_lat"),
        F.col("lng").alias("patient_lng"),
        F.col("region").alias("patient_region"),
    )
    c = role_locations(councillors, accounts).select(
        F.col("id").alias("_cid"),
        F.col("account_found").alias("c_account"),
        F.col("located").alias("c_located"),
        F.col("lat").alias("councillor_lat"),
        F.col("lng").alias("councillor_lng"),
        F.col("region").alias("councillor_region"),
    )
    return p, c


def resolve_with(pairs: DataFrame, p: DataFrame, c: DataFrame) -> DataFrame:
    """Join pairs to prepared role frames (left joins: nothing is dropped)."""
    j = pairs.join(p, pairs["patient_id"] == p["_pid"], "left").join(c, pairs["councillor_id"] == c["_cid"], "left")
    return j.withColumn("p_found", F.col("_pid").isNotNull()).withColumn("c_found", F.col("_cid").isNotNull()).drop(
        "_pid", "_cid"
    )


def resolve_pair_keys(pairs: DataFrame, patients: DataFrame, councillors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve distinct (patient_id, councillor_id) pairs to both points and regions.

    Adds ``p_found, p_account, p_located, patient_lat, patient_lng, patient_region`` and the
    same for the councillor (``c_*``).  Left joins: nothing is dropped.
    """
    p, c = located_role_frames(patients, councillors, accounts)
    return resolve_with(pairs, p, c)


def answer_status(route_found: Column) -> Column:
    """The first missing piece of a resolved request, or ok."""
    return (
        F.when(~F.col("p_found"), "unknown_patient")
        .when(~F.col("c_found"), "unknown_councillor")
        .when(~(F.col("p_account") & F.col("c_account")), "unknown_account")
        .when(~(F.col("p_located") & F.col("c_located")), "no_location")
        .when(~route_found, "no_route")
        .otherwise("ok")
    )


def answer_with(pairs: DataFrame, p: DataFrame, c: DataFrame, best_routes: DataFrame) -> DataFrame:
    """Pairs resolved against prepared role frames and per-leg best routes, with
    ``status``, ``distance`` and ``travelTimeInSeconds`` (null unless ok)."""
    resolved = resolve_with(pairs, p, c)
    routes = best_routes.select(
        *[F.col(col).alias("_" + col) for col in LEG], "distance", F.col("travel_time_s").alias("_tt")
    )
    on = (
        (resolved["patient_lat"] == routes["_from_lat"])
        & (resolved["patient_lng"] == routes["_from_lng"])
        & (resolved["councillor_lat"] == routes["_to_lat"])
        & (resolved["councillor_lng"] == routes["_to_lng"])
    )
    j = resolved.join(routes, on, "left")
    status = answer_status(F.col("_from_lat").isNotNull())
    ok = status == "ok"
    return j.select(
        *pairs.columns,
        *[col for col in resolved.columns if col not in pairs.columns],
        F.when(ok, F.col("distance")).alias("distance"),
        F.when(ok, F.col("_tt")).alias("travelTimeInSeconds"),
        status.alias("status"),
    )


def answer_pairs(pairs: DataFrame, patients, councillors, accounts, route_responses) -> DataFrame:
    """Resolved pairs with the leg's latest usable route, ``status``, ``distance`` and
    ``travelTimeInSeconds`` (null unless ok)."""
    p, c = located_role_frames(patients, councillors, accounts)
    return answer_with(pairs, p, c, latest_usable_per_leg(route_responses))


ANSWER_COLUMNS = (
    "request_id", "patient_id", "councillor_id", "distance", "travelTimeInSeconds", "councillor_region", "status",
)


def distinct_pairs(pair_requests: DataFrame) -> DataFrame:
    """Distinct (patient_id, councillor_id) pairs.  Copies of a request are identical, so
    this reads the raw requests (combined map-side) without waiting for de-duplication."""
    return pair_requests.select("patient_id", "councillor_id").distinct()


def answer_requests_with(
    reqs: DataFrame, p: DataFrame, c: DataFrame, best_routes: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Answers for distinct requests: resolved once per distinct pair, joined back."""
    if pairs is None:
        pairs = reqs.select("patient_id", "councillor_id").distinct()
    answered = answer_with(pairs, p, c, best_routes).select(
        "patient_id", "councillor_id", "distance", "travelTimeInSeconds", "councillor_region", "status"
    )
    return reqs.join(answered, ["patient_id", "councillor_id"], "inner").select(*ANSWER_COLUMNS)


def pair_routes(pair_requests, patients, councillors, accounts, route_responses) -> DataFrame:
    """Distance, travel time and councillor region for every distinct request, with a
    status naming the first missing piece: unknown_patient, unknown_councillor,
    unknown_account, no_location, no_route, or ok."""
    reqs = distinct_requests(pair_requests.select("request_id", "patient_id", "councillor_id"))
    p, c = located_role_frames(patients, councillors, accounts)
    pairs = distinct_pairs(pair_requests)
    return answer_requests_with(reqs, p, c, latest_usable_per_leg(route_responses), pairs)


def pair_route_responses(routes: DataFrame) -> DataFrame:
    """The service's reply for ok rows: ``[{"distance":..,"travelTimeInSeconds":..},{"Region":..}]``.

    The two objects differ in shape, so they are serialized separately and joined as
    text; ``Region`` is written as null when the region is null.
    """
    first = F.to_json(F.struct("distance", "travelTimeInSeconds"))
    second = F.to_json(F.struct(F.col("councillor_region").alias("Region")), {"ignoreNullFields": "false"})
    reply = F.concat(F.lit("["), first, F.lit(","), second, F.lit("]"))
    return routes.select("request_id", "status", F.when(F.col("status") == "ok", reply).alias("response"))


def resolve_pairs(pair_requests, patients, councillors, accounts) -> DataFrame:
    """Both people's points and regions for every distinct request, without routing."""
    reqs = distinct_requests(pair_requests.select("request_id", "patient_id", "councillor_id"))
    pairs = distinct_pairs(pair_requests)
    resolved = resolve_pair_keys(pairs, patients, councillors, accounts).select(
        "patient_id", "councillor_id", "patient_lat", "patient_lng", "patient_region",
        "councillor_lat", "councillor_lng", "councillor_region",
    )
    return reqs.join(resolved, ["patient_id", "councillor_id"]).select(
        "request_id", "patient_id", "councillor_id", "patient_lat", "patient_lng", "patient_region",
        "councillor_lat", "councillor_lng", "councillor_region",
    )


def route_requests(pair_requests, patients, councillors, accounts, route_responses) -> DataFrame:
    """Legs that requests need and no usable stored answer covers, with the routing
    call's leg text and the number of distinct requests using each leg."""
    reqs = distinct_requests(pair_requests)
    per_pair = reqs.groupBy("patient_id", "councillor_id").agg(F.count(F.lit(1)).alias("_n"))
    resolved = resolve_pair_keys(per_pair, patients, councillors, accounts).where(
        F.col("p_located") & F.col("c_located")
    )
    legs = resolved.select(
        F.col("patient_lat").alias("from_lat"),
        F.col("patient_lng").alias("from_lng"),
        F.col("councillor_lat").alias("to_lat"),
        F.col("councillor_lng").alias("to_lng"),
        "_n",
    )
    covered = usable_routes(route_responses).select(*LEG)
    needed = legs.join(covered, list(LEG), "left_anti")
    return needed.groupBy(*LEG).agg(F.sum("_n").cast("bigint").alias("requests")).select(
        *LEG, leg_text(*[F.col(c) for c in LEG]).alias("leg"), "requests"
    )


def route_estimate(pair_requests, patients, councillors, accounts, speed_mps: float = 10.0) -> DataFrame:
    """Offline estimate per distinct request: great-circle metres and time at ``speed_mps``.

    This is a straight-line figure, never a road distance; the columns say ``est_``.
    """
    reqs = distinct_requests(pair_requests.select("request_id", "patient_id", "councillor_id"))
    r = resolve_pair_keys(distinct_pairs(pair_requests), patients, councillors, accounts)
    both = F.col("p_located") & F.col("c_located")
    d = F.when(both, haversine_m(F.col("patient_lat"), F.col("patient_lng"), F.col("councillor_lat"), F.col("councillor_lng")))
    est = r.select("patient_id", "councillor_id", d.alias("est_distance_m")).withColumn(
        "est_travel_time_s", F.col("est_distance_m") / F.lit(float(speed_mps))
    )
    return reqs.join(est, ["patient_id", "councillor_id"]).select("request_id", "est_distance_m", "est_travel_time_s")


def response_outcome(route_responses: DataFrame) -> DataFrame:
    """Each response with ``outcome``: not_json, error, no_route, bad_summary or route."""
    v = F.col("_v")
    routes_kind = J.kind(v, "$.routes")
    outcome = (
        F.when(~J.is_object(v), "not_json")
        .when(~J.is_null_or_absent(v, "$.error"), "error")
        .when(
            routes_kind.isNull() | ~routes_kind.startswith("ARRAY") | J.kind(v, "$.routes[0]").isNull(), "no_route"
        )
        .when(~(J.is_integer(v, _LEN) & J.is_integer(v, _TIME)), "bad_summary")
        .otherwise("route")
    )
    return route_responses.select("*", J.parse(F.col("body")).alias("_v")).withColumn("outcome", outcome).drop("_v")


def route_response_errors(route_responses: DataFrame) -> DataFrame:
    """Responses and distinct legs per status code and outcome."""
    o = response_outcome(route_responses.select(*LEG, "status_code", "body"))
    return o.groupBy("status_code", "outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct(F.struct(*LEG)).alias("legs")
    )
