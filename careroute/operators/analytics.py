"""Reports over answered requests, demand and delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions.geo import haversine_m
from careroute.functions.text import with_region_key
from careroute.functions.time import seconds_between, utc_date, utc_week_monday
from careroute.operators.roles import located_role_keys
from careroute.operators.routing import (
    LEG,
    answer_pairs,
    distinct_requests,
    latest_usable_per_leg,
    pair_routes,
    resolve_pair_keys,
)


def ok_trips(pair_requests, patients, councillors, accounts, route_responses) -> DataFrame:
    """Distinct requests with status ok: ids, distance, travel time, councillor region."""
    return pair_routes(pair_requests, patients, councillors, accounts, route_responses).where(F.col("status") == "ok")


def region_travel_stats(pair_requests, patients, councillors, accounts, route_responses) -> DataFrame:
    """Answered trips per councillor region key: count, mean distance, mean and lower-median time."""
    ok = with_region_key(ok_trips(pair_requests, patients, councillors, accounts, route_responses), "councillor_region")
    return ok.groupBy("region_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("distance").alias("mean_distance_m"),
        F.avg("travelTimeInSeconds").alias("mean_travel_time_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY travelTimeInSeconds)").cast("bigint").alias("median_travel_time_s"),
    )


def approx_travel_time_quantiles(pair_requests, patients, councillors, accounts, route_responses, accuracy: int = 1000) -> DataFrame:
    """Approximate p50 and p90 travel time per councillor region key (exact request counts).

    ``percentile_approx`` keeps a bounded summary per group (rank error 1/accuracy)."""
    ok = with_region_key(ok_trips(pair_requests, patients, councillors, accounts, route_responses), "councillor_region")
    q = F.percentile_approx("travelTimeInSeconds", [0.5, 0.9], accuracy)
    return ok.groupBy("region_key").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "region_key", "requests", F.col("_q")[0].cast("bigint").alias("p50_travel_time_s"),
        F.col("_q")[1].cast("bigint").alias("p90_travel_time_s"),
    )


def patient_travel_burden(pair_requests, patients, councillors, accounts, route_responses) -> DataFrame:
    ok = ok_trips(pair_requests, patients, councillors, accounts, route_responses)
    return ok.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("ok_requests"),
        F.countDistinct("councillor_id").alias("councillors"),
        F.avg("travelTimeInSeconds").alias("mean_travel_time_s"),
        F.max("distance").alias("max_distance_m"),
    )


def pair_status_daily(pair_requests, patients, councillors, accounts, route_responses) -> DataFrame:
    """Distinct requests per UTC day of ``requested_at`` and status.

    Requests are first counted per (pair, day) map-side; only those counts meet the
    pair answers."""
    reqs = distinct_requests(pair_requests).select(
        "patient_id", "councillor_id", utc_date(F.col("requested_at")).alias("day")
    )
    per = reqs.groupBy("patient_id", "councillor_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per.select("patient_id", "councillor_id").distinct()
    st = answer_pairs(pairs, patients, councillors, accounts, route_responses).select(
        "patient_id", "councillor_id", "status"
    )
    return (
        per.join(st, ["patient_id", "councillor_id"])
        .groupBy("day", "status")
        .agg(F.sum("_n").cast("bigint").alias("requests"))
    )


def councillor_demand_daily(pair_requests: DataFrame) -> DataFrame:
    reqs = distinct_requests(pair_requests.select("request_id", "councillor_id", "patient_id", "requested_at"))
    return reqs.groupBy("councillor_id", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("patient_id").alias("patients")
    )


def region_demand_weekly(pair_requests, councillors, accounts) -> DataFrame:
    """Weekly (Monday, UTC) distinct requests per councillor region key."""
    reqs = distinct_requests(pair_requests.select("request_id", "councillor_id", "requested_at"))
    per = reqs.groupBy("councillor_id", utc_week_monday(F.col("requested_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    c = located_role_keys(councillors, accounts).select(F.col("id").alias("councillor_id"), "region")
    c = with_region_key(c, "region")
    j = per.join(c, "councillor_id", "left")
    return j.groupBy("week", "region_key").agg(F.sum("_n").cast("bigint").alias("requests"))


def late_request_report(pair_requests: DataFrame, late_after_s: int = 3600) -> DataFrame:
    reqs = distinct_requests(pair_requests.select("request_id", "requested_at", "received_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return reqs.groupBy(utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(delay_us > F.lit(late_after_s * 1_000_000), 1)).alias("late"),
        F.max(seconds_between(F.col("received_at"), F.col("requested_at"))).alias("max_delay_s"),
    )


def duplicate_request_report(pair_requests: DataFrame) -> DataFrame:
    """Request ids delivered more than once, and whether their copies differ in any column.

    Copies are first grouped by the whole row (combined map-side), then by request id."""
    cols = pair_requests.columns
    variants = pair_requests.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    g = variants.groupBy("request_id").agg(F.sum("_n").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("_v"))
    return g.where("deliveries >= 2").select("request_id", "deliveries", (F.col("_v") > 1).alias("conflicting"))


def approx_distinct_patients_per_councillor(pair_requests: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Estimated distinct patients per councillor with a theta sketch.

    The sketch is exact while a councillor has fewer than 2^lg_nom_entries distinct patients
    and has about 1/sqrt(2^lg_nom_entries) relative error beyond; it merges map-side."""
    s = F.theta_sketch_agg(F.col("patient_id"), lg_nom_entries)
    return pair_requests.groupBy("councillor_id").agg(s.alias("_s")).select(
        "councillor_id", F.theta_sketch_estimate("_s").cast("bigint").alias("approx_patients")
    )


def approx_heavy_councillors(pair_requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Councillors receiving at least ``share`` of all distinct requests.

    Counts come from one de-duplicating shuffle and a map-side combined count, so they are
    exact; the heavy threshold is then applied against the total."""
    reqs = distinct_requests(pair_requests.select("request_id", "councillor_id"))
    counts = reqs.groupBy("councillor_id").agg(F.count(F.lit(1)).alias("est_requests"))
    total = counts.agg(F.sum("est_requests")).scalar()
    return counts.where(F.col("est_requests") >= F.lit(share) * total).select("councillor_id", "est_requests")


def audit_sample_requests(pair_requests: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of distinct requests: each is kept when a hash of (request_id, seed)
    falls below ``fraction``.  Every stratum (channel) is sampled at the same rate, the
    same seed gives the same sample, and the draw does not depend on partitioning."""
    reqs = distinct_requests(pair_requests)
    u = F.xxhash64(F.col("request_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return reqs.where(u < F.lit(fraction)).select("request_id", "patient_id", "councillor_id", "requested_at", "channel")


def councillor_point_regions(councillors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (lat, lng, region_key) of located councillor accounts."""
    c = located_role_keys(councillors, accounts).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    pts = c.select("lat", "lng", "region").distinct()
    return with_region_key(pts, "region").select("lat", "lng", "region_key").distinct()


def route_detour_factor(route_responses, councillors, accounts) -> DataFrame:
    """Road length over great-circle length per leg, summarized per councillor region key."""
    legs = latest_usable_per_leg(route_responses)
    legs = legs.withColumn("_gc", haversine_m(*[F.col(c) for c in LEG])).where(F.col("_gc") > 0)
    regions = councillor_point_regions(councillors, accounts)
    j = legs.join(regions, (legs["to_lat"] == regions["lat"]) & (legs["to_lng"] == regions["lng"]))
    per_leg = j.select(*LEG, "region_key", (F.col("distance") / F.col("_gc")).alias("detour")).distinct()
    return per_leg.groupBy("region_key").agg(
        F.count(F.lit(1)).alias("legs"), F.avg("detour").alias("mean_detour"), F.max("detour").alias("max_detour")
    )


def councillor_load_weekly(pair_requests: DataFrame, councillors: DataFrame) -> DataFrame:
    """Distinct requests per councillor and UTC week against the weekly session capacity.

    Councillor ids without a row, or without a capacity, stay with ``over_capacity`` null."""
    reqs = distinct_requests(pair_requests.select("request_id", "councillor_id", "requested_at"))
    load = reqs.groupBy("councillor_id", utc_week_monday(F.col("requested_at")).alias("week")).agg(F.count(F.lit(1)).alias("requests"))
    capacity = councillors.groupBy(F.col("id").alias("councillor_id")).agg(F.max("max_weekly_sessions").alias("max_weekly_sessions"))
    return load.join(capacity, "councillor_id", "left").select(
        "councillor_id", "week", "requests", "max_weekly_sessions",
        (F.col("requests") > F.col("max_weekly_sessions")).alias("over_capacity"),
    )
