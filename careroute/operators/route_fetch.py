"""Fetch routing answers for legs that have no usable stored answer, and store them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions.geo import leg_text
from careroute.operators.routing import LEG, distinct_pairs, distinct_requests, resolve_pair_keys, usable_routes
from careroute.session import materialized
from careroute.sinks.versioned import read_latest, write_version
from careroute.sources.rest import keyed_fetch

RESPONSE_COLUMNS = ("response_id", *LEG, "fetched_at", "status_code", "body")


def legs_without_answer(route_responses: DataFrame) -> DataFrame:
    """Distinct legs of stored responses none of which is usable, with the call's leg text."""
    legs = route_responses.select(*LEG).distinct()
    covered = usable_routes(route_responses).select(*LEG)
    return legs.join(covered, list(LEG), "left_anti").withColumn("leg", leg_text(*[F.col(c) for c in LEG]))


def fetch_routes(
    legs: DataFrame,
    first_response_id: int,
    url_template: str | None = None,
    fetch: Callable[[str], tuple[int, str]] | None = None,
    **options,
) -> DataFrame:
    """Call the routing service once per distinct leg text and shape the answers as stored
    responses (``response_id`` from ``first_response_id`` upward, unique)."""
    got = keyed_fetch(legs, "leg", url_template=url_template, fetch=fetch, **options)
    rid = F.lit(first_response_id) + F.monotonically_increasing_id()
    return got.select(
        rid.alias("response_id"),
        *LEG,
        F.current_timestamp().alias("fetched_at"),
        F.coalesce(F.col("status"), F.lit(599)).alias("status_code"),
        F.coalesce(F.col("body"), F.to_json(F.struct(F.col("error").alias("error")))).alias("body"),
    )


def refresh_routes(route_responses: DataFrame, store_root: str, url_template=None, fetch=None, **options) -> DataFrame:
    """Fetch answers for every stored leg without a usable one and return the new rows.

    The store at ``store_root`` keeps all answers fetched so far; legs that it answers are
    not asked for again."""
    stored = read_latest(route_responses.sparkSession, store_root)
    known = route_responses.select(*RESPONSE_COLUMNS)
    known = known if stored is None else known.unionByName(stored)
    start = known.agg(F.max("response_id")).first()[0] or 0
    new = fetch_routes(legs_without_answer(known), start + 1, url_template, fetch, **options)
    new = materialized(new.select(*RESPONSE_COLUMNS), "fetched_routes")
    write_version(new if stored is None else stored.unionByName(new), store_root)
    return new


def replies_of(service: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A routing service whose replies are a table (``reply_id``, leg, ``status_code``, ``body``).

    Asked for legs, it adds status and body, null where it has no reply; the smallest
    ``reply_id`` of a leg counts."""
    first = F.min(F.struct("reply_id", "status_code", "body"))
    replies = service.groupBy(*LEG).agg(first.alias("r")).select(*LEG, "r.status_code", "r.body")
    return lambda legs: legs.join(replies, list(LEG), "left")


def requests_by_leg(pair_requests: DataFrame, patients: DataFrame, councillors: DataFrame, accounts: DataFrame) -> DataFrame:
    """``request_id`` and the leg of every distinct request whose people both have a point."""
    pairs = resolve_pair_keys(distinct_pairs(pair_requests), patients, councillors, accounts).where("p_located and c_located")
    ends = ("patient_lat", "patient_lng", "councillor_lat", "councillor_lng")
    legs = pairs.select("patient_id", "councillor_id", *[F.col(e).alias(c) for e, c in zip(ends, LEG)])
    reqs = distinct_requests(pair_requests.select("request_id", "patient_id", "councillor_id"))
    return reqs.join(legs, ["patient_id", "councillor_id"]).select("request_id", *LEG)


def fetch_for_requests(
    requests: DataFrame, route_responses: DataFrame, root: str, ask: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Ask once for every leg that ``requests`` (``request_id`` and leg) need and no usable answer covers.

    ``ask`` adds ``status_code`` and ``body`` to a frame of legs, null without a reply.  Returns a
    row per leg asked for.  Under ``root``, ``responses`` keeps all replies of all runs, so that a
    leg once answered is not asked for again; ``served`` says which requests each leg of this
    run serves, and ``totals`` how many requests became answerable."""
    spark = requests.sparkSession
    stored = read_latest(spark, f"{root}/responses")
    known = route_responses.select(*RESPONSE_COLUMNS)
    known = known if stored is None else known.unionByName(stored)
    needed = requests.join(usable_routes(known).select(*LEG), list(LEG), "left_anti")
    served = spark.read.parquet(write_version(needed, f"{root}/served"))
    asked = materialized(ask(served.groupBy(*LEG).agg(F.count(F.lit(1)).alias("requests"))), "asked_routes")

    start = known.agg(F.max("response_id")).first()[0] or 0
    new = asked.where(F.col("status_code").isNotNull()).withColumns({
        "response_id": F.lit(start + 1) + F.monotonically_increasing_id(), "fetched_at": F.current_timestamp(),
    }).select(*RESPONSE_COLUMNS)
    new = materialized(new, "fetched_routes")
    write_version(new if stored is None else stored.unionByName(new), f"{root}/responses")

    answers = usable_routes(new).select(*LEG, "distance", "travel_time_s")
    report = asked.join(answers, list(LEG), "left").select(
        *LEG, "requests", "status_code", F.col("distance").isNotNull().alias("answerable"), "distance", "travel_time_s"
    )
    report = materialized(report, "route_report")
    answerable = F.coalesce(F.sum(F.when(F.col("answerable"), F.col("requests"))), F.lit(0))
    write_version(report.agg(answerable.alias("requests_answerable")), f"{root}/totals")
    return report
