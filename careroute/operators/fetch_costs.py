"""What the calls of the routing service cost, by the requests they were made for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.operators.routing import distinct_requests, usable_routes


def route_fetch_costs(route_responses: DataFrame, links: DataFrame, pair_requests: DataFrame) -> DataFrame:
    """Share every stored call, which costs 1, equally among the requests it was made for.

    ``links`` has response_id and request_id; repeated links count once, and those to calls that
    aren't stored not at all.  Returns request_id, channel (null if unknown), calls, cost and
    wasted_cost, the part that went into calls without a usable answer.  Calls made for no
    request are in one row with a null request_id.  All costs together equal the number of calls."""
    usable = usable_routes(route_responses).select("response_id", F.lit(False).alias("wasted"))
    calls = route_responses.select("response_id").join(usable, "response_id", "left")
    made_for = links.where("request_id is not null").select("response_id", "request_id").distinct()
    sharers = made_for.groupBy("response_id").agg(F.count(F.lit(1)).alias("sharers"))
    shared = calls.join(sharers, "response_id", "left").join(made_for, "response_id", "left")
    share = 1 / F.coalesce("sharers", F.lit(1))
    costs = shared.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(share).alias("cost"), F.sum(F.when(F.coalesce("wasted", F.lit(True)), share).otherwise(0.0)).alias("wasted_cost")
    )
    channels = distinct_requests(pair_requests.select("request_id", "channel"))
    return costs.join(channels, "request_id", "left").select("request_id", "channel", "calls", "cost", "wasted_cost")
