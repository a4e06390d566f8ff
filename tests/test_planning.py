"""Learned travel time, capacity-bounded assignment and service areas."""

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from careroute.operators import travel_model as TM
from careroute.operators.assignment import assign
from careroute.plans import jobs
from tests.conftest import data_dir


def test_travel_time_model_holds_out_odd_legs(spark):
    base = data_dir("sf0.01")
    rr, c, a = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("route_responses", "councillors", "accounts"))
    scored, metric = TM.train_and_hold_out(rr, c, a)
    held = TM.labelled_legs(rr).where(F.pmod("response_id", F.lit(2)) == 1)
    assert scored.count() == held.count()
    assert scored.where(F.col("predicted_travel_time_s") <= 0).count() == 0
    assert metric.first().median_relative_error <= 0.25


def test_learned_estimates_only_fill_missing_routes(spark):
    base = data_dir("sf0.01")
    est = jobs.route_estimate_learned(spark, base)
    routes = jobs.pair_routes(spark, base).select("request_id", "travelTimeInSeconds")
    j = est.join(routes, "request_id")
    assert j.where("status = 'ok' AND travel_time_s <> travelTimeInSeconds").count() == 0
    assert j.where("estimated AND status <> 'no_route'").count() == 0
    assert j.where("status = 'no_route' AND NOT estimated").count() == 0
    assert est.count() == routes.count()


def test_a_crowd_at_one_point_needs_few_rounds(spark):
    point = "id long, user_id long, lat double, lng double"
    crowd = spark.createDataFrame([(i, i, 0.0, 0.0) for i in range(120)], point)
    far = spark.createDataFrame([(i, 1000 + i, 47.0, i / 100) for i in range(40)], point).withColumn("capacity", F.lit(3))
    rows = assign(crowd, far).collect()
    load = Counter(r.councillor_id for r in rows)
    assert len({r.patient_id for r in rows}) == len(rows) == 120
    assert load == {i: 3 for i in range(40)}
    assert max(r["round"] for r in rows) <= 20


def test_a_patient_is_not_assigned_to_themselves(spark):
    point = "id long, user_id long, lat double, lng double"
    people = spark.createDataFrame([(1, 7, 47.0, 8.0)], point)
    rows = assign(people, people.withColumn("capacity", F.lit(3))).collect()
    assert [(r.patient_id, r.councillor_id, r.status) for r in rows] == [(1, None, "no_capacity")]


def test_service_areas_cover_patients(spark):
    base = data_dir("sf0.01")
    out = jobs.service_area_clusters(spark, base)
    rows = out.collect()
    assert len({r.patient_id for r in rows}) == len(rows)
    assert all(r.distance_to_centre_m >= 0 for r in rows)
    sizes = {}
    for r in rows:
        sizes[r.area_id] = sizes.get(r.area_id, 0) + 1
    assert all(sizes[r.area_id] == r.area_patients for r in rows)
