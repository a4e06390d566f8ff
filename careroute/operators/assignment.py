"""Capacity-bounded assignment of located patients to nearby councillors.

Rounds of proposals: every unassigned patient proposes at once to each councillor on its list
that still has capacity; each councillor accepts its closest proposers up to what it has left;
each patient keeps the nearest councillor that accepted it, and the places it did not keep stay
free for the next round.  Any councillor that receives a proposal accepts at least one, so every
round assigns someone, and the rounds end; no councillor ever exceeds its capacity.

A list holds a patient's nearest open councillors, found by an exact search.  Once most of those who
wait have a list on which all are full, they search again, for four times as many.  So a crowd far from
free places needs few searches, however large it is.  Patients equally far from a councillor are taken
in an order of that councillor's own; otherwise all would take the same few of a crowd at one point.
Each councillor's closest proposals are found with a salted two-stage top-n, so a councillor in a
crowded area does not pin one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careroute.operators.proximity import nearest
from careroute.session import materialized


def closest_within_capacity(proposals: DataFrame, salts: int) -> DataFrame:
    """Each councillor's ``left`` closest proposals, exactly.

    A two-stage top-n: first within (councillor, salt) slices, so a councillor with a huge
    share of the proposals is split over ``salts`` tasks; then per councillor over at most
    ``salts * left`` survivors, which the capacity bounds."""
    order = [F.col("distance_m"), F.xxhash64("patient_id", "councillor_id"), F.col("patient_id")]
    salted = proposals.withColumn("_salt", F.pmod(F.xxhash64("patient_id"), F.lit(salts)).cast("int"))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("councillor_id", "_salt").orderBy(*order))
    ).where(F.col("_r") <= F.col("left"))
    final = first.withColumn("_r", F.row_number().over(Window.partitionBy("councillor_id").orderBy(*order)))
    return final.where(F.col("_r") <= F.col("left")).drop("_r", "_salt", "left")


def less_taken(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """``rows`` (with ``councillor_id, left``) whose councillor has places left after those ``accepted``."""
    used = accepted.groupBy("councillor_id").agg(F.count(F.lit(1)).alias("_used"))
    left = F.col("left") - F.coalesce(F.col("_used"), F.lit(0))
    return rows.join(used, "councillor_id", "left").withColumn("left", left).drop("_used").where(F.col("left") > 0)


def assign(patients: DataFrame, councillors: DataFrame, candidates: int = 12) -> DataFrame:
    """``patients``: ``id, user_id, lat, lng``; ``councillors``: the same plus ``capacity``.

    Returns one row per patient: ``patient_id, councillor_id, distance_m, round, status``
    where status is ``assigned`` or ``no_capacity`` (every councillor but the patient's own user is
    full).  ``candidates`` is the length of the first lists.  Round state is written and read back,
    which keeps later rounds' plans short, gives them true sizes and survives lost executors."""
    keep = lambda df: materialized(df, "assignment")
    salts = int(patients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = keep(councillors.where(F.col("capacity") > 0).select(F.col("id").alias("councillor_id"), "user_id", "lat", "lng", F.col("capacity").cast("bigint").alias("left")))
    people = keep(patients.select(F.col("id").alias("patient_id"), "user_id", "lat", "lng"))
    waiting, asking, proposals = people.count(), 0, None
    done: list[DataFrame] = []
    recent: list[DataFrame] = []  # accepted since the last search
    while waiting > 0:
        if 2 * asking <= waiting:
            if recent:
                taken = reduce(DataFrame.unionByName, recent)
                places, people, recent = keep(less_taken(places, taken)), keep(people.join(taken, "patient_id", "left_anti")), []
            idle = people.join(proposals, "patient_id", "left_anti") if asking else people
            found = nearest(idle.withColumnRenamed("patient_id", "id"), places.withColumnRenamed("councillor_id", "id"), k=candidates)
            found = found.join(places.select("councillor_id", "left"), "councillor_id")
            proposals = keep(found.unionByName(proposals) if asking else found)
            candidates *= 4
            if proposals.isEmpty():
                break
        chosen = closest_within_capacity(proposals, salts).groupBy("patient_id").agg(F.min(F.struct("rank", "councillor_id", "distance_m")).alias("b"))
        accepted = keep(chosen.select("patient_id", "b.councillor_id", "b.distance_m", F.lit(len(done) + 1).alias("round")))
        done.append(accepted)
        recent.append(accepted)
        waiting -= accepted.count()
        proposals = keep(less_taken(proposals.join(accepted, "patient_id", "left_anti"), accepted))
        asking = proposals.agg(F.count_distinct("patient_id")).first()[0]
    if recent:
        people = people.join(reduce(DataFrame.unionByName, recent), "patient_id", "left_anti")
    out = people.select(
        "patient_id",
        F.lit(None).cast("bigint").alias("councillor_id"),
        F.lit(None).cast("double").alias("distance_m"),
        F.lit(None).cast("int").alias("round"),
        F.lit("no_capacity").alias("status"),
    )
    for part in done:
        out = out.unionByName(part.withColumn("status", F.lit("assigned")))
    return out
