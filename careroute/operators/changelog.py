"""Replay a key-value store's change log (SET, INCR, RPUSH, DEL) as table operators.

Commands of a key apply in ``seq`` order; ``op`` is case-insensitive.  A key's *live
history* is its commands after its last DEL.  Everything is a grouped aggregate or an
equi-join on ``key``, combined map-side, so a key holding a large share of the log does
not pin one task; list positions use the skew-safe ``positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careroute.functions.ordering import positions
from careroute.functions.time import utc_date

KINDS = {"str:": "string", "ctr:": "counter", "list:": "list"}


def normalized(log: DataFrame) -> DataFrame:
    return log.withColumn("op", F.upper(F.col("op")))


def live_history(log: DataFrame) -> DataFrame:
    """Rows after each key's last DEL (all rows for keys never deleted), ops upper-cased."""
    n = normalized(log)
    last_del = n.where(F.col("op") == "DEL").groupBy("key").agg(F.max("seq").alias("_last_del"))
    j = n.join(last_del, "key", "left")
    return j.where(F.col("_last_del").isNull() | (F.col("seq") > F.col("_last_del"))).drop("_last_del")


def kv_apply_deletes(log: DataFrame) -> DataFrame:
    return live_history(log.select("seq", "op", "key", "value")).select("seq", "op", "key", "value")


def kv_latest(log: DataFrame) -> DataFrame:
    """Current value of every key whose live history has a SET (the greatest-seq SET)."""
    s = live_history(log.select("seq", "op", "key", "value")).where(F.col("op") == "SET")
    return s.groupBy("key").agg(F.max_by("value", "seq").alias("value"))


def kv_get(log: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """GET for each requested key (default: every ``str:`` key ever written); null if absent."""
    if requested is None:
        requested = log.select("key").where(F.col("key").startswith("str:")).distinct()
    return requested.join(kv_latest(log), "key", "left").select("key", "value")


def kv_counters(log: DataFrame) -> DataFrame:
    live = live_history(log.select("seq", "op", "key")).where(F.col("op") == "INCR")
    return live.groupBy("key").agg(F.count(F.lit(1)).alias("counter"))


def kv_lists(log: DataFrame) -> DataFrame:
    """One row per item of every live list: ``key, pos, value`` (pos 0 is the oldest)."""
    pushes = live_history(log.select("seq", "op", "key", "value")).where(F.col("op") == "RPUSH")
    return positions(pushes, ["key"], [F.col("seq")], out="pos").select("key", "pos", "value")


def kv_list_range(log: DataFrame, start: int = -3, stop: int = -1) -> DataFrame:
    """LRANGE key start stop for every live list, inclusive, negatives from the end.

    If both ends count from the same side, only that many items per list and task are shuffled."""
    if (start < 0) != (stop < 0):
        items = kv_lists(log)
        length = items.groupBy("key").agg(F.count(F.lit(1)).alias("_len"))
        low, high = ((F.lit(n) if n >= 0 else F.col("_len") + n) for n in (start, stop))
        return items.join(length, "key").where((F.col("pos") >= low) & (F.col("pos") <= high)).select("key", "pos", "value")
    pushes = live_history(log.select("seq", "op", "key", "value")).where(F.col("op") == "RPUSH")
    from_end = start < 0
    order = Window.partitionBy("key").orderBy(F.desc("seq") if from_end else "seq")
    near, far = (-stop, -start) if from_end else (start + 1, stop + 1)
    found = pushes.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= far).where(F.col("_rank") >= near)
    if not from_end:
        return found.select("key", (F.col("_rank") - 1).alias("pos"), "value")
    length = pushes.groupBy("key").agg(F.count(F.lit(1)).alias("_len"))
    return found.join(length, "key").select("key", (F.col("_len") - F.col("_rank")).cast("int").alias("pos"), "value")


def key_kind(key) -> "F.Column":
    c = F.when(F.lit(False), F.lit(None))
    for prefix, kind in KINDS.items():
        c = c.when(key.startswith(prefix), F.lit(kind))
    return c


def replay_rows(live: DataFrame) -> DataFrame:
    """The store's state from live-history rows: one row per key."""
    op = F.col("op")
    is_set, is_push = op == "SET", op == "RPUSH"
    g = live.groupBy("key").agg(
        F.max_by(F.when(is_set, F.col("value")), F.when(is_set, F.col("seq"))).alias("_sv"),
        F.count(F.when(op == "INCR", 1)).alias("_ctr"),
        F.array_sort(F.collect_list(F.when(is_push, F.struct("seq", "value")))).alias("_items"),
    )
    kind = key_kind(F.col("key"))
    return g.select(
        "key",
        kind.alias("kind"),
        F.when(kind == "string", F.col("_sv")).alias("string_value"),
        F.when(kind == "counter", F.col("_ctr")).cast("bigint").alias("counter"),
        F.when(kind == "list", F.transform("_items", lambda x: x["value"])).alias("items"),
    )


def kv_replay_state(log: DataFrame) -> DataFrame:
    """Every live key with its kind and value (string, counter, or list items in order).

    A list's items are one array in one row by definition of the output; the other kinds
    are plain aggregates."""
    return replay_rows(live_history(log.select("seq", "op", "key", "value")))


def kv_key_activity_daily(log: DataFrame) -> DataFrame:
    """Commands and distinct keys per UTC day, key kind (text before ':') and op."""
    kind = F.split(F.col("key"), ":", 2).getItem(0)
    return (
        log.select(utc_date(F.col("logged_at")).alias("day"), kind.alias("kind"), F.upper("op").alias("op"), "key")
        .groupBy("day", "kind", "op")
        .agg(F.count(F.lit(1)).alias("commands"), F.countDistinct("key").alias("keys"))
    )


def kv_top_keys(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with most commands (ties by key), ranked from 1; a top-k, not a sort."""
    counts = log.groupBy("key").agg(F.count(F.lit(1)).alias("commands"))
    top = counts.orderBy(F.col("commands").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("commands").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).alias("rank"), "key", "commands")
