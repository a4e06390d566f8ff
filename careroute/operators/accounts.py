"""Account snapshots: the current row per id, its point, and reports over accounts.

An account id may appear in many versions and as exact repeats.  The *current* row of an
id is the one with the latest ``updated`` instant, ties broken by the greatest e-mail.
It is found with one grouped ``max`` over a struct that starts with (updated, email):
the aggregate is combined map-side, so a hot id costs one row per task in the shuffle,
and the choice is fully deterministic (later struct fields break any remaining tie).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.functions.geo import has_point
from careroute.functions.ordering import positions
from careroute.functions.text import folded, with_region_key
from careroute.session import materialized

SENSITIVE = ("password", "national_identity")

# Every field path of the declared account schema, in schema order.
ACCOUNT_FIELD_PATHS = (
    "id", "created", "updated", "email", "password", "first_name", "last_name", "gender",
    "phone_number", "address", "address.address", "address.location", "address.location.lat",
    "address.location.lng", "address.placeId", "address.region", "national_identity", "role",
    "is_active",
)


def instant(c: Column | str) -> Column:
    """An ISO-8601 text instant as a timestamp (fraction optional, ``Z`` for UTC); null if unreadable."""
    return F.try_to_timestamp(F.col(c) if isinstance(c, str) else c)


# After (updated, email), exact ties are broken by having a whole point, then by the point, the
# region, activity and role, a present value beating null, so every report picks the same current row.  Only
# those leaves of the address are read, so long street texts are never scanned for it.
def _tie_break() -> list[Column]:
    return [
        has_point(F.col("address.location.lat"), F.col("address.location.lng")).alias("_whole_point"),
        F.col("address.location.lat").alias("lat"),
        F.col("address.location.lng").alias("lng"),
        F.col("address.region").alias("region"),
        F.col("is_active"),
        F.col("role"),
    ]


TIE_BREAK = ("lat", "lng", "region", "is_active", "role")


def current_row_order(accounts: DataFrame, fields: Sequence[str] = ()) -> Column:
    """The struct whose maximum per id is the current row: (updated, email, tie-break, fields)."""
    rest = [f for f in fields if f not in ("id", "email", *TIE_BREAK)]
    return F.struct(
        instant("updated").alias("updated_ts"),
        F.col("email"),
        *_tie_break(),
        *[F.col(f) for f in rest],
    )


def current_accounts(accounts: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """One row per id: ``id, updated_ts, email``, the current point (``lat, lng``),
    ``region``, ``is_active``, ``role`` and any other ``fields`` of its current row."""
    latest = F.max(current_row_order(accounts, fields))
    return accounts.groupBy("id").agg(latest.alias("_cur")).select("id", "_cur.*").drop("_whole_point")


def account_points(current: DataFrame) -> DataFrame:
    """``account_id, region, lat, lng, located`` from a current-accounts frame."""
    return current.select(
        F.col("id").alias("account_id"),
        "region",
        "lat",
        "lng",
        has_point(F.col("lat"), F.col("lng")).alias("located"),
    )


def current_points(accounts: DataFrame) -> DataFrame:
    """Current point and region per account id (only those address leaves are read)."""
    return account_points(current_accounts(accounts))


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """One current row per account with its version count, without sensitive fields.

    ``versions`` counts distinct rows.  Rows are told apart by a 96-bit hash of all their
    columns (xxhash64 and murmur3), so only (id, hash) pairs are shuffled for the count,
    never the full rows; two different versions of one id colliding in all 96 bits is not
    a practical concern.
    """
    cols = [F.col(c) for c in accounts.columns]
    cols += [c.isNull() for c in cols]  # hashes skip nulls, so their places count as well
    row_hash = F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))
    latest = F.max(current_row_order(accounts))
    g = accounts.groupBy("id").agg(latest.alias("c"), F.countDistinct(row_hash).alias("versions"))
    return g.select(
        "id",
        F.col("c.updated_ts").alias("updated"),
        F.col("c.email").alias("email"),
        F.col("c.region").alias("region"),
        F.col("c.lat").alias("lat"),
        F.col("c.lng").alias("lng"),
        F.col("c.role").alias("role"),
        F.col("c.is_active").alias("is_active"),
        "versions",
    )


def account_moves(accounts: DataFrame) -> DataFrame:
    """Every change of an account's point between consecutive versions.

    Versions with the same ``updated`` merge into the one with the greatest e-mail.  A
    missing point (any of address, location, lat, lng null) is one distinct value.
    Consecutive versions are found by skew-safe positions and an equi-join on
    (id, position), not by a window over all versions of an id.
    """
    lat, lng = F.col("address.location.lat"), F.col("address.location.lng")
    ok = has_point(lat, lng)
    per_instant = (
        accounts.select(
            "id",
            instant("updated").alias("ts"),
            "email",
            F.when(ok, lat).alias("lat"),
            F.when(ok, lng).alias("lng"),
        )
        .where(F.col("ts").isNotNull())
        .groupBy("id", "ts")
        .agg(F.max(F.struct("email", "lat", "lng")).alias("v"))
        .select("id", "ts", F.col("v.lat").alias("lat"), F.col("v.lng").alias("lng"))
    )
    numbered = positions(per_instant, ["id"], [F.col("ts")], out="pos")
    prev = numbered.select(
        "id", (F.col("pos") + 1).alias("pos"), F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng")
    )
    pairs = numbered.join(prev, ["id", "pos"])
    moved = ~(F.col("lat").eqNullSafe(F.col("from_lat")) & F.col("lng").eqNullSafe(F.col("from_lng")))
    return pairs.where(moved).select(
        "id",
        F.col("ts").alias("moved_at"),
        "from_lat",
        "from_lng",
        F.col("lat").alias("to_lat"),
        F.col("lng").alias("to_lng"),
    )


def accounts_per_region(accounts: DataFrame) -> DataFrame:
    """Current accounts per region key (trimmed, NFC, lower-cased), with located, active
    and stated-patient counts.  Counts are first taken per stored spelling, so the
    normalization touches one row per spelling, then summed per key."""
    cur = current_accounts(accounts)
    lat, lng = F.col("lat"), F.col("lng")
    per_spelling = cur.groupBy("region").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(has_point(lat, lng), 1)).alias("located"),
        F.count(F.when(F.col("is_active"), 1)).alias("active"),
        F.count(F.when(folded(F.col("role")) == "patient", 1)).alias("patients_stated"),
    )
    keyed = with_region_key(per_spelling, "region")
    return keyed.groupBy("region_key").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("accounts", "located", "active", "patients_stated")]
    )


def _path_missing(path: str) -> Column:
    parts = path.split(".")
    cond = F.col(parts[0]).isNull()
    for i in range(2, len(parts) + 1):
        cond = cond | F.col(".".join(parts[:i])).isNull()
    return cond


def account_field_completeness(accounts: DataFrame) -> DataFrame:
    """How many current accounts miss each field path (null, or an enclosing struct null).

    One aggregation computes every count; the result is unpivoted to one row per path.
    """
    cur = current_accounts(accounts, [c for c in accounts.columns if c not in ("id", "is_active", "role")])
    sums = [F.count(F.when(_path_missing(p), 1)).alias(p.replace(".", "__")) for p in ACCOUNT_FIELD_PATHS]
    agg = cur.agg(F.count(F.lit(1)).alias("_total"), *sums)
    stack = ", ".join(f"'{p}', `{p.replace('.', '__')}`" for p in ACCOUNT_FIELD_PATHS)
    return agg.select(
        F.expr(f"stack({len(ACCOUNT_FIELD_PATHS)}, {stack}) as (field, missing)"), F.col("_total").alias("total")
    ).select("field", F.col("missing").cast("bigint"), F.col("total").cast("bigint"))


def account_identity_groups(accounts: DataFrame) -> DataFrame:
    """Connected components of account ids linked by a shared e-mail (trimmed, lower-cased)
    or an identical national identity.

    The graph is bipartite (id -- identity token), so no pairs of ids are ever built.  Every
    id holds a label, the smallest id it knows of.  In each round all ids of one label take
    the smallest label that any of them meets through a token, and then their label's own
    label.  The reach doubles from round to round, so long chains need few rounds.
    """
    tokens = (
        accounts.select("id", F.concat(F.lit("e:"), folded(F.col("email"))).alias("token"))
        .unionByName(accounts.select("id", F.concat(F.lit("n:"), F.col("national_identity")).alias("token")))
        .where(F.col("token").isNotNull())
        .distinct()
    )
    # Only tokens shared by two or more ids can link anything.
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("token")
    edges = materialized(tokens.join(shared, "token"), "identity_edges")
    labels = materialized(edges.select("id", F.col("id").alias("label")).distinct(), "identity_labels")
    while True:
        met = edges.join(labels, "id").groupBy("token").agg(F.min("label").alias("label"))
        seen = edges.join(met, "token").groupBy("id").agg(F.min("label").alias("seen"))
        step = labels.join(seen, "id")
        if step.where("seen < label").isEmpty():
            break
        least = step.groupBy("label").agg(F.min("seen").alias("least"))
        moved = materialized(step.join(least, "label").select("id", F.col("least").alias("label")), "identity_moved")
        onward = moved.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = materialized(moved.join(onward, "label").select("id", F.col("next").alias("label")), "identity_labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where("group_size >= 2")
        .select("id", F.col("label").alias("group_id"), F.col("group_size").cast("bigint"))
    )


MERGED_COLUMNS = ("id", "updated", "email", "region", "lat", "lng", "role", "is_active")


def snapshot_rows(accounts: DataFrame, *extra: Column) -> DataFrame:
    """Account snapshots in the merged-table shape (no sensitive fields), plus ``extra``."""
    return accounts.select(
        *extra,
        "id",
        instant("updated").alias("updated"),
        "email",
        F.col("address.region").alias("region"),
        F.col("address.location.lat").alias("lat"),
        F.col("address.location.lng").alias("lng"),
        "role",
        "is_active",
    )


def merge_snapshots(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of snapshot rows into a current-accounts table keyed by id.

    A row replaces the target's when its ``updated`` is later, or equal with a greater
    e-mail; further ties go as in ``current_row_order``.  The merge is a grouped max, so it is order-free and idempotent: merging a
    batch twice, or batches in any split and order, gives the same table.
    """
    rows = batch if target is None else target.unionByName(batch)
    whole_point = has_point(F.col("lat"), F.col("lng")).alias("_whole_point")
    best = F.max(F.struct("updated", "email", whole_point, "lat", "lng", "region", "is_active", "role"))
    return rows.groupBy("id").agg(best.alias("r")).select("id", *[f"r.{c}" for c in MERGED_COLUMNS[1:]])
