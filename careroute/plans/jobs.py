"""Jobs over a folder of tables (``<base>/<table>.parquet``), one function per report.

Each takes ``(spark, base)`` and returns a lazy DataFrame; nothing runs until the caller
acts on it, except the jobs that must write (publishing, snapshots, ingestion, merges),
which return the rows read back.  Those take ``root``, the folder they keep their tables and
stream checkpoints in: a later call with the same folder goes on from what is there.  By
default each call has a fresh one under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.operators import accounts as A
from careroute.operators import analytics as AN
from careroute.operators import changelog as KV
from careroute.operators import roles as R
from careroute.operators import routing as RT
from careroute.sources.tables import read_table


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def _routing_inputs(spark, base):
    return _t(spark, base, "pair_requests", "patients", "councillors", "accounts", "route_responses")


# Accounts


def latest_accounts(spark: SparkSession, base: str) -> DataFrame:
    return A.latest_accounts(*_t(spark, base, "accounts"))


def account_moves(spark: SparkSession, base: str) -> DataFrame:
    return A.account_moves(*_t(spark, base, "accounts"))


def accounts_per_region(spark: SparkSession, base: str) -> DataFrame:
    return A.accounts_per_region(*_t(spark, base, "accounts"))


def account_field_completeness(spark: SparkSession, base: str) -> DataFrame:
    return A.account_field_completeness(*_t(spark, base, "accounts"))


def account_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    return A.account_identity_groups(*_t(spark, base, "accounts"))


def orphan_role_rows(spark: SparkSession, base: str) -> DataFrame:
    return R.orphan_role_rows(*_t(spark, base, "accounts", "patients", "councillors"))


def accounts_with_many_patients(spark: SparkSession, base: str) -> DataFrame:
    return R.accounts_with_many_patients(*_t(spark, base, "accounts", "patients"))


def role_text_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return R.role_text_mismatch(*_t(spark, base, "accounts", "patients", "councillors"))


# Projections and role joins


def project_nested(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.projections import project_nested as op

    return op(*_t(spark, base, "accounts"))


def flatten_nested(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.projections import flatten_nested as op

    return op(*_t(spark, base, "accounts"))


def pack_location(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.projections import pack_location as op

    return op(*_t(spark, base, "accounts"))


def patient_accounts_wide(spark: SparkSession, base: str) -> DataFrame:
    accounts, patients = _t(spark, base, "accounts", "patients")
    return R.located_roles(patients, accounts)


def councillor_accounts_wide(spark: SparkSession, base: str) -> DataFrame:
    accounts, councillors = _t(spark, base, "accounts", "councillors")
    return R.located_roles(councillors, accounts)


def dual_role_users(spark: SparkSession, base: str) -> DataFrame:
    return R.dual_role_users(*_t(spark, base, "patients", "councillors"))


def preview_patient_locations(spark: SparkSession, base: str) -> DataFrame:
    accounts, patients = _t(spark, base, "accounts", "patients")
    return R.preview_located(R.located_role_keys(patients, accounts), 20)


# Routing


def pair_routes(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Answer every request, write the answers as the result table's next version and read it back."""
    from careroute.session import new_work_dir
    from careroute.sinks.versioned import write_version

    answers = RT.pair_routes(*_routing_inputs(spark, base))
    return spark.read.schema(answers.schema).parquet(write_version(answers, root or new_work_dir(spark, "pair_routes")))


def answers_when_asked(spark: SparkSession, base: str) -> DataFrame:
    """The answer each request could get when it was made, by the accounts and routes of that time."""
    from careroute.operators.history import answers_when_asked as op

    return op(*_routing_inputs(spark, base))


def route_fetch_for_requests(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fetch every leg that requests need and no stored answer covers, and say which become answerable.

    The replies come from the ``route_service`` table."""
    from careroute.operators.route_fetch import fetch_for_requests, replies_of, requests_by_leg
    from careroute.session import new_work_dir

    reqs, patients, councillors, accounts, stored = _routing_inputs(spark, base)
    ask = replies_of(read_table(spark, base, "route_service"))
    root = root or new_work_dir(spark, "route_fetch_for_requests")
    return fetch_for_requests(requests_by_leg(reqs, patients, councillors, accounts), stored, root, ask)


def pair_route_responses(spark: SparkSession, base: str) -> DataFrame:
    return RT.pair_route_responses(RT.pair_routes(*_routing_inputs(spark, base)))


def resolve_pairs(spark: SparkSession, base: str) -> DataFrame:
    return RT.resolve_pairs(*_t(spark, base, "pair_requests", "patients", "councillors", "accounts"))


def route_requests(spark: SparkSession, base: str) -> DataFrame:
    return RT.route_requests(*_routing_inputs(spark, base))


def route_estimate(spark: SparkSession, base: str) -> DataFrame:
    return RT.route_estimate(*_t(spark, base, "pair_requests", "patients", "councillors", "accounts"))


def route_latest_per_leg(spark: SparkSession, base: str) -> DataFrame:
    return RT.route_latest_per_leg(*_t(spark, base, "route_responses"))


def route_response_errors(spark: SparkSession, base: str) -> DataFrame:
    return RT.route_response_errors(*_t(spark, base, "route_responses"))


# Reports


def region_travel_stats(spark: SparkSession, base: str) -> DataFrame:
    return AN.region_travel_stats(*_routing_inputs(spark, base))


def approx_travel_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_travel_time_quantiles(*_routing_inputs(spark, base))


def patient_travel_burden(spark: SparkSession, base: str) -> DataFrame:
    return AN.patient_travel_burden(*_routing_inputs(spark, base))


def pair_status_daily(spark: SparkSession, base: str) -> DataFrame:
    return AN.pair_status_daily(*_routing_inputs(spark, base))


def route_detour_factor(spark: SparkSession, base: str) -> DataFrame:
    return AN.route_detour_factor(*_t(spark, base, "route_responses", "councillors", "accounts"))


def councillor_demand_daily(spark: SparkSession, base: str) -> DataFrame:
    return AN.councillor_demand_daily(*_t(spark, base, "pair_requests"))


def councillor_load_weekly(spark: SparkSession, base: str) -> DataFrame:
    return AN.councillor_load_weekly(*_t(spark, base, "pair_requests", "councillors"))


def region_demand_weekly(spark: SparkSession, base: str) -> DataFrame:
    return AN.region_demand_weekly(*_t(spark, base, "pair_requests", "councillors", "accounts"))


def late_request_report(spark: SparkSession, base: str) -> DataFrame:
    return AN.late_request_report(*_t(spark, base, "pair_requests"))


def duplicate_request_report(spark: SparkSession, base: str) -> DataFrame:
    return AN.duplicate_request_report(*_t(spark, base, "pair_requests"))


def approx_distinct_patients_per_councillor(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_distinct_patients_per_councillor(*_t(spark, base, "pair_requests"))


def approx_heavy_councillors(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_heavy_councillors(*_t(spark, base, "pair_requests"))


def audit_sample_requests(spark: SparkSession, base: str) -> DataFrame:
    return AN.audit_sample_requests(*_t(spark, base, "pair_requests"))


# Key-value change log


def kv_apply_deletes(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_apply_deletes(*_t(spark, base, "kv_log"))


def kv_latest(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_latest(*_t(spark, base, "kv_log"))


def kv_get(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_get(*_t(spark, base, "kv_log"))


def kv_counters(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_counters(*_t(spark, base, "kv_log"))


def kv_lists(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_lists(*_t(spark, base, "kv_log"))


def kv_list_range(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_list_range(*_t(spark, base, "kv_log"), start=-3, stop=-1)


def kv_replay_state(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_replay_state(*_t(spark, base, "kv_log"))


def kv_key_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_key_activity_daily(*_t(spark, base, "kv_log"))


def kv_top_keys(spark: SparkSession, base: str) -> DataFrame:
    return KV.kv_top_keys(*_t(spark, base, "kv_log"), n=10)


# Keyed store, documents and snapshots


def hash_state_documents(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.documents import decode_documents

    return decode_documents(*_t(spark, base, "hash_state"))


def route_fetch_costs(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.fetch_costs import route_fetch_costs as op

    return op(*_t(spark, base, "route_responses", "route_fetch_requests", "pair_requests"))


def merge_duplicate_people(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.people import merge_duplicate_people as op

    return op(*_t(spark, base, "accounts", "patients", "councillors"))


def location_lookup_batch(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.lookups import location_lookup_batch as op

    return op(*_t(spark, base, "location_lookups", "patients", "councillors", "accounts"))


def _publish(spark: SparkSession, base: str, role_table: str, namespace: str, root: str | None) -> DataFrame:
    from careroute.operators.documents import location_documents
    from careroute.session import new_work_dir
    from careroute.sinks import hash_store

    accounts, roles, state = _t(spark, base, "accounts", role_table, "hash_state")
    root = root or new_work_dir(spark, "hash_store")
    if hash_store.read_namespace(spark, root, namespace) is None:
        hash_store.seed(spark, state.where(F.col("namespace") == namespace), root)
    out = hash_store.publish(spark, location_documents(roles, accounts), root, namespace)
    return out.select("namespace", "field", "value")


def publish_patient_locations(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert one document per patient account into the 'joined_table' hash; returns the
    namespace's new state as written."""
    from careroute.operators.documents import PATIENT_HASH

    return _publish(spark, base, "patients", PATIENT_HASH, root)


def publish_councillor_locations(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert one document per councillor account into the 'joined_table_1' hash."""
    from careroute.operators.documents import COUNCILLOR_HASH

    return _publish(spark, base, "councillors", COUNCILLOR_HASH, root)


def key_json_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every located patient's and councillor's JSON document with the account id it holds."""
    from careroute.operators.documents import COUNCILLOR_HASH, DOC_FIELDS, PATIENT_HASH, key_json_documents as keyed, rows_to_json

    accounts, patients, councillors = _t(spark, base, "accounts", "patients", "councillors")

    def documents(roles: DataFrame, namespace: str) -> DataFrame:
        docs = keyed(rows_to_json(R.located_role_keys(roles, accounts).select(*DOC_FIELDS)))
        role_id = F.get_json_object("value", "$.id").cast("bigint").alias("id")
        return docs.select(F.lit(namespace).alias("namespace"), role_id, F.col("field").cast("bigint").alias("account_id"), F.col("value").alias("document"))

    return documents(patients, PATIENT_HASH).unionByName(documents(councillors, COUNCILLOR_HASH))


def rows_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Every located patient and councillor, all columns, as one JSON document per row."""
    accounts, patients, councillors = _t(spark, base, "accounts", "patients", "councillors")

    def documents(roles: DataFrame, role: str) -> DataFrame:
        located = R.located_roles(roles, accounts)
        return located.select(F.lit(role).alias("role"), "id", F.to_json(F.struct(*located.columns)).alias("document"))

    return documents(patients, "patient").unionByName(documents(councillors, "councillor"))


def _all_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents of both location hashes, with their namespace."""
    from careroute.operators.documents import COUNCILLOR_HASH, PATIENT_HASH, location_documents

    accounts, patients, councillors = _t(spark, base, "accounts", "patients", "councillors")
    new = location_documents(patients, accounts).select(F.lit(PATIENT_HASH).alias("namespace"), "field", "value")
    return new.unionByName(
        location_documents(councillors, accounts).select(F.lit(COUNCILLOR_HASH).alias("namespace"), "field", "value")
    )


def publish_change_set(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.documents import change_set

    return change_set(_all_documents(spark, base), read_table(spark, base, "hash_state"))


def sync_external_store(spark: SparkSession, base: str, connect, together: Column | None = None) -> DataFrame:
    """Send new and changed location documents to the store that ``connect`` opens a client for;
    returns the documents that were sent (see ``sinks.external_store``)."""
    from careroute.sinks.external_store import sync_documents

    return sync_documents(_all_documents(spark, base), connect, together=together)


def snapshot_councillor_locations(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the located councillors as the 'councillor_locations' snapshot and read it back."""
    from careroute.session import new_work_dir
    from careroute.sinks.snapshot import read_snapshot, write_snapshot

    accounts, councillors = _t(spark, base, "accounts", "councillors")
    root = root or new_work_dir(spark, "snapshots")
    write_snapshot(R.located_role_keys(councillors, accounts), root, "councillor_locations")
    return read_snapshot(spark, root, "councillor_locations")


def merge_account_snapshots(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Apply the account snapshots batch by batch (one batch per calendar quarter of
    ``created``) to a written current-accounts table; each merge writes the accounts of its batch."""
    from careroute.session import new_work_dir
    from careroute.sinks.keyed_table import read_keyed, write_changes

    accounts = read_table(spark, base, "accounts")
    rows = A.snapshot_rows(accounts, F.date_trunc("quarter", A.instant("created")).alias("_batch"))
    root = root or new_work_dir(spark, "current_accounts")
    keys = [r[0] for r in rows.select("_batch").distinct().orderBy("_batch").collect()]
    for key in keys:
        batch = rows.where(F.col("_batch").eqNullSafe(F.lit(key))).drop("_batch")
        current = read_keyed(spark, root, ["id"])
        known = None if current is None else current.join(batch.select("id").distinct(), "id", "left_semi")
        write_changes(A.merge_snapshots(known, batch), root, ["id"])
    return read_keyed(spark, root, ["id"]).select(*A.MERGED_COLUMNS)


# Landing raw records


def ingest_account_records(spark: SparkSession, base: str) -> DataFrame:
    """Validate landed account records in one pass into a table partitioned by outcome:
    the typed accounts (declared nested shape) and the quarantine (landing_id, reason).
    Returns the typed rows, flattened, as read back."""
    from careroute.session import new_work_dir
    from careroute.sources import records as REC

    root = new_work_dir(spark, "account_ingest")
    landed = REC.land_accounts(read_table(spark, base, "account_records"))
    landed.write.partitionBy("outcome").parquet(root)
    return REC.flat_accounts(spark.read.schema(landed.schema).parquet(root).where("outcome = 'valid'"))


def parse_accounts_strict(spark: SparkSession, base: str) -> DataFrame:
    """Type landed account records under the strict variant; passing rows and the
    quarantine are written in one pass, partitioned by outcome."""
    from careroute.session import new_work_dir
    from careroute.sources import records as REC

    root = new_work_dir(spark, "strict_accounts")
    landed = REC.land_strict_accounts(read_table(spark, base, "account_records"))
    landed.write.partitionBy("outcome").parquet(root)
    return spark.read.schema(landed.schema).parquet(root).where("outcome = 'valid'").select(*REC.STRICT_COLUMNS)


def ingest_all_or_nothing(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load landed accounts under the strict schema only if all of them meet it; returns how many
    records break which requirement (no rows if the accounts were loaded)."""
    from careroute.session import new_work_dir
    from careroute.sources.strict_load import SchemaMismatch, load_all_or_nothing

    counts = []
    try:
        load_all_or_nothing(read_table(spark, base, "account_records"), root or new_work_dir(spark, "accounts_all_or_nothing"))
    except SchemaMismatch as stopped:
        counts = stopped.counts
    return spark.createDataFrame(counts, "path string, problem string, records long, first_landing_id long")


def ingest_growing_schema(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land all records, one table per collection, and list how each field's type came about."""
    from careroute.session import new_work_dir
    from careroute.sources import growing_schema as GS

    root = root or new_work_dir(spark, "growing_schema")
    GS.land(read_table(spark, base, "account_records"), root)
    return GS.history(spark, root).withColumn("path", F.array_join("path", ".")).withColumnRenamed("path", "field")


def landing_to_store(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Type landed records, locate patients and councillors, and publish both location hashes.

    The typed accounts and the quarantine are written under ``root``, as is the store, which starts
    out with ``hash_state``.  Returns the store's whole state."""
    from careroute.operators.documents import COUNCILLOR_HASH, PATIENT_HASH, documents_of
    from careroute.session import new_work_dir
    from careroute.sinks import hash_store
    from careroute.sinks.versioned import read_latest, write_version
    from careroute.sources import records as REC

    root = root or new_work_dir(spark, "landing_to_store")
    records, before = _t(spark, base, "account_records", "hash_state")
    write_version(REC.land_accounts(records), f"{root}/accounts")
    validated = REC.validate_roles(records).checkpoint()
    write_version(REC.quarantine(validated), f"{root}/role_quarantine")
    accounts = read_latest(spark, f"{root}/accounts").where("outcome = 'valid'")
    place = accounts.select("landing_id", "collection", "id", "address.region", "address.location.lat", "address.location.lng")
    points = REC.latest_landings(place, records, F.col("id")).select(F.col("id").alias("account_id"), "region", "lat", "lng")
    roles = REC.latest_landings(REC.role_summary(validated), records, F.col("id"))
    located = roles.join(points, roles["user_id"] == points["account_id"])

    store = f"{root}/store"
    states = []
    for collection, namespace in (("patient", PATIENT_HASH), ("councillor", COUNCILLOR_HASH)):
        if hash_store.read_namespace(spark, store, namespace) is None:
            hash_store.seed(spark, before.where(F.col("namespace") == namespace), store)
        states.append(hash_store.publish(spark, documents_of(located.where(F.col("collection") == collection)), store, namespace))
    return states[0].unionByName(states[1]).select("namespace", "field", "value")


def role_accounts_aliased(spark: SparkSession, base: str) -> DataFrame:
    """Landed patients and councillors with the coordinates of landed accounts, whose ids are text."""
    from careroute.session import materialized
    from careroute.sources import records as REC

    # Written before anything filters them: a filter would repeat the parse for each of its checks.
    records = read_table(spark, base, "account_records")
    typed = materialized(REC.land_strict_accounts(records), "strict_accounts")
    valid = typed.where("outcome = 'valid'").select("collection", *REC.STRICT_COLUMNS)
    accounts = REC.latest_landings(valid, records, R.decimal_id("id"))
    points = accounts.select(F.col("id").alias("account_id"), "region", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    roles = REC.latest_landings(REC.role_summary(REC.validate_roles(records).checkpoint()), records, F.col("id"))

    def joined(role: str) -> DataFrame:
        found = R.role_accounts_aliased(points, roles.where(F.col("collection") == role), role)
        return found.select(
            F.lit(role).alias("role"), "account_id", "region", "latitude", "longitude",
            F.col(f"{role}_id").alias("role_id"), F.col(f"{role}_user_id").alias("role_user_id"),
        )

    return joined("patient").unionByName(joined("councillor"))


def infer_role_schema(spark: SparkSession, base: str) -> DataFrame:
    from careroute.sources.records import role_fields

    return role_fields(read_table(spark, base, "account_records"))


def ingest_role_records(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write one typed table per role collection (every field any record carries) and a
    quarantine; return the common role columns of the valid rows.  Each run writes new versions."""
    from careroute.session import new_work_dir
    from careroute.sinks.versioned import write_version
    from careroute.sources import records as REC

    root = root or new_work_dir(spark, "role_ingest")
    records = read_table(spark, base, "account_records")
    validated = REC.validate_roles(records).checkpoint()
    fields = REC.role_fields(validated.where("reason is null").select("landing_id", "collection", "record")).collect()
    for coll in REC.ROLE_COLLECTIONS:
        schema = [(r["field"], r["spark_type"]) for r in fields if r["collection"] == coll]
        if schema:
            write_version(REC.typed_role_table(validated, coll, schema), f"{root}/{coll}")
    write_version(REC.quarantine(validated), f"{root}/quarantine")
    return REC.role_summary(validated)


# Streams (bounded replays of a table folder; a rerun with the same folders resumes)


def _stream_dirs(spark: SparkSession, job: str, root: str | None) -> tuple[str, str]:
    from careroute.session import new_work_dir

    root = root or new_work_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def request_dedup_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from careroute.sources.tables import stream_table
    from careroute.streaming.requests import dedup_requests

    out, ckpt = _stream_dirs(spark, "request_dedup", root)
    return dedup_requests(stream_table(spark, base, "pair_requests"), out, ckpt)


def prepared_answer_tables(spark: SparkSession, base: str, root: str):
    """Write what answering needs (resolved roles, best route per leg) once, for the stream
    to join each micro-batch against, and return them as read back."""
    accounts, patients, councillors, routes = _t(spark, base, "accounts", "patients", "councillors", "route_responses")
    p, c = RT.located_role_frames(patients, councillors, accounts)
    p.write.parquet(f"{root}/patients")
    c.write.parquet(f"{root}/councillors")
    RT.latest_usable_per_leg(routes).write.parquet(f"{root}/routes")
    return tuple(spark.read.parquet(f"{root}/{n}") for n in ("patients", "councillors", "routes"))


def answer_stream_with(spark: SparkSession, base: str, dims_root: str, out: str, ckpt: str) -> DataFrame:
    from careroute.sources.tables import stream_table
    from careroute.streaming.requests import answer_requests

    p, c, routes = prepared_answer_tables(spark, base, dims_root)
    return answer_requests(
        stream_table(spark, base, "pair_requests"), lambda b: RT.answer_requests_with(b, p, c, routes), out, ckpt
    )


def pair_routes_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from careroute.session import new_work_dir

    root = root or new_work_dir(spark, "pair_routes_stream")
    dims = new_work_dir(spark, "pair_routes_tables")
    return answer_stream_with(spark, base, dims, f"{root}/out", f"{root}/checkpoint")


def request_counts_windowed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Hourly request counts per councillor from the request stream; at the end of the
    replay, windows still open in the state are read from the checkpoint and added."""
    from careroute.sources.tables import stream_table
    from careroute.streaming.requests import count_windows, open_windows

    out, ckpt = _stream_dirs(spark, "request_counts_windowed", root)
    emitted = count_windows(stream_table(spark, base, "pair_requests"), out, ckpt)
    return emitted.unionByName(open_windows(spark, ckpt))


def kv_state_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from careroute.session import new_work_dir
    from careroute.sources.tables import stream_table
    from careroute.streaming.tables import maintain_kv_state

    root = root or new_work_dir(spark, "kv_state_stream")
    return maintain_kv_state(stream_table(spark, base, "kv_log"), f"{root}/store", f"{root}/checkpoint")


def route_cache_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from careroute.session import new_work_dir
    from careroute.sources.tables import stream_table
    from careroute.streaming.tables import maintain_route_cache

    root = root or new_work_dir(spark, "route_cache_stream")
    return maintain_route_cache(stream_table(spark, base, "route_responses"), f"{root}/cache", f"{root}/checkpoint")


def account_records_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from careroute.session import new_work_dir
    from careroute.sources import records as REC
    from careroute.sources.tables import stream_table
    from careroute.streaming.tables import validate_account_stream

    root = root or new_work_dir(spark, "account_records_stream")
    records = stream_table(spark, base, "account_records").where(F.col("collection") == "account")
    valid, _ = validate_account_stream(records, f"{root}/tables", f"{root}/checkpoint")
    return REC.flat_accounts(valid)


# Proximity


def patient_nearest_councillors(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.proximity import located_points, nearest

    accounts, patients, councillors = _t(spark, base, "accounts", "patients", "councillors")
    return nearest(located_points(patients, accounts), located_points(councillors, accounts), k=3)


def nearer_same_specialty(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.proximity import nearer_of_same_specialty

    return nearer_of_same_specialty(*_t(spark, base, "pair_requests", "patients", "councillors", "accounts"))


def councillors_within_radius(spark: SparkSession, base: str) -> DataFrame:
    from careroute.operators.proximity import located_points, within_radius

    accounts, patients, councillors = _t(spark, base, "accounts", "patients", "councillors")
    return within_radius(located_points(patients, accounts), located_points(councillors, accounts), 300.0)


# Learned travel time


def travel_time_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit the travel-time model on legs labelled by even response ids, save it, and return
    predictions for the held-out legs; the held-out median relative error is written next
    to the model."""
    from careroute.operators import travel_model as TM
    from careroute.session import new_work_dir

    rr, councillors, accounts = _t(spark, base, "route_responses", "councillors", "accounts")
    root = new_work_dir(spark, "travel_time_model")
    scored, metric = TM.train_and_hold_out(rr, councillors, accounts, f"{root}/model")
    scored.select(*RT.LEG, "travel_time_s", "predicted_travel_time_s").write.parquet(f"{root}/held_out")
    metric.write.parquet(f"{root}/metric")
    return spark.read.parquet(f"{root}/held_out").select(*RT.LEG, "predicted_travel_time_s")


def route_estimate_learned(spark: SparkSession, base: str) -> DataFrame:
    """Travel time for every distinct request: the stored route's where one is usable,
    otherwise the learned model's estimate (flagged), when both points are known."""
    from careroute.operators import travel_model as TM

    reqs, patients, councillors, accounts, rr = _routing_inputs(spark, base)
    answered = RT.pair_routes(reqs, patients, councillors, accounts, rr)
    featured = TM.leg_features(TM.labelled_legs(rr), TM.end_regions(councillors, accounts))
    model = TM.fit(featured)
    pairs = RT.resolve_pair_keys(
        RT.distinct_requests(reqs).select("patient_id", "councillor_id").distinct(), patients, councillors, accounts
    ).where(F.col("p_located") & F.col("c_located"))
    legs = pairs.select(
        "patient_id", "councillor_id",
        F.col("patient_lat").alias("from_lat"), F.col("patient_lng").alias("from_lng"),
        F.col("councillor_lat").alias("to_lat"), F.col("councillor_lng").alias("to_lng"),
    )
    est = TM.predict(model, TM.leg_features(legs, TM.end_regions(councillors, accounts))).select(
        "patient_id", "councillor_id", "predicted_travel_time_s"
    )
    j = answered.join(est, ["patient_id", "councillor_id"], "left")
    estimated = (F.col("status") == "no_route") & F.col("predicted_travel_time_s").isNotNull()
    return j.select(
        "request_id", "patient_id", "councillor_id", "status",
        F.when(F.col("status") == "ok", F.col("travelTimeInSeconds").cast("double"))
        .when(estimated, F.col("predicted_travel_time_s")).alias("travel_time_s"),
        estimated.alias("estimated"),
    )


# Planning


def balanced_councillor_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Assign every located patient to a nearby councillor within each councillor's weekly
    session capacity (``max_weekly_sessions``)."""
    from careroute.operators.assignment import assign
    from careroute.operators.proximity import located_points

    accounts, patients, councillors = _t(spark, base, "accounts", "patients", "councillors")
    cap = councillors.select("id", F.col("max_weekly_sessions").alias("capacity"))
    c = located_points(councillors, accounts).join(cap, "id")
    return assign(located_points(patients, accounts), c)


def service_area_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster located patients into service areas, one area per region the patients'
    accounts name (after trimming, NFC and lower-casing)."""
    from careroute.functions.text import with_region_key
    from careroute.operators.clustering import cluster_points
    from careroute.operators.proximity import located_points

    accounts, patients = _t(spark, base, "accounts", "patients")
    pts = located_points(patients, accounts).select("id", "lat", "lng").checkpoint()
    regions = with_region_key(R.located_role_keys(patients, accounts).select("region"), "region")
    k = max(1, regions.select("region_key").where(F.col("region_key").isNotNull()).distinct().count())
    n = pts.count()
    out = cluster_points(pts, min(k, max(1, n)))
    return out.withColumnRenamed("id", "patient_id")
