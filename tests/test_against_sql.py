"""Each report against its plain SQL statement, on the small, odd and sf0.01 tables."""

import pytest

from careroute.operators import changelog_sql as KS
from careroute.operators import accounts_sql as S
from careroute.operators import routing_sql as RS
from careroute.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "latest_accounts": S.LATEST_ACCOUNTS_SQL,
    "account_moves": S.ACCOUNT_MOVES_SQL,
    "accounts_per_region": S.ACCOUNTS_PER_REGION_SQL,
    "orphan_role_rows": S.ORPHAN_ROLE_ROWS_SQL,
    "accounts_with_many_patients": S.ACCOUNTS_WITH_MANY_PATIENTS_SQL,
    "role_text_mismatch": S.ROLE_TEXT_MISMATCH_SQL,
    "account_field_completeness": S.ACCOUNT_FIELD_COMPLETENESS_SQL,
    "project_nested": S.PROJECT_NESTED_SQL,
    "flatten_nested": S.FLATTEN_NESTED_SQL,
    "pack_location": S.PACK_LOCATION_SQL,
    "patient_accounts_wide": S.PATIENT_ACCOUNTS_WIDE_SQL,
    "councillor_accounts_wide": S.COUNCILLOR_ACCOUNTS_WIDE_SQL,
    "preview_patient_locations": S.PREVIEW_PATIENT_LOCATIONS_SQL,
    "dual_role_users": S.DUAL_ROLE_USERS_SQL,
    "pair_routes": RS.PAIR_ROUTES_SQL,
    "resolve_pairs": RS.RESOLVE_PAIRS_SQL,
    "route_latest_per_leg": RS.ROUTE_LATEST_PER_LEG_SQL,
    "route_requests": RS.ROUTE_REQUESTS_SQL,
    "answers_when_asked": RS.ANSWERS_WHEN_ASKED_SQL,
    "route_fetch_for_requests": RS.ROUTE_FETCH_FOR_REQUESTS_SQL,
    "route_fetch_costs": RS.ROUTE_FETCH_COSTS_SQL,
    "route_estimate": RS.ROUTE_ESTIMATE_SQL,
    "region_travel_stats": RS.REGION_TRAVEL_STATS_SQL,
    "patient_travel_burden": RS.PATIENT_TRAVEL_BURDEN_SQL,
    "pair_status_daily": RS.PAIR_STATUS_DAILY_SQL,
    "route_response_errors": RS.ROUTE_RESPONSE_ERRORS_SQL,
    "councillor_demand_daily": RS.COUNCILLOR_DEMAND_DAILY_SQL,
    "councillor_load_weekly": RS.COUNCILLOR_LOAD_WEEKLY_SQL,
    "region_demand_weekly": RS.REGION_DEMAND_WEEKLY_SQL,
    "late_request_report": RS.LATE_REQUEST_REPORT_SQL,
    "duplicate_request_report": RS.DUPLICATE_REQUEST_REPORT_SQL,
    "route_detour_factor": RS.ROUTE_DETOUR_FACTOR_SQL,
    "hash_state_documents": S.HASH_STATE_DOCUMENTS_SQL,
    "location_lookup_batch": S.LOCATION_LOOKUP_BATCH_SQL,
    "snapshot_councillor_locations": S.LOCATED_COUNCILLORS_SQL,
    "merge_account_snapshots": S.MERGED_ACCOUNTS_SQL,
    "councillors_within_radius": S.COUNCILLORS_WITHIN_RADIUS_SQL,
    "nearer_same_specialty": S.NEARER_SAME_SPECIALTY_SQL,
    "patient_nearest_councillors": S.PATIENT_NEAREST_COUNCILLORS_SQL,
    "kv_apply_deletes": KS.KV_APPLY_DELETES_SQL,
    "kv_latest": KS.KV_LATEST_SQL,
    "kv_get": KS.KV_GET_SQL,
    "kv_counters": KS.KV_COUNTERS_SQL,
    "kv_lists": KS.KV_LISTS_SQL,
    "kv_list_range": KS.KV_LIST_RANGE_SQL,
    "kv_replay_state": KS.KV_REPLAY_STATE_SQL,
    "kv_key_activity_daily": KS.KV_KEY_ACTIVITY_DAILY_SQL,
    "kv_top_keys": KS.KV_TOP_KEYS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), CASES[name], f"{name}@{folder}")


@pytest.mark.parametrize(
    "name", ["pair_routes", "kv_lists", "account_moves", "region_travel_stats", "patient_nearest_councillors"]
)
def test_matches_sql_sf001(spark, name):
    base = data_dir("sf0.01")
    assert_same(getattr(jobs, name)(spark, base), duck(base), CASES[name], f"{name}@sf0.01")
