"""Plain SQL statements of what the routing reports return, for DuckDB checks."""

from careroute.operators.accounts_sql import CURRENT_ACCOUNTS_CTE, CURRENT_ROW_TIES

# Usable responses (status 200, integer first-route numbers) and the latest one per leg.
USABLE_ROUTES_CTE = """
usable AS (
  SELECT response_id, from_lat, from_lng, to_lat, to_lng, fetched_at,
         CAST(json_extract(body, '$.routes[0].summary.lengthInMeters') AS BIGINT) AS distance,
         CAST(json_extract(body, '$.routes[0].summary.travelTimeInSeconds') AS BIGINT) AS travel_time_s
  FROM route_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.routes') = 'ARRAY'
    AND json_type(body, '$.routes[0].summary.lengthInMeters') IN ('BIGINT', 'UBIGINT')
    AND json_type(body, '$.routes[0].summary.travelTimeInSeconds') IN ('BIGINT', 'UBIGINT')),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY from_lat, from_lng, to_lat, to_lng
                                 ORDER BY fetched_at DESC, response_id ASC) AS rn FROM usable) WHERE rn = 1)
"""

# Every distinct request with both sides resolved, its route and its status.
ANSWERED_CTE = "WITH " + CURRENT_ACCOUNTS_CTE + "," + USABLE_ROUTES_CTE + """,
req AS (SELECT DISTINCT ON (request_id) * FROM pair_requests),
res AS (
  SELECT r.request_id, r.patient_id, r.councillor_id, r.requested_at,
         p.id AS p_id, pa.account_id AS pa_id, pa.located AS p_located, pa.lat AS patient_lat, pa.lng AS patient_lng,
         pa.region AS patient_region,
         c.id AS c_id, ca.account_id AS ca_id, ca.located AS c_located, ca.lat AS councillor_lat,
         ca.lng AS councillor_lng, ca.region AS councillor_region
  FROM req r
  LEFT JOIN patients p ON p.id = r.patient_id
  LEFT JOIN pts pa ON pa.account_id = p.user_id
  LEFT JOIN councillors c ON c.id = r.councillor_id
  LEFT JOIN pts ca ON ca.account_id = c.user_id),
ans AS (
  SELECT res.*, b.distance AS b_distance, b.travel_time_s AS b_tt,
         CASE WHEN p_id IS NULL THEN 'unknown_patient'
              WHEN c_id IS NULL THEN 'unknown_councillor'
              WHEN pa_id IS NULL OR ca_id IS NULL THEN 'unknown_account'
              WHEN NOT (p_located AND c_located) THEN 'no_location'
              WHEN b.distance IS NULL THEN 'no_route'
              ELSE 'ok' END AS status
  FROM res LEFT JOIN best b
    ON b.from_lat = res.patient_lat AND b.from_lng = res.patient_lng
   AND b.to_lat = res.councillor_lat AND b.to_lng = res.councillor_lng)
"""

PAIR_ROUTES_SQL = ANSWERED_CTE + """
SELECT request_id, patient_id, councillor_id,
       CASE WHEN status = 'ok' THEN b_distance END AS distance,
       CASE WHEN status = 'ok' THEN b_tt END AS travelTimeInSeconds,
       councillor_region, status
FROM ans
"""

RESOLVE_PAIRS_SQL = ANSWERED_CTE + """
SELECT request_id, patient_id, councillor_id, patient_lat, patient_lng, patient_region,
       councillor_lat, councillor_lng, councillor_region FROM ans
"""

ROUTE_LATEST_PER_LEG_SQL = "WITH " + USABLE_ROUTES_CTE + """,
n AS (SELECT from_lat, from_lng, to_lat, to_lng, count(*) AS responses FROM route_responses GROUP BY ALL)
SELECT b.from_lat, b.from_lng, b.to_lat, b.to_lng, b.distance, b.travel_time_s, b.fetched_at, n.responses
FROM best b JOIN n USING (from_lat, from_lng, to_lat, to_lng)
"""

ROUTE_REQUESTS_SQL = ANSWERED_CTE + """
SELECT patient_lat AS from_lat, patient_lng AS from_lng, councillor_lat AS to_lat, councillor_lng AS to_lng,
       printf('%.10f,%.10f:%.10f,%.10f', patient_lat, patient_lng, councillor_lat, councillor_lng) AS leg,
       count(*) AS requests
FROM ans WHERE p_located AND c_located
  AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.from_lat = ans.patient_lat AND u.from_lng = ans.patient_lng
                  AND u.to_lat = ans.councillor_lat AND u.to_lng = ans.councillor_lng)
GROUP BY ALL
"""

ROUTE_ESTIMATE_SQL = ANSWERED_CTE + """
SELECT request_id,
       CASE WHEN p_located AND c_located THEN 2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
         pow(sin(radians(councillor_lat - patient_lat) / 2), 2)
         + cos(radians(patient_lat)) * cos(radians(councillor_lat)) * pow(sin(radians(councillor_lng - patient_lng) / 2), 2)))))
       END AS est_distance_m,
       est_distance_m / 10.0 AS est_travel_time_s
FROM ans
"""

REGION_TRAVEL_STATS_SQL = ANSWERED_CTE + """
SELECT lower(nfc_normalize(trim(councillor_region))) AS region_key, count(*) AS requests,
       avg(b_distance) AS mean_distance_m, avg(b_tt) AS mean_travel_time_s,
       quantile_disc(b_tt, 0.5) AS median_travel_time_s
FROM ans WHERE status = 'ok' GROUP BY 1
"""

PATIENT_TRAVEL_BURDEN_SQL = ANSWERED_CTE + """
SELECT patient_id, count(*) AS ok_requests, count(DISTINCT councillor_id) AS councillors,
       avg(b_tt) AS mean_travel_time_s, max(b_distance) AS max_distance_m
FROM ans WHERE status = 'ok' GROUP BY 1
"""

PAIR_STATUS_DAILY_SQL = ANSWERED_CTE + """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, status, count(*) AS requests FROM ans GROUP BY ALL
"""

PAIR_ROUTE_RESPONSES_SQL = ANSWERED_CTE + """
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN
         json_array(json_object('distance', b_distance, 'travelTimeInSeconds', b_tt),
                    json_object('Region', councillor_region))::VARCHAR END AS response
FROM ans
"""

ROUTE_RESPONSE_ERRORS_SQL = """
WITH o AS (
  SELECT status_code, from_lat, from_lng, to_lat, to_lng,
    CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
         WHEN json_type(body, '$.error') IS NOT NULL AND json_type(body, '$.error') <> 'NULL' THEN 'error'
         WHEN json_type(body, '$.routes') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.routes') = 0 THEN 'no_route'
         WHEN json_type(body, '$.routes[0].summary.lengthInMeters') NOT IN ('BIGINT', 'UBIGINT')
           OR json_type(body, '$.routes[0].summary.travelTimeInSeconds') NOT IN ('BIGINT', 'UBIGINT')
           OR json_type(body, '$.routes[0].summary.lengthInMeters') IS NULL
           OR json_type(body, '$.routes[0].summary.travelTimeInSeconds') IS NULL THEN 'bad_summary'
         ELSE 'route' END AS outcome
  FROM route_responses)
SELECT status_code, outcome, count(*) AS responses,
       count(DISTINCT (from_lat, from_lng, to_lat, to_lng)) AS legs
FROM o GROUP BY ALL
"""

COUNCILLOR_DEMAND_DAILY_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM pair_requests)
SELECT councillor_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
       count(DISTINCT patient_id) AS patients
FROM req GROUP BY ALL
"""

REGION_DEMAND_WEEKLY_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """,
req AS (SELECT DISTINCT ON (request_id) * FROM pair_requests)
SELECT CAST(date_trunc('week', timezone('UTC', r.requested_at)) AS DATE) AS week,
       lower(nfc_normalize(trim(pts.region))) AS region_key, count(*) AS requests
FROM req r LEFT JOIN councillors c ON c.id = r.councillor_id LEFT JOIN pts ON pts.account_id = c.user_id
GROUP BY ALL
"""

LATE_REQUEST_REPORT_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM pair_requests)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late,
       max(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000))::BIGINT AS max_delay_s
FROM req GROUP BY ALL
"""

DUPLICATE_REQUEST_REPORT_SQL = """
SELECT request_id, count(*) AS deliveries,
       count(DISTINCT (request_id, patient_id, councillor_id, requested_at, received_at, channel)) > 1 AS conflicting
FROM pair_requests GROUP BY request_id HAVING count(*) >= 2
"""

ROUTE_DETOUR_FACTOR_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + "," + USABLE_ROUTES_CTE + """,
cp AS (SELECT DISTINCT pts.lat, pts.lng, lower(nfc_normalize(trim(pts.region))) AS region_key
       FROM councillors c JOIN pts ON c.user_id = pts.account_id WHERE pts.located),
g AS (SELECT *, 2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
         pow(sin(radians(to_lat - from_lat) / 2), 2)
         + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lng - from_lng) / 2), 2))))) AS gc
      FROM best),
per AS (SELECT DISTINCT g.from_lat, g.from_lng, g.to_lat, g.to_lng, cp.region_key, g.distance / g.gc AS detour
        FROM g JOIN cp ON cp.lat = g.to_lat AND cp.lng = g.to_lng WHERE g.gc > 0)
SELECT region_key, count(*) AS legs, avg(detour) AS mean_detour, max(detour) AS max_detour FROM per GROUP BY 1
"""

COUNCILLOR_LOAD_WEEKLY_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM pair_requests),
load AS (SELECT councillor_id, CAST(date_trunc('week', timezone('UTC', requested_at)) AS DATE) AS week, count(*) AS requests
         FROM req GROUP BY ALL),
capacity AS (SELECT id, max(max_weekly_sessions) AS max_weekly_sessions FROM councillors GROUP BY id)
SELECT councillor_id, week, requests, max_weekly_sessions, requests > max_weekly_sessions AS over_capacity
FROM load LEFT JOIN capacity ON id = councillor_id
"""

ANSWERS_WHEN_ASKED_SQL = "WITH " + USABLE_ROUTES_CTE + """,
req AS (SELECT DISTINCT ON (request_id) * FROM pair_requests),
ver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id AS account_id, try_cast(updated AS TIMESTAMPTZ) AS ts, address.region AS region,
           address.location.lat AS lat, address.location.lng AS lng,
           row_number() OVER (PARTITION BY id, try_cast(updated AS TIMESTAMPTZ) ORDER BY """ + CURRENT_ROW_TIES + """) AS rn
    FROM accounts WHERE try_cast(updated AS TIMESTAMPTZ) IS NOT NULL) WHERE rn = 1),
route AS (
  SELECT from_lat, from_lng, to_lat, to_lng, fetched_at, arg_min(distance, response_id) AS distance,
         arg_min(travel_time_s, response_id) AS travel_time_s
  FROM usable GROUP BY ALL),
who AS (
  SELECT r.*, p.id AS p_id, p.user_id AS p_user, c.id AS c_id, c.user_id AS c_user
  FROM req r LEFT JOIN patients p ON p.id = r.patient_id LEFT JOIN councillors c ON c.id = r.councillor_id),
pa AS (SELECT w.*, v.account_id AS pa_id, v.lat AS p_lat, v.lng AS p_lng
       FROM who w ASOF LEFT JOIN ver v ON w.p_user = v.account_id AND w.requested_at >= v.ts),
ca AS (SELECT w.*, v.account_id AS ca_id, v.lat AS c_lat, v.lng AS c_lng, v.region AS councillor_region
       FROM pa w ASOF LEFT JOIN ver v ON w.c_user = v.account_id AND w.requested_at >= v.ts),
ans AS (
  SELECT w.*, b.distance, b.travel_time_s,
         CASE WHEN p_id IS NULL THEN 'unknown_patient'
              WHEN c_id IS NULL THEN 'unknown_councillor'
              WHEN pa_id IS NULL OR ca_id IS NULL THEN 'unknown_account'
              WHEN p_lat IS NULL OR p_lng IS NULL OR c_lat IS NULL OR c_lng IS NULL THEN 'no_location'
              WHEN b.distance IS NULL THEN 'no_route'
              ELSE 'ok' END AS status
  FROM ca w ASOF LEFT JOIN route b
    ON w.p_lat = b.from_lat AND w.p_lng = b.from_lng AND w.c_lat = b.to_lat AND w.c_lng = b.to_lng
   AND w.requested_at >= b.fetched_at)
SELECT request_id, patient_id, councillor_id, CASE WHEN status = 'ok' THEN distance END AS distance,
       CASE WHEN status = 'ok' THEN travel_time_s END AS travelTimeInSeconds, councillor_region, status
FROM ans
"""

ROUTE_FETCH_FOR_REQUESTS_SQL = ANSWERED_CTE + """,
needed AS (
  SELECT patient_lat AS from_lat, patient_lng AS from_lng, councillor_lat AS to_lat, councillor_lng AS to_lng,
         count(DISTINCT request_id) AS requests
  FROM ans WHERE p_located AND c_located AND b_distance IS NULL GROUP BY ALL),
reply AS (
  SELECT DISTINCT ON (from_lat, from_lng, to_lat, to_lng) * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
  FROM route_service ORDER BY reply_id),
asked AS (
  SELECT n.*, r.status_code, r.body,
         coalesce(r.status_code = 200
           AND json_type(r.body, '$.routes[0].summary.lengthInMeters') IN ('BIGINT', 'UBIGINT')
           AND json_type(r.body, '$.routes[0].summary.travelTimeInSeconds') IN ('BIGINT', 'UBIGINT'), false) AS answerable
  FROM needed n LEFT JOIN reply r USING (from_lat, from_lng, to_lat, to_lng))
SELECT from_lat, from_lng, to_lat, to_lng, requests, status_code, answerable,
       CASE WHEN answerable THEN CAST(json_extract(body, '$.routes[0].summary.lengthInMeters') AS BIGINT) END AS distance,
       CASE WHEN answerable THEN CAST(json_extract(body, '$.routes[0].summary.travelTimeInSeconds') AS BIGINT) END AS travel_time_s
FROM asked
"""

# Every routing call's cost of 1, shared among the requests it was made for.
ROUTE_FETCH_COSTS_SQL = "WITH " + USABLE_ROUTES_CTE + """,
links AS (SELECT DISTINCT response_id, request_id FROM route_fetch_requests WHERE request_id IS NOT NULL),
shares AS (
  SELECT l.request_id, r.response_id IN (SELECT response_id FROM usable) AS used,
         1.0::DOUBLE / greatest(1, count(l.request_id) OVER (PARTITION BY r.response_id)) AS share
  FROM route_responses r LEFT JOIN links l ON l.response_id = r.response_id)
SELECT s.request_id, any_value(q.channel) AS channel, count(*) AS calls, sum(share) AS cost,
       coalesce(sum(share) FILTER (WHERE NOT used), 0) AS wasted_cost
FROM shares s LEFT JOIN (SELECT DISTINCT ON (request_id) * FROM pair_requests) q ON q.request_id = s.request_id
GROUP BY s.request_id
"""
