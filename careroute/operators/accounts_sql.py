"""Plain SQL statements of what the account, role, lookup and proximity reports return.

They run on DuckDB over views named after the tables and serve as independent checks of
the Spark operators (the operators never use them).
"""

# Of an id's rows with the latest ``updated``, the first in this order is the current one.
CURRENT_ROW_TIES = """
    email DESC NULLS LAST, (address.location.lat IS NOT NULL AND address.location.lng IS NOT NULL) DESC,
    address.location.lat DESC NULLS LAST, address.location.lng DESC NULLS LAST, address.region DESC NULLS LAST,
    is_active DESC NULLS LAST, role DESC NULLS LAST"""

# The current account of each id: latest ``updated`` instant, then the order above.
CURRENT_ACCOUNTS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, try_cast(updated AS TIMESTAMPTZ) AS updated_ts,
           row_number() OVER (PARTITION BY id ORDER BY try_cast(updated AS TIMESTAMPTZ) DESC NULLS LAST,""" + CURRENT_ROW_TIES + """) AS rn
    FROM accounts) WHERE rn = 1),
pts AS (
  SELECT id AS account_id, address.region AS region, address.location.lat AS lat,
         address.location.lng AS lng,
         (address.location.lat IS NOT NULL AND address.location.lng IS NOT NULL) AS located
  FROM cur)
"""

LATEST_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM accounts),
v AS (SELECT id, count(*) AS versions FROM d GROUP BY id),
""" + CURRENT_ACCOUNTS_CTE + """
SELECT cur.id, cur.updated_ts AS updated, email, address.region AS region,
       address.location.lat AS lat, address.location.lng AS lng, role, is_active, versions
FROM cur JOIN v USING (id)
"""

ACCOUNT_MOVES_SQL = """
WITH per AS (
  SELECT id, ts, arg_max(struct_pack(lat := lat, lng := lng), email) AS p FROM (
    SELECT id, try_cast(updated AS TIMESTAMPTZ) AS ts, email,
           CASE WHEN address.location.lat IS NOT NULL AND address.location.lng IS NOT NULL THEN address.location.lat END AS lat,
           CASE WHEN address.location.lat IS NOT NULL AND address.location.lng IS NOT NULL THEN address.location.lng END AS lng
    FROM accounts) WHERE ts IS NOT NULL GROUP BY id, ts),
seq AS (
  SELECT id, ts, p.lat AS lat, p.lng AS lng,
         lag(p.lat) OVER w AS from_lat, lag(p.lng) OVER w AS from_lng, row_number() OVER w AS rn
  FROM per WINDOW w AS (PARTITION BY id ORDER BY ts))
SELECT id, ts AS moved_at, from_lat, from_lng, lat AS to_lat, lng AS to_lng FROM seq
WHERE rn > 1 AND NOT (lat IS NOT DISTINCT FROM from_lat AND lng IS NOT DISTINCT FROM from_lng)
"""

ACCOUNTS_PER_REGION_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """
SELECT lower(nfc_normalize(trim(address.region))) AS region_key, count(*) AS accounts,
       count(*) FILTER (WHERE address.location.lat IS NOT NULL AND address.location.lng IS NOT NULL) AS located,
       count(*) FILTER (WHERE is_active) AS active,
       count(*) FILTER (WHERE lower(trim(role)) = 'patient') AS patients_stated
FROM cur GROUP BY 1
"""

ORPHAN_ROLE_ROWS_SQL = """
WITH r AS (SELECT 'patient' AS role, id, user_id FROM patients
           UNION ALL SELECT 'councillor', id, user_id FROM councillors)
SELECT role, id, user_id,
       CASE WHEN user_id IS NULL THEN 'null_user_id' ELSE 'unknown_account' END AS reason
FROM r WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM accounts)
"""

ACCOUNTS_WITH_MANY_PATIENTS_SQL = """
SELECT user_id AS account_id, count(*) AS patient_rows, list_sort(list(id)) AS patient_ids
FROM patients WHERE user_id IN (SELECT id FROM accounts)
GROUP BY user_id HAVING count(*) >= 2
"""

ROLE_TEXT_MISMATCH_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """,
j AS (
  SELECT cur.id AS account_id, lower(trim(cur.role)) AS stated_role,
         (SELECT count(*) FROM patients p WHERE p.user_id = cur.id) AS patient_rows,
         (SELECT count(*) FROM councillors c WHERE c.user_id = cur.id) AS councillor_rows
  FROM cur)
SELECT * FROM j
WHERE (stated_role = 'patient' AND patient_rows = 0)
   OR (stated_role = 'councillor' AND councillor_rows = 0)
   OR (stated_role NOT IN ('patient', 'councillor') AND patient_rows + councillor_rows > 0)
"""

ACCOUNT_FIELD_COMPLETENESS_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """
SELECT field, missing, total FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE id IS NULL) AS "id",
    count(*) FILTER (WHERE created IS NULL) AS "created",
    count(*) FILTER (WHERE updated IS NULL) AS "updated",
    count(*) FILTER (WHERE email IS NULL) AS "email",
    count(*) FILTER (WHERE password IS NULL) AS "password",
    count(*) FILTER (WHERE first_name IS NULL) AS "first_name",
    count(*) FILTER (WHERE last_name IS NULL) AS "last_name",
    count(*) FILTER (WHERE gender IS NULL) AS "gender",
    count(*) FILTER (WHERE phone_number IS NULL) AS "phone_number",
    count(*) FILTER (WHERE address IS NULL) AS "address",
    count(*) FILTER (WHERE address IS NULL OR address.address IS NULL) AS "address.address",
    count(*) FILTER (WHERE address IS NULL OR address.location IS NULL) AS "address.location",
    count(*) FILTER (WHERE address IS NULL OR address.location IS NULL OR address.location.lat IS NULL) AS "address.location.lat",
    count(*) FILTER (WHERE address IS NULL OR address.location IS NULL OR address.location.lng IS NULL) AS "address.location.lng",
    count(*) FILTER (WHERE address IS NULL OR address.placeId IS NULL) AS "address.placeId",
    count(*) FILTER (WHERE address IS NULL OR address.region IS NULL) AS "address.region",
    count(*) FILTER (WHERE national_identity IS NULL) AS "national_identity",
    count(*) FILTER (WHERE role IS NULL) AS "role",
    count(*) FILTER (WHERE is_active IS NULL) AS "is_active"
  FROM cur) UNPIVOT (missing FOR field IN (
    "id", "created", "updated", "email", "password", "first_name", "last_name", "gender", "phone_number",
    "address", "address.address", "address.location", "address.location.lat", "address.location.lng",
    "address.placeId", "address.region", "national_identity", "role", "is_active"))
"""

PROJECT_NESTED_SQL = """
SELECT id, address.location AS location, address.region AS region FROM accounts
"""

FLATTEN_NESTED_SQL = """
SELECT id, address.region AS region, address.location.lat AS lat, address.location.lng AS lng FROM accounts
"""

PACK_LOCATION_SQL = """
SELECT id, struct_pack(lat := address.location.lat, lng := address.location.lng) AS point FROM accounts
"""

PATIENT_ACCOUNTS_WIDE_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """
SELECT pts.account_id, pts.region, pts.lat, pts.lng, p.* FROM patients p JOIN pts ON p.user_id = pts.account_id
"""

COUNCILLOR_ACCOUNTS_WIDE_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """
SELECT pts.account_id, pts.region, pts.lat, pts.lng, c.* FROM councillors c JOIN pts ON c.user_id = pts.account_id
"""

LOCATED_COUNCILLORS_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """
SELECT pts.account_id, pts.region, pts.lat, pts.lng, c.user_id, c.id FROM councillors c JOIN pts ON c.user_id = pts.account_id
"""

PREVIEW_PATIENT_LOCATIONS_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """
SELECT pts.account_id, pts.region, pts.lat, pts.lng, p.user_id, p.id
FROM patients p JOIN pts ON p.user_id = pts.account_id ORDER BY pts.account_id, p.id LIMIT 20
"""

DUAL_ROLE_USERS_SQL = """
SELECT c.user_id, c.id AS councillor_id, p.id AS patient_id
FROM councillors c JOIN patients p ON c.user_id = p.user_id
"""

LOCATION_LOOKUP_BATCH_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """,
q AS (
  SELECT lookup_id,
         CASE WHEN (patient_id IS NULL) = (councillor_id IS NULL) THEN 'invalid' WHEN patient_id IS NOT NULL THEN 'patient' ELSE 'councillor' END AS kind,
         CASE WHEN regexp_full_match(regexp_replace(coalesce(patient_id, councillor_id), '^\\s+|\\s+$', '', 'g'), '[0-9]+')
              THEN try_cast(regexp_replace(coalesce(patient_id, councillor_id), '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS rid
  FROM location_lookups),
r AS (SELECT 'patient' AS kind, id, user_id FROM patients UNION ALL SELECT 'councillor', id, user_id FROM councillors),
j AS (
  SELECT q.lookup_id, q.kind, r.id AS role_id, pts.account_id, pts.located, pts.lat, pts.lng
  FROM q LEFT JOIN r ON q.kind = r.kind AND q.rid = r.id LEFT JOIN pts ON r.user_id = pts.account_id)
SELECT lookup_id,
       CASE WHEN kind <> 'invalid' AND role_id IS NOT NULL AND account_id IS NOT NULL AND located THEN lat END AS latitude,
       CASE WHEN kind <> 'invalid' AND role_id IS NOT NULL AND account_id IS NOT NULL AND located THEN lng END AS longitude,
       CASE WHEN kind = 'invalid' THEN 'invalid_request' WHEN role_id IS NULL THEN 'not_found'
            WHEN account_id IS NULL THEN 'unknown_account' WHEN NOT located THEN 'no_location' ELSE 'ok' END AS status
FROM j
"""

HASH_STATE_DOCUMENTS_SQL = """
WITH h AS (SELECT namespace, field, CASE WHEN json_valid(value) THEN value END AS v FROM hash_state),
d AS (
  SELECT namespace, field,
    CASE WHEN json_type(v, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.account_id') AS BIGINT) END AS account_id,
    CASE WHEN json_type(v, '$.region') = 'VARCHAR' THEN json_extract_string(v, '$.region') END AS region,
    CASE WHEN json_type(v, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(v, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.lng') AS DOUBLE) END AS lng,
    CASE WHEN json_type(v, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.id') AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END AS fi
  FROM h)
SELECT namespace, field, account_id, region, lat, lng, user_id, id,
       NOT coalesce(fi = account_id, false) AS key_mismatch FROM d
"""

MERGED_ACCOUNTS_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """
SELECT id, updated_ts AS updated, email, address.region AS region, address.location.lat AS lat,
       address.location.lng AS lng, role, is_active FROM cur
"""

# New location documents per hash: role rows joined to current accounts, greatest role id.
LOCATION_DOCUMENTS_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """,
roles AS (SELECT 'joined_table' AS namespace, id, user_id FROM patients
          UNION ALL SELECT 'joined_table_1', id, user_id FROM councillors),
best AS (
  SELECT namespace, pts.account_id, max(r.id) AS id FROM roles r JOIN pts ON r.user_id = pts.account_id
  GROUP BY ALL)
SELECT b.namespace, CAST(b.account_id AS VARCHAR) AS field,
       json_object('account_id', b.account_id, 'region', pts.region, 'lat', pts.lat, 'lng', pts.lng,
                   'user_id', b.account_id, 'id', b.id)::VARCHAR AS value
FROM best b JOIN pts USING (account_id)
"""

# Brute force over all located pairs: only for checking small tables.
LOCATED_POINTS_CTE = CURRENT_ACCOUNTS_CTE + """,
lp AS (SELECT p.id, p.user_id, pts.lat, pts.lng FROM patients p JOIN pts ON p.user_id = pts.account_id WHERE pts.located),
lc AS (SELECT c.id, c.user_id, pts.lat, pts.lng FROM councillors c JOIN pts ON c.user_id = pts.account_id WHERE pts.located),
pairs AS (
  SELECT lp.id AS patient_id, lp.user_id AS p_user, lc.id AS councillor_id, lc.user_id AS c_user,
         2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(lc.lat - lp.lat) / 2), 2)
           + cos(radians(lp.lat)) * cos(radians(lc.lat)) * pow(sin(radians(lc.lng - lp.lng) / 2), 2))))) AS distance_m
  FROM lp CROSS JOIN lc)
"""

COUNCILLORS_WITHIN_RADIUS_SQL = "WITH " + LOCATED_POINTS_CTE + """
SELECT patient_id, councillor_id, distance_m FROM pairs WHERE distance_m <= 300
"""

PATIENT_NEAREST_COUNCILLORS_SQL = "WITH " + LOCATED_POINTS_CTE + """
SELECT patient_id, rank, councillor_id, distance_m FROM (
  SELECT patient_id, councillor_id, distance_m,
         CAST(row_number() OVER (PARTITION BY patient_id ORDER BY distance_m, councillor_id) AS INTEGER) AS rank
  FROM pairs WHERE p_user IS DISTINCT FROM c_user) WHERE rank <= 3
"""

NEARER_SAME_SPECIALTY_SQL = "WITH " + LOCATED_POINTS_CTE + """
, skilled AS (
  SELECT pairs.*, c.specialty FROM pairs JOIN councillors c ON c.id = pairs.councillor_id WHERE c.specialty IS NOT NULL),
asked AS (
  SELECT DISTINCT s.* FROM pair_requests r JOIN skilled s ON s.patient_id = r.patient_id AND s.councillor_id = r.councillor_id)
SELECT a.patient_id, a.councillor_id, any_value(a.distance_m) AS distance_m,
       arg_min(o.councillor_id, (o.distance_m, o.councillor_id)) AS alternative_id, min(o.distance_m) AS alternative_distance_m
FROM asked a JOIN skilled o ON o.patient_id = a.patient_id AND o.specialty = a.specialty AND o.distance_m < a.distance_m
WHERE o.c_user IS DISTINCT FROM o.p_user
GROUP BY a.patient_id, a.councillor_id
"""
