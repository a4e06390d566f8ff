"""Plain SQL statements of the change-log replay, for DuckDB checks."""

LIVE_HISTORY_CTE = """
n AS (SELECT seq, upper(op) AS op, key, value FROM kv_log),
ld AS (SELECT key, max(seq) AS last_del FROM n WHERE op = 'DEL' GROUP BY key),
live AS (SELECT n.* FROM n LEFT JOIN ld USING (key) WHERE ld.last_del IS NULL OR n.seq > ld.last_del)
"""

KV_APPLY_DELETES_SQL = "WITH " + LIVE_HISTORY_CTE + "SELECT seq, op, key, value FROM live"

KV_LATEST_SQL = "WITH " + LIVE_HISTORY_CTE + """
SELECT key, arg_max_null(value, seq) AS value FROM live WHERE op = 'SET' GROUP BY key
"""

KV_GET_SQL = "WITH " + LIVE_HISTORY_CTE + """,
l AS (SELECT key, arg_max_null(value, seq) AS value FROM live WHERE op = 'SET' GROUP BY key)
SELECT k.key, l.value FROM (SELECT DISTINCT key FROM kv_log WHERE key LIKE 'str:%') k LEFT JOIN l USING (key)
"""

KV_COUNTERS_SQL = "WITH " + LIVE_HISTORY_CTE + """
SELECT key, count(*) AS counter FROM live WHERE op = 'INCR' GROUP BY key
"""

KV_LISTS_SQL = "WITH " + LIVE_HISTORY_CTE + """
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS INTEGER) AS pos, value
FROM live WHERE op = 'RPUSH'
"""

KV_LIST_RANGE_SQL = "WITH " + LIVE_HISTORY_CTE + """,
l AS (SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS INTEGER) AS pos, value,
             count(*) OVER (PARTITION BY key) AS len FROM live WHERE op = 'RPUSH')
SELECT key, pos, value FROM l WHERE pos >= greatest(len - 3, 0) AND pos <= len - 1
"""

KV_REPLAY_STATE_SQL = "WITH " + LIVE_HISTORY_CTE + """,
g AS (
  SELECT key,
         CASE WHEN key LIKE 'str:%' THEN 'string' WHEN key LIKE 'ctr:%' THEN 'counter'
              WHEN key LIKE 'list:%' THEN 'list' END AS kind,
         arg_max_null(value, seq) FILTER (WHERE op = 'SET') AS sv,
         count(*) FILTER (WHERE op = 'INCR') AS ctr,
         list(value ORDER BY seq) FILTER (WHERE op = 'RPUSH') AS items
  FROM live GROUP BY key)
SELECT key, kind, CASE WHEN kind = 'string' THEN sv END AS string_value,
       CASE WHEN kind = 'counter' THEN ctr END AS counter,
       CASE WHEN kind = 'list' THEN coalesce(items, []) END AS items
FROM g
"""

KV_KEY_ACTIVITY_DAILY_SQL = """
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, split_part(key, ':', 1) AS kind, upper(op) AS op,
       count(*) AS commands, count(DISTINCT key) AS keys
FROM kv_log GROUP BY ALL
"""

KV_TOP_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, key) AS INTEGER) AS rank, key, count(*) AS commands
FROM kv_log GROUP BY key ORDER BY rank LIMIT 10
"""
