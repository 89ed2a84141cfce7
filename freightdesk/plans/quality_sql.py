"""Reference SQL (DuckDB dialect) for the data-quality queries in :mod:`freightdesk.plans.quality`."""

from freightdesk.plans.metrics_sql import AS_OF, FACTS_CTES, ISO_INSTANT_SQL, SCORED_CTES

READ_MOVEMENTS_SQL = """
SELECT id, dispatcher_user_id, status, stops, CAST(coalesce(len(stops), 0) AS INTEGER) AS stop_count,
       order_ref, equipment, remarks
FROM movements QUALIFY row_number() OVER (PARTITION BY id) = 1"""

READ_CALLINS_SQL = """
SELECT DISTINCT movement_id, seq, latitude, longitude,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0, false) AS has_fix
FROM callins"""

# A body is accepted when it is SQL null, JSON null, an object, or an array whose elements are all objects.
POLL_KINDS_CTE = """
pk AS (
  SELECT poll_id, polled_at AT TIME ZONE 'UTC' AS polled_at, body,
         CASE WHEN body IS NULL THEN 'none'
              WHEN NOT json_valid(body) THEN 'bad'
              WHEN json_type(body) = 'NULL' THEN 'none'
              WHEN json_type(body) = 'OBJECT' THEN 'object'
              WHEN json_type(body) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(CAST(json(body) AS JSON[]),
                                                             lambda e: json_type(e) = 'OBJECT')), true) THEN 'array'
              ELSE 'bad' END AS kind
  FROM pool_polls)"""

NORMALIZE_POOL_POLLS_SQL = f"""
WITH {POLL_KINDS_CTE},
items AS (
  SELECT poll_id, polled_at,
         CASE WHEN kind = 'object' THEN [json(body)] ELSE CAST(json(body) AS JSON[]) END AS loads
  FROM pk WHERE kind IN ('object', 'array')),
ex AS (SELECT poll_id, polled_at, CAST(generate_subscripts(loads, 1) AS INTEGER) AS position, unnest(loads) AS j FROM items)
SELECT poll_id, polled_at, position,
       j ->> '$.id' AS id, j ->> '$.dispatcher_user_id' AS dispatcher_user_id,
       j ->> '$.status' AS status, j ->> '$.order_ref' AS order_ref
FROM ex"""

REJECT_QUARANTINE_SQL = f"""
WITH {FACTS_CTES}, {POLL_KINDS_CTE}
SELECT 'movements' AS source, id AS record_key, reason, CAST(to_json(st) AS VARCHAR) AS raw FROM facts WHERE reason IS NOT NULL
UNION ALL
SELECT 'reps', user_id, 'bad_last_used', last_used FROM reps
WHERE last_used IS NOT NULL AND last_used <> '' AND {ISO_INSTANT_SQL.format(x="last_used")} IS NULL
UNION ALL
SELECT 'pool_polls', CAST(poll_id AS VARCHAR), 'bad_payload', body FROM pk WHERE kind = 'bad'"""

REJECT_SUMMARY_SQL = f"""
WITH {FACTS_CTES}, {POLL_KINDS_CTE},
q AS (
  SELECT 'movements' AS source, reason FROM facts WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'reps', 'bad_last_used' FROM reps
  WHERE last_used IS NOT NULL AND last_used <> '' AND {ISO_INSTANT_SQL.format(x="last_used")} IS NULL
  UNION ALL
  SELECT 'pool_polls', 'bad_payload' FROM pk WHERE kind = 'bad'),
base AS (
  SELECT 'movements' AS source, count(*) AS n FROM facts
  UNION ALL SELECT 'reps', count(*) FROM reps
  UNION ALL SELECT 'pool_polls', count(*) FROM pool_polls)
SELECT q.source, q.reason, count(*) AS rejects, CAST((100 * count(*)) // any_value(b.n) AS BIGINT) AS share_pct
FROM q JOIN base b USING (source) GROUP BY q.source, q.reason"""

REPEATED_DOCUMENTS_SQL = """
SELECT 'movements' AS source, id AS record_key, count(*) AS copies FROM movements GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'callins', movement_id || '#' || CAST(seq AS VARCHAR), count(*) FROM callins
GROUP BY movement_id, seq HAVING count(*) > 1
UNION ALL
SELECT 'toggles', CAST(event_id AS VARCHAR), count(*) FROM toggles GROUP BY event_id HAVING count(*) > 1"""

STOP_SEQUENCE_ANOMALIES_SQL = """
WITH dm AS (SELECT id, stops FROM movements QUALIFY row_number() OVER (PARTITION BY id) = 1),
s AS (SELECT id, CAST(len(stops) AS INTEGER) AS stop_count,
             list_transform(stops, lambda x: x.movement_sequence) AS sequences FROM dm WHERE len(stops) > 0)
SELECT id, stop_count, sequences,
       CASE WHEN len(list_distinct(list_filter(sequences, lambda x: x IS NOT NULL)))
                 < len(list_filter(sequences, lambda x: x IS NOT NULL)) THEN 'repeated'
            WHEN list_sort(sequences) IS DISTINCT FROM CAST(range(1, stop_count + 1) AS INTEGER[]) THEN 'gap'
            ELSE 'out_of_order' END AS kind,
       list_contains(sequences, stop_count) AS has_final
FROM s WHERE sequences IS DISTINCT FROM CAST(range(1, stop_count + 1) AS INTEGER[])"""

UNKNOWN_DISPATCHER_LOADS_SQL = """
WITH d AS (SELECT DISTINCT id, dispatcher_user_id FROM movements WHERE status = 'D'),
u AS (SELECT dispatcher_user_id, count(*) AS loads FROM d
      WHERE (dispatcher_user_id IS NULL OR dispatcher_user_id NOT IN (SELECT user_id FROM reps))
        AND dispatcher_user_id IS DISTINCT FROM 'pool'
      GROUP BY dispatcher_user_id)
SELECT dispatcher_user_id, loads,
       coalesce(lower(trim(dispatcher_user_id)) IN (SELECT user_id FROM reps), false) AS near_match
FROM u"""

FUTURE_ARRIVALS_SQL = f"""
WITH {FACTS_CTES}
SELECT id, dispatcher_user_id, arrival,
       CAST(epoch_us(arrival - {AS_OF}) // 60000000 AS BIGINT) AS minutes_ahead
FROM facts WHERE reason IS NULL AND arrival > {AS_OF}"""

IDLE_REPS_SQL = f"""
WITH {SCORED_CTES},
per AS (SELECT dispatcher_user_id AS user_id, count(*) AS delivered,
               count(*) FILTER (WHERE reason IS NULL AND NOT in_window) AS stale,
               count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
        FROM facts GROUP BY dispatcher_user_id)
SELECT r.user_id, coalesce(p.delivered, 0) AS delivered, coalesce(p.stale, 0) AS stale,
       coalesce(p.rejected, 0) AS rejected,
       CASE WHEN coalesce(p.delivered, 0) = 0 THEN 'no_deliveries' ELSE 'stale_or_rejected' END AS kind
FROM reps r LEFT JOIN per p ON p.user_id = r.user_id
WHERE r.user_id NOT IN (SELECT user_id FROM scored)"""

CALLIN_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT movement_id, seq, latitude, longitude FROM callins)
SELECT movement_id, count(*) AS reports,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0) AS fixes,
       count(*) FILTER (WHERE latitude = 0 OR longitude = 0) AS zero_fixes,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
       movement_id IN (SELECT id FROM movements) AS known
FROM c GROUP BY movement_id"""

TRACKING_GAPS_SQL = f"""
WITH {SCORED_CTES},
lp AS (
  SELECT movement_id,
         arg_max(latitude, seq) FILTER (WHERE latitude IS NOT NULL) AS latitude,
         arg_max(longitude, seq) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
  FROM callins GROUP BY movement_id),
sp AS (SELECT s.user_id, l.movement_id IS NOT NULL AS has_callins, l.latitude,
              coalesce(l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND l.latitude <> 0 AND l.longitude <> 0, false) AS tracked
       FROM scored s LEFT JOIN lp l ON l.movement_id = s.id),
g AS (SELECT user_id, count(*) FILTER (WHERE NOT tracked) AS untracked,
             count(*) FILTER (WHERE NOT tracked AND NOT has_callins) AS no_callins,
             count(*) FILTER (WHERE NOT tracked AND has_callins AND coalesce(latitude = 0, true)) AS no_latitude
      FROM sp GROUP BY user_id)
SELECT r.user_id, coalesce(untracked, 0) AS untracked, coalesce(no_callins, 0) AS no_callins,
       coalesce(no_latitude, 0) AS no_latitude,
       coalesce(untracked, 0) - coalesce(no_callins, 0) - coalesce(no_latitude, 0) AS no_longitude
FROM reps r LEFT JOIN g USING (user_id)"""
