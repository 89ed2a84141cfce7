"""Reference SQL (DuckDB) of rep state and hourly staffing, with the default settings."""

from freightdesk.plans.metrics_sql import AS_OF, CUTOFF, FACTS_CTES, LAST_POSITION_CTES

# Every rep at every instant in ``moments``: the state that an assignment made then would find.
STATE_CTES = f"""{FACTS_CTES}, {LAST_POSITION_CTES},
runs AS (SELECT unnest(generate_series({CUTOFF}, {AS_OF} - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS run_at),
ranked AS (
  SELECT dispatcher_user_id AS user_id, run_at, id, on_time,
         row_number() OVER (PARTITION BY dispatcher_user_id, run_at ORDER BY arrival DESC, id) AS rank
  FROM facts JOIN runs ON reason IS NULL AND arrival <= run_at AND arrival > run_at - INTERVAL 14 DAY),
bar AS (
  SELECT user_id, run_at, 100 * count(*) FILTER (WHERE tracked) >= 80 * count(*)
         AND 100 * count(*) FILTER (WHERE on_time) >= 90 * count(*) AS qualified
  FROM ranked LEFT JOIN lpt ON movement_id = id WHERE rank <= 300 GROUP BY ALL),
looked AS (
  SELECT r.user_id, r.days, m.moment, date_trunc('day', m.moment - INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS run_at
  FROM reps r JOIN moments m ON m.user_id IS NULL OR m.user_id = r.user_id),
commands AS (SELECT DISTINCT * FROM toggles),
last_command AS (
  SELECT l.user_id, l.moment, {{'toggle': t.toggle}} AS command FROM looked l
  JOIN commands t ON t.user_id = l.user_id AND t.ts > l.run_at AND t.ts <= l.moment
  QUALIFY row_number() OVER (PARTITION BY l.user_id, l.moment ORDER BY t.ts DESC, t.event_id DESC) = 1),
state AS (
  SELECT l.user_id, l.moment, coalesce(b.qualified, false) AS qualified,
         CASE WHEN c.command IS NOT NULL THEN c.command.toggle
              WHEN list_contains(l.days, dayname(l.run_at)) THEN 'yes' ELSE 'no' END AS in_office
  FROM looked l LEFT JOIN bar b USING (user_id, run_at) LEFT JOIN last_command c USING (user_id, moment))"""

REP_STATE_HISTORY_SQL = f"""
WITH moments AS (
  SELECT NULL AS user_id, unnest(generate_series({CUTOFF}, {AS_OF} - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS moment
  UNION SELECT user_id, ts FROM toggles WHERE ts > {CUTOFF} AND ts < {AS_OF}),
{STATE_CTES},
once AS (SELECT DISTINCT * FROM state),
changes AS (
  SELECT * FROM once WINDOW w AS (PARTITION BY user_id ORDER BY moment)
  QUALIFY row_number() OVER w = 1 OR qualified <> lag(qualified) OVER w OR in_office IS DISTINCT FROM lag(in_office) OVER w)
SELECT user_id, moment AS valid_from, coalesce(lead(moment) OVER (PARTITION BY user_id ORDER BY moment), {AS_OF}) AS valid_to,
       qualified, in_office, coalesce(qualified AND in_office = 'yes', false) AS eligible
FROM changes"""

HOURLY_POOL_STAFFING_SQL = f"""
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-21', {AS_OF} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour),
moments AS (SELECT NULL AS user_id, hour AS moment FROM hours),
{STATE_CTES},
bodies AS (SELECT polled_at, try_cast(body AS JSON) AS j FROM pool_polls WHERE json_valid(body)),
items AS (
  SELECT polled_at, unnest(CASE json_type(j) WHEN 'ARRAY' THEN CAST(j AS JSON[]) WHEN 'OBJECT' THEN [j] ELSE [] END) AS l FROM bodies
  WHERE json_type(j) = 'OBJECT' OR (json_type(j) = 'ARRAY' AND len(list_filter(CAST(j AS JSON[]), lambda e: json_type(e) <> 'OBJECT')) = 0)),
listed AS (
  SELECT l->>'$.id' AS id, min(polled_at) AS first_listed FROM items
  WHERE l->>'$.id' IS NOT NULL AND l->>'$.dispatcher_user_id' = 'pool' AND l->>'$.status' <> 'V' GROUP BY 1),
loads AS (SELECT *, (SELECT min(assigned_at) FROM assignment_log WHERE load_id = id) AS assigned_at FROM listed)
SELECT hour,
       (SELECT count(*) FROM loads WHERE first_listed <= hour AND (assigned_at IS NULL OR assigned_at > hour)) AS waiting,
       (SELECT count(*) FROM loads WHERE date_trunc('hour', first_listed) = hour) AS listed,
       (SELECT count(*) FROM loads WHERE date_trunc('hour', assigned_at) = hour) AS assigned,
       (SELECT count(*) FROM state WHERE moment = hour AND qualified AND in_office = 'yes') AS available_reps
FROM hours"""
