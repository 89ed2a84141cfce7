"""Reference SQL (DuckDB dialect) for the final results of the streams.

A stream's result after all landed input is processed, in any split into
micro-batches, must equal these statements over the whole tables.
"""

from freightdesk.plans.metrics_sql import DELIVERY_FACTS_SQL, LAST_POSITION_SQL
from freightdesk.plans.quality_sql import NORMALIZE_POOL_POLLS_SQL, POLL_KINDS_CTE
from freightdesk.plans.roster_sql import APPLY_TOGGLES_SQL

STREAM_TOGGLES_SQL = APPLY_TOGGLES_SQL

STREAM_CALLIN_TRACKING_SQL = LAST_POSITION_SQL

STREAM_DELIVERY_SCORING_SQL = DELIVERY_FACTS_SQL

STREAM_POOL_FIRST_SEEN_SQL = f"""
WITH n AS ({NORMALIZE_POOL_POLLS_SQL})
SELECT id, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(DISTINCT poll_id) AS polls,
       arg_min(poll_id, (polled_at, poll_id)) AS first_poll_id
FROM n WHERE id IS NOT NULL GROUP BY id"""

STREAM_POOL_BACKLOG_SQL = f"""
WITH {POLL_KINDS_CTE},
listed AS (
  SELECT poll_id, polled_at, kind,
         CASE WHEN kind = 'object' THEN [json(body)]
              WHEN kind = 'array' THEN CAST(json(body) AS JSON[]) ELSE CAST([] AS JSON[]) END AS loads
  FROM pk),
w AS (SELECT time_bucket(INTERVAL 1 HOUR, polled_at) AS window_start, * FROM listed),
ids AS (SELECT window_start, unnest(loads) ->> '$.id' AS id FROM w)
SELECT w.window_start, w.window_start + INTERVAL 1 HOUR AS window_end, count(*) AS polls,
       count(*) FILTER (WHERE kind = 'bad') AS bad_polls, CAST(max(len(loads)) AS BIGINT) AS max_listed,
       (SELECT count(DISTINCT id) FROM ids WHERE ids.window_start = w.window_start) AS distinct_loads
FROM w GROUP BY w.window_start"""

# First appearance of each pool load, numbered in appearance order and dealt in rotation.
STREAM_ASSIGNMENTS_SQL = f"""
WITH n AS ({NORMALIZE_POOL_POLLS_SQL}),
p AS (SELECT * FROM n WHERE dispatcher_user_id = 'pool' AND status IS NOT NULL AND status <> 'V'),
f AS (SELECT id, arg_min(poll_id, (polled_at, poll_id, position)) AS poll_id,
             min((polled_at, poll_id, position)) AS k FROM p GROUP BY id),
l AS (SELECT id, poll_id, CAST(row_number() OVER (ORDER BY k, id) AS BIGINT) AS load_rank FROM f),
e AS (SELECT user_id, last_used AS txt,
             CASE WHEN regexp_full_match(last_used, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                  THEN try_cast(replace(last_used, 'T', ' ') AS TIMESTAMP) END AS ts
      FROM reps WHERE qualified = 'true' AND in_office = 'yes'),
rr AS (SELECT user_id, row_number() OVER (ORDER BY (txt IS NULL OR txt = '') DESC, ts ASC NULLS FIRST, user_id) AS rep_rank
       FROM e WHERE txt IS NULL OR txt = '' OR ts IS NOT NULL),
u AS (SELECT count(*) AS n FROM rr)
SELECT l.id, l.load_rank, l.poll_id, r.user_id
FROM l CROSS JOIN u LEFT JOIN rr r ON u.n > 0 AND r.rep_rank = (l.load_rank - 1) % u.n + 1"""

LOOKUP_ASSIGNED_MOVEMENTS_SQL = f"""
WITH a AS ({STREAM_ASSIGNMENTS_SQL}),
dm AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT a.id, a.user_id, dm.id IS NOT NULL AS found, dm.dispatcher_user_id AS stored_dispatcher,
       dm.status AS stored_status,
       dm.id IS NULL OR dm.dispatcher_user_id IS DISTINCT FROM 'pool' OR dm.status IS NULL OR dm.status = 'V' AS conflict
FROM a LEFT JOIN dm ON dm.id = a.id WHERE a.user_id IS NOT NULL"""

STREAM_ASSIGNMENT_WRITEBACK_SQL = """
WITH latest AS (SELECT load_id, last(user_id ORDER BY assigned_at, assignment_id) AS user_id FROM assignment_log GROUP BY load_id)
SELECT id, user_id AS dispatcher_user_id, status, stops, order_ref, equipment, remarks
FROM movements JOIN latest ON load_id = id WHERE dispatcher_user_id = 'pool' AND status <> 'V'
QUALIFY row_number() OVER (PARTITION BY id) = 1"""
