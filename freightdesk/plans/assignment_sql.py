"""Reference SQL (DuckDB dialect) for the assignment queries in :mod:`freightdesk.plans.assignment`.

Pool sentinel 'pool'; as_of 2024-01-31 12:00:00 UTC.
"""

from freightdesk.plans.metrics_sql import ISO_INSTANT_SQL

RANKED_CTES = f"""
pool AS (SELECT * FROM movements WHERE dispatcher_user_id = 'pool' AND status IS NOT NULL AND status <> 'V'
         QUALIFY row_number() OVER (PARTITION BY id) = 1),
loads AS (SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS load_rank, status, order_ref, equipment FROM pool),
e AS (SELECT user_id, email, manager_email, last_used AS txt, {ISO_INSTANT_SQL.format(x="last_used")} AS ts
      FROM reps WHERE qualified = 'true' AND in_office = 'yes'),
rr AS (SELECT user_id, email, manager_email,
              CAST(row_number() OVER (ORDER BY (txt IS NULL OR txt = '') DESC, ts ASC NULLS FIRST, user_id) AS BIGINT) AS rep_rank
       FROM e WHERE txt IS NULL OR txt = '' OR ts IS NOT NULL),
u AS (SELECT count(*) AS n FROM rr),
once AS (SELECT l.id, l.load_rank, r.user_id FROM loads l LEFT JOIN rr r ON r.rep_rank = l.load_rank),
drained AS (SELECT l.id, l.load_rank, r.user_id FROM loads l CROSS JOIN u
            LEFT JOIN rr r ON u.n > 0 AND r.rep_rank = (l.load_rank - 1) % u.n + 1)"""

POOL_LOADS_SQL = f"""
WITH {RANKED_CTES}
SELECT id, load_rank, status, order_ref, equipment FROM loads"""

ASSIGN_LOADS_SQL = f"""
WITH {RANKED_CTES}
SELECT * FROM once"""

ASSIGN_LOADS_DRAIN_SQL = f"""
WITH {RANKED_CTES}
SELECT * FROM drained"""

ASSIGN_UNTIL_DRAINED_SQL = f"""
WITH {RANKED_CTES}
SELECT d.id, d.load_rank,
       CASE WHEN d.user_id IS NOT NULL THEN CAST(ceil(d.load_rank / u.n) AS BIGINT) END AS round, d.user_id
FROM drained d CROSS JOIN u"""

ASSIGNMENT_FAIRNESS_SQL = f"""
WITH {RANKED_CTES}
SELECT r.user_id, r.rep_rank, CAST(count(d.id) AS BIGINT) AS assigned, min(d.load_rank) AS first_rank
FROM rr r LEFT JOIN drained d ON d.user_id = r.user_id
GROUP BY r.user_id, r.rep_rank"""

STAMP_LAST_USED_SQL = f"""
WITH {RANKED_CTES}
SELECT user_id, TIMESTAMP '2024-01-31 12:00:00' + to_microseconds(max(load_rank)) AS last_used
FROM once WHERE user_id IS NOT NULL GROUP BY user_id"""

MOVEMENT_UPDATES_SQL = f"""
WITH {RANKED_CTES},
dm AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT m.id, o.user_id AS dispatcher_user_id, m.status, m.stops, m.order_ref, m.equipment, m.remarks
FROM once o JOIN dm m ON m.id = o.id WHERE o.user_id IS NOT NULL"""

ASSIGNMENT_NOTICES_SQL = f"""
WITH {RANKED_CTES}
SELECT 'assignment' AS kind, o.id AS load_id, o.user_id,
       CASE WHEN r.email IS NULL THEN CAST([] AS VARCHAR[]) ELSE [r.email] END AS to_addresses,
       CASE WHEN r.manager_email IS NULL THEN CAST([] AS VARCHAR[]) ELSE [r.manager_email] END AS cc_addresses
FROM once o JOIN reps r ON r.user_id = o.user_id"""
