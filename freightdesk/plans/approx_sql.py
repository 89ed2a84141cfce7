"""Exact reference SQL (DuckDB dialect) for the approximate queries in :mod:`freightdesk.plans.approx`.

The Spark queries estimate these values; tests check the estimates against
the exact values within each query's stated tolerance.
"""

from freightdesk.plans.metrics_sql import SCORED_CTES
from freightdesk.plans.quality_sql import NORMALIZE_POOL_POLLS_SQL

EXACT_DISTINCT_LOADS_PER_DISPATCHER_SQL = """
SELECT dispatcher_user_id, count(DISTINCT id) AS loads FROM movements
WHERE dispatcher_user_id IS NOT NULL GROUP BY dispatcher_user_id"""

EXACT_DAILY_POOL_LOADS_SQL = f"""
WITH n AS ({NORMALIZE_POOL_POLLS_SQL}),
p AS (SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS polls FROM pool_polls GROUP BY 1),
l AS (SELECT CAST(polled_at AS DATE) AS day, count(DISTINCT id) AS loads FROM n GROUP BY 1)
SELECT p.day, p.polls, coalesce(l.loads, 0) AS loads FROM p LEFT JOIN l USING (day)"""

LATENESS_MINUTES_SQL = f"""
WITH {SCORED_CTES}
SELECT user_id, epoch_us(arrival - appointment) / 60000000.0 AS x FROM scored"""

EXACT_DISPATCHER_SHARES_SQL = """
WITH d AS (SELECT DISTINCT id, dispatcher_user_id FROM movements WHERE status = 'D' AND dispatcher_user_id IS NOT NULL),
c AS (SELECT dispatcher_user_id, count(*) AS n FROM d GROUP BY 1)
SELECT dispatcher_user_id, n / sum(n) OVER () AS share FROM c"""
