"""Reference SQL (DuckDB) of the overdue loads, with the default settings."""

from freightdesk.plans.metrics_sql import AS_OF, STOP_INSTANT_SQL

OVERDUE_LOADS_SQL = f"""
WITH under_way AS (SELECT * FROM movements WHERE status IN ('A', 'P') QUALIFY row_number() OVER (PARTITION BY id) = 1),
stop AS (SELECT id, dispatcher_user_id, unnest(stops) AS s FROM under_way),
appointments AS (SELECT id, dispatcher_user_id, {STOP_INSTANT_SQL.format(x="coalesce(s.sched_arrive_late, s.sched_arrive_early)")} AS due
        FROM stop WHERE s.actual_arrival IS NULL)
SELECT id, dispatcher_user_id, count(*) AS overdue_stops, min(due) AS overdue_since
FROM appointments WHERE due + INTERVAL 60 MINUTE < {AS_OF} GROUP BY ALL"""
