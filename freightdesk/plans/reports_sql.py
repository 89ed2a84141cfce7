"""Reference SQL (DuckDB dialect) for the reports in :mod:`freightdesk.plans.reports`."""

from freightdesk.plans.metrics_sql import (
    FACTS_CTES,
    LAST_POSITION_CTES,
    METRICS_BACKFILL_SQL,
    REFRESHED_CTES,
    SCORED_CTES,
)

MANAGER_ROLLUP_SQL = f"""
WITH {REFRESHED_CTES},
g AS (SELECT manager_email, count(*) AS reps, count(*) FILTER (WHERE qualified) AS qualified_reps,
             sum(load_counter) AS loads, sum(track_counter) AS tracked, sum(ontime_counter) AS on_time
      FROM refreshed GROUP BY manager_email)
SELECT manager_email, reps, qualified_reps, CAST(loads AS BIGINT) AS loads, CAST(tracked AS BIGINT) AS tracked,
       CAST(on_time AS BIGINT) AS on_time,
       CAST(CASE WHEN loads <> 0 THEN (100 * tracked) // loads END AS BIGINT) AS tracking_pct,
       CAST(CASE WHEN loads <> 0 THEN (100 * on_time) // loads END AS BIGINT) AS ontime_pct
FROM g"""

LATENESS_BUCKETS_SQL = f"""
WITH {SCORED_CTES},
b AS (SELECT user_id,
             CASE WHEN arrival < appointment THEN 'early'
                  WHEN arrival <= appointment + INTERVAL 60 MINUTE THEN 'on_schedule'
                  WHEN arrival <= appointment + INTERVAL 120 MINUTE THEN 'late_1h_2h'
                  ELSE 'late_over_2h' END AS band
      FROM scored)
SELECT user_id, band, count(*) AS loads FROM b GROUP BY user_id, band"""

ROLLING_ONTIME_7D_SQL = f"""
WITH {FACTS_CTES},
l AS (SELECT dispatcher_user_id AS user_id, arrival, on_time FROM facts
      WHERE reason IS NULL AND dispatcher_user_id IN (SELECT user_id FROM reps)),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d)),
w AS (SELECT l.user_id, days.day, count(*) AS loads, count(*) FILTER (WHERE on_time) AS on_time
      FROM l JOIN days ON l.arrival >= CAST(days.day - INTERVAL 6 DAY AS TIMESTAMP)
                      AND l.arrival < CAST(days.day + INTERVAL 1 DAY AS TIMESTAMP)
      GROUP BY l.user_id, days.day)
SELECT user_id, day, loads, on_time, CAST((100 * on_time) // loads AS BIGINT) AS ontime_pct FROM w WHERE loads > 0"""

QUALIFICATION_CHANGES_SQL = f"""
WITH {REFRESHED_CTES},
s AS (SELECT user_id, CASE qualified WHEN 'true' THEN true WHEN 'false' THEN false END AS stored,
             load_counter AS stored_load_counter FROM reps)
SELECT s.user_id, s.stored, f.qualified, CASE WHEN f.qualified THEN 'gained' ELSE 'lost' END AS change,
       s.stored_load_counter, f.load_counter
FROM s JOIN refreshed f USING (user_id)
WHERE s.stored IS NULL OR s.stored <> f.qualified"""

WEEKLY_DELIVERY_TREND_SQL = f"""
WITH {FACTS_CTES}, {LAST_POSITION_CTES},
l AS (SELECT f.arrival, f.on_time, coalesce(p.tracked, false) AS tracked
      FROM facts f LEFT JOIN lpt p ON p.movement_id = f.id WHERE f.reason IS NULL),
w AS (SELECT CAST(date_trunc('week', arrival) AS DATE) AS week_start, count(*) AS loads,
             count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE tracked) AS tracked
      FROM l GROUP BY 1)
SELECT week_start, loads, on_time, tracked, CAST((100 * on_time) // loads AS BIGINT) AS ontime_pct,
       CAST((100 * tracked) // loads AS BIGINT) AS tracked_pct
FROM w"""

REP_ONTIME_RANK_SQL = f"""
WITH {REFRESHED_CTES},
r AS (SELECT user_id, (100 * ontime_counter) // load_counter AS ontime, (100 * track_counter) // load_counter AS tracking
      FROM refreshed WHERE load_counter > 0)
SELECT user_id, CAST(ontime AS BIGINT) AS ontime, CAST(tracking AS BIGINT) AS tracking,
       CAST(rank() OVER (ORDER BY ontime DESC, tracking DESC) AS BIGINT) AS rank,
       CAST(count(*) OVER () AS BIGINT) AS reps_ranked
FROM r"""

REP_SNAPSHOT_UPSERT_SQL = f"""
WITH {REFRESHED_CTES},
tg AS (SELECT DISTINCT event_id, ts AT TIME ZONE 'UTC' AS ts, user_id, toggle FROM toggles),
win AS (SELECT user_id, arg_max_null(toggle, (ts, event_id)) AS toggle FROM tg GROUP BY user_id)
SELECT * FROM refreshed
UNION ALL
SELECT user_id, NULL, NULL, NULL, toggle, NULL, NULL, NULL, NULL, NULL, NULL
FROM win WHERE user_id NOT IN (SELECT user_id FROM reps)"""

QUALIFICATION_STREAKS_SQL = """
WITH h AS (""" + METRICS_BACKFILL_SQL + """),
q AS (SELECT user_id, as_of_date,
             date_diff('day', DATE '2024-01-03', as_of_date)
               - row_number() OVER (PARTITION BY user_id ORDER BY as_of_date) AS island
      FROM h WHERE qualified),
i AS (SELECT user_id, island, count(*) AS length, max(as_of_date) AS ends FROM q GROUP BY 1, 2),
r AS (SELECT user_id, sum(length) AS qd, max(length) AS ls,
             max(CASE WHEN ends = DATE '2024-01-31' THEN length END) AS cs FROM i GROUP BY 1)
SELECT u.user_id, CAST(coalesce(qd, 0) AS BIGINT) AS qualified_days, CAST(coalesce(ls, 0) AS BIGINT) AS longest_streak,
       CAST(coalesce(cs, 0) AS BIGINT) AS current_streak
FROM (SELECT DISTINCT user_id FROM reps) u LEFT JOIN r USING (user_id)"""

ONTIME_BY_EQUIPMENT_SQL = f"""
WITH {REFRESHED_CTES},
e AS (SELECT DISTINCT id, equipment FROM movements)
SELECT e.equipment, count(*) AS loads, count(*) FILTER (WHERE sp.on_time) AS on_time,
       count(*) FILTER (WHERE sp.tracked) AS tracked,
       CAST((100 * count(*) FILTER (WHERE sp.on_time)) // count(*) AS BIGINT) AS ontime_pct,
       CAST((100 * count(*) FILTER (WHERE sp.tracked)) // count(*) AS BIGINT) AS tracked_pct
FROM sp LEFT JOIN e ON e.id = sp.id GROUP BY e.equipment"""

REP_WEEKLY_SCORECARD_HISTORY_SQL = f"""
WITH history AS ({METRICS_BACKFILL_SQL}),
weekly AS (
  SELECT user_id, CAST(date_trunc('week', as_of_date) AS DATE) AS week_start, count(*) AS days,
         count(*) FILTER (WHERE qualified) AS qualified_days, arg_max(load_counter, as_of_date) AS load_counter,
         arg_max(track_counter, as_of_date) AS track_counter, arg_max(ontime_counter, as_of_date) AS ontime_counter
  FROM history GROUP BY ALL),
rated AS (SELECT *, 100 * track_counter // nullif(load_counter, 0) AS tracking,
                 100 * ontime_counter // nullif(load_counter, 0) AS ontime FROM weekly)
SELECT r.*, r.tracking - b.tracking AS tracking_change, r.ontime - b.ontime AS ontime_change
FROM rated r LEFT JOIN rated b ON b.user_id = r.user_id AND b.week_start = r.week_start - INTERVAL 7 DAY"""
