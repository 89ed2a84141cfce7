"""Reference SQL (DuckDB dialect) for the roster queries in :mod:`freightdesk.plans.roster`.

The run day is Wednesday 2024-01-31, as_of 12:00:00 UTC.
"""

from freightdesk.plans.metrics_sql import ISO_INSTANT_SQL

READ_REPS_SQL = f"""
SELECT user_id, email, manager_email, coalesce(days, CAST([] AS VARCHAR[])) AS days, in_office,
       {ISO_INSTANT_SQL.format(x="last_used")} AS last_used,
       last_used IS NULL OR last_used = '' AS never_used,
       load_counter, track_counter, ontime_counter, movements,
       CASE qualified WHEN 'true' THEN true WHEN 'false' THEN false END AS qualified
FROM reps"""

REP_SCHEDULE_SQL = """
SELECT user_id, coalesce(days, CAST([] AS VARCHAR[])) AS days, in_office FROM reps"""

REPS_FOR_WEEKDAY_SQL = """
SELECT user_id, email, in_office FROM reps WHERE list_contains(days, 'Wednesday')"""

WEEKDAY_ROSTER_COVERAGE_SQL = """
WITH cal(weekday, day_index) AS (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3),
                                        ('Friday', 4), ('Saturday', 5), ('Sunday', 6))
SELECT c.weekday, CAST(c.day_index AS INTEGER) AS day_index,
       CAST(count(r.user_id) AS BIGINT) AS working_reps,
       CAST(count(r.user_id) FILTER (WHERE r.qualified = 'true') AS BIGINT) AS qualified_reps
FROM cal c LEFT JOIN reps r ON list_contains(r.days, c.weekday)
GROUP BY c.weekday, c.day_index"""

ELIGIBLE_REPS_SQL = """
SELECT user_id, email, manager_email, last_used FROM reps WHERE qualified = 'true' AND in_office = 'yes'"""

RANK_REPS_LRU_SQL = f"""
WITH e AS (
  SELECT user_id, last_used AS txt, {ISO_INSTANT_SQL.format(x="last_used")} AS ts
  FROM reps WHERE qualified = 'true' AND in_office = 'yes')
SELECT user_id,
       CAST(row_number() OVER (ORDER BY (txt IS NULL OR txt = '') DESC, ts ASC NULLS FIRST, user_id) AS BIGINT) AS rep_rank,
       ts AS last_used
FROM e WHERE txt IS NULL OR txt = '' OR ts IS NOT NULL"""

DAILY_OFFICE_RESET_SQL = """
SELECT user_id, 'Wednesday' AS weekday, in_office AS previous,
       CASE WHEN list_contains(days, 'Wednesday') THEN 'yes' ELSE 'no' END AS in_office
FROM reps"""

WINNING_TOGGLES_CTE = """
tg AS (SELECT DISTINCT event_id, ts AT TIME ZONE 'UTC' AS ts, user_id, toggle FROM toggles),
win AS (SELECT user_id, arg_max_null(toggle, (ts, event_id)) AS toggle FROM tg GROUP BY user_id)"""

APPLY_TOGGLES_SQL = f"""
WITH {WINNING_TOGGLES_CTE}
SELECT coalesce(r.user_id, w.user_id) AS user_id,
       CASE WHEN w.user_id IS NOT NULL THEN w.toggle ELSE r.in_office END AS in_office,
       r.user_id IS NULL AS is_new
FROM reps r FULL OUTER JOIN win w ON r.user_id = w.user_id"""

OFFICE_FLAG_STATE_SQL = """
WITH tg AS (SELECT DISTINCT event_id, ts AT TIME ZONE 'UTC' AS ts, user_id, toggle FROM toggles),
late AS (SELECT user_id, arg_max_null(toggle, (ts, event_id)) AS toggle FROM tg
         WHERE ts > TIMESTAMP '2024-01-31 12:00:00' GROUP BY user_id)
SELECT r.user_id,
       CASE WHEN list_contains(r.days, 'Wednesday') THEN 'yes' ELSE 'no' END AS reset_value,
       CASE WHEN l.user_id IS NOT NULL THEN l.toggle
            WHEN list_contains(r.days, 'Wednesday') THEN 'yes' ELSE 'no' END AS in_office,
       CASE WHEN l.user_id IS NOT NULL THEN 'toggle' ELSE 'reset' END AS source
FROM reps r LEFT JOIN late l ON l.user_id = r.user_id"""

TOGGLE_ACTIVITY_SQL = """
WITH tg AS (SELECT DISTINCT event_id, ts AT TIME ZONE 'UTC' AS ts, user_id, toggle FROM toggles)
SELECT t.user_id, CAST(t.ts AS DATE) AS day, count(*) AS commands,
       count(*) FILTER (WHERE toggle IN ('yes', 'no')) AS valid,
       count(*) FILTER (WHERE toggle IS NULL OR toggle NOT IN ('yes', 'no')) AS invalid,
       arg_max_null(toggle, (ts, event_id)) AS last_value,
       bool_or(r.user_id IS NOT NULL) AS known
FROM tg t LEFT JOIN reps r ON r.user_id = t.user_id
GROUP BY t.user_id, CAST(t.ts AS DATE)"""

LATE_TOGGLE_EVENTS_SQL = """
WITH tg AS (SELECT DISTINCT event_id, ts AT TIME ZONE 'UTC' AS ts, user_id, toggle FROM toggles)
SELECT c.event_id, c.user_id, c.ts, max(o.ts) AS newer_ts,
       CAST(floor(epoch_us(max(o.ts) - c.ts) / 1000000) AS BIGINT) AS lag_seconds
FROM tg c JOIN tg o ON o.user_id = c.user_id AND o.event_id < c.event_id AND o.ts > c.ts
GROUP BY c.event_id, c.user_id, c.ts"""

REDACTED_REPS_SQL = """
SELECT user_id, in_office, last_used, load_counter, track_counter, ontime_counter, qualified FROM reps"""

SCORECARD_SQL = f"""
WITH s AS (
  SELECT user_id, in_office, {ISO_INSTANT_SQL.format(x="last_used")} AS last_used,
         load_counter, track_counter, ontime_counter,
         CASE qualified WHEN 'true' THEN true WHEN 'false' THEN false END AS qualified,
         CASE WHEN load_counter <> 0 THEN (100 * track_counter) // load_counter END AS tracking,
         CASE WHEN load_counter <> 0 THEN (100 * ontime_counter) // load_counter END AS ontime
  FROM reps)
SELECT *, coalesce(tracking >= 80 AND ontime >= 90, false) AS "check" FROM s"""

STORED_QUALIFICATION_AUDIT_SQL = """
WITH a AS (
  SELECT user_id,
         CASE qualified WHEN 'true' THEN true WHEN 'false' THEN false END AS stored,
         coalesce(load_counter > 0 AND 100 * track_counter >= 80 * load_counter
                  AND 100 * ontime_counter >= 90 * load_counter, false) AS implied,
         CASE WHEN load_counter > 0 THEN coalesce((100 * track_counter) // load_counter >= 80
                  AND (100 * ontime_counter) // load_counter >= 90, false) ELSE false END AS "check"
  FROM reps WHERE load_counter IS NOT NULL)
SELECT *, coalesce(stored <> implied, true) AS mismatch FROM a"""
