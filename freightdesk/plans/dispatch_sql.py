"""Reference SQL (DuckDB) of the dispatch day: current reps and open loads, with the default settings."""

from freightdesk.plans.metrics_sql import AS_OF, ISO_INSTANT_SQL, REFRESHED_CTES

CURRENT_REPS_CTES = REFRESHED_CTES + f""",
later AS (SELECT user_id, toggle FROM (SELECT DISTINCT * FROM toggles) WHERE ts > {AS_OF}
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1),
keys AS (SELECT user_id FROM reps UNION SELECT user_id FROM toggles),
current AS (
  SELECT k.user_id, r.email, r.manager_email, r.days,
         CASE WHEN l.user_id IS NOT NULL THEN l.toggle ELSE coalesce(r.in_office, 'no') END AS in_office,
         greatest({ISO_INSTANT_SQL.format(x="r.last_used")},
                  (SELECT max(assigned_at) FROM assignment_log a WHERE a.user_id = k.user_id)) AS last_used,
         r.load_counter, r.track_counter, r.ontime_counter, r.qualified,
         coalesce(r.last_used, '') <> '' AND {ISO_INSTANT_SQL.format(x="r.last_used")} IS NULL AS bad_stamp
  FROM keys k LEFT JOIN refreshed r USING (user_id) LEFT JOIN later l ON l.user_id = k.user_id)"""

CURRENT_REPS_SQL = f"""
WITH {CURRENT_REPS_CTES}
SELECT * EXCLUDE (bad_stamp) FROM current"""

DISPATCH_CYCLE_SQL = f"""
WITH {CURRENT_REPS_CTES},
open_loads AS (SELECT id, row_number() OVER (ORDER BY id) AS load_rank FROM (
  SELECT DISTINCT id FROM movements WHERE dispatcher_user_id = 'pool' AND status <> 'V'
  AND id NOT IN (SELECT load_id FROM assignment_log))),
queue AS (SELECT user_id, row_number() OVER (ORDER BY last_used NULLS FIRST, user_id) AS load_rank
          FROM current WHERE qualified AND in_office = 'yes' AND NOT bad_stamp)
SELECT id, load_rank, user_id FROM open_loads LEFT JOIN queue USING (load_rank)"""

PUBLISHED_SCORECARD_SQL = f"""
WITH {CURRENT_REPS_CTES},
card AS (SELECT user_id, in_office, last_used, load_counter, track_counter, ontime_counter, qualified,
                100 * track_counter // nullif(load_counter, 0) AS tracking, 100 * ontime_counter // nullif(load_counter, 0) AS ontime
         FROM current)
SELECT *, coalesce(tracking >= 80 AND ontime >= 90, false) AS "check" FROM card"""
