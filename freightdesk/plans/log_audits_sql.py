"""Reference SQL (DuckDB) of the assignment log audits, with the default settings."""

from freightdesk.plans.metrics_sql import FACTS_CTES, LAST_POSITION_CTES

ASSIGNMENT_RECONCILIATION_SQL = """
WITH logged AS (
  SELECT load_id, count(DISTINCT assignment_id) AS handouts, count(DISTINCT user_id) AS reps,
         last(user_id ORDER BY assigned_at, assignment_id) AS user_id
  FROM assignment_log GROUP BY load_id),
documents AS (SELECT DISTINCT id, dispatcher_user_id, status FROM movements)
SELECT load_id, handouts, reps, user_id, dispatcher_user_id AS stored_dispatcher, status AS stored_status,
       CASE WHEN id IS NULL THEN 'missing' WHEN dispatcher_user_id = user_id THEN 'applied'
            WHEN dispatcher_user_id = 'pool' THEN 'lost' ELSE 'overridden' END AS state
FROM logged LEFT JOIN documents ON id = load_id"""

ASSIGNMENT_ELIGIBILITY_AUDIT_SQL = f"""
WITH {FACTS_CTES}, {LAST_POSITION_CTES},
handed AS (SELECT DISTINCT *, date_trunc('day', assigned_at - INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS run_at FROM assignment_log),
ranked AS (
  SELECT h.user_id, h.run_at, f.id, f.on_time,
         row_number() OVER (PARTITION BY h.user_id, h.run_at ORDER BY f.arrival DESC, f.id) AS rank
  FROM (SELECT DISTINCT user_id, run_at FROM handed) h
  JOIN facts f ON f.dispatcher_user_id = h.user_id AND f.reason IS NULL
   AND f.arrival <= h.run_at AND f.arrival > h.run_at - INTERVAL 14 DAY
  WHERE h.user_id IN (SELECT user_id FROM reps)),
bar AS (
  SELECT user_id, run_at, 100 * count(*) FILTER (WHERE tracked) >= 80 * count(*)
         AND 100 * count(*) FILTER (WHERE on_time) >= 90 * count(*) AS qualified
  FROM ranked LEFT JOIN lpt ON movement_id = id WHERE rank <= 300 GROUP BY ALL),
command AS (
  SELECT h.assignment_id, t.toggle FROM handed h
  JOIN toggles t ON t.user_id = h.user_id AND t.ts > h.run_at AND t.ts <= h.assigned_at
  QUALIFY row_number() OVER (PARTITION BY h.assignment_id ORDER BY t.ts DESC, t.event_id DESC) = 1),
judged AS (
  SELECT h.assignment_id, h.load_id, h.user_id, h.assigned_at, h.run_at, coalesce(b.qualified, false) AS qualified,
         CASE WHEN c.assignment_id IS NOT NULL THEN c.toggle
              WHEN list_contains(r.days, dayname(h.run_at)) THEN 'yes' ELSE 'no' END AS in_office
  FROM handed h LEFT JOIN bar b USING (user_id, run_at) LEFT JOIN command c USING (assignment_id)
  LEFT JOIN reps r ON r.user_id = h.user_id)
SELECT *, coalesce(qualified AND in_office = 'yes', false) AS eligible FROM judged"""

ASSIGNMENT_OUTCOMES_SQL = f"""
WITH {FACTS_CTES}, {LAST_POSITION_CTES},
handed AS (SELECT load_id, max(assigned_at) AS assigned_at, last(user_id ORDER BY assigned_at, assignment_id) AS user_id
           FROM assignment_log GROUP BY load_id),
judged AS (
  SELECT h.user_id, f.on_time, coalesce(l.tracked, false) AS tracked,
         CASE WHEN d.id IS NULL THEN 'missing' WHEN d.status = 'V' THEN 'void' WHEN f.reason IS NOT NULL THEN 'unscorable'
              WHEN f.arrival < h.assigned_at THEN 'already' WHEN f.arrival >= h.assigned_at THEN 'delivered' ELSE 'open' END AS o
  FROM handed h LEFT JOIN dm d ON d.id = load_id LEFT JOIN facts f ON f.id = load_id LEFT JOIN lpt l ON l.movement_id = load_id)
SELECT user_id, count(*) AS loads, count(*) FILTER (WHERE o = 'missing') AS missing, count(*) FILTER (WHERE o = 'void') AS void,
       count(*) FILTER (WHERE o = 'unscorable') AS unscorable, count(*) FILTER (WHERE o = 'already') AS already_delivered,
       count(*) FILTER (WHERE o = 'delivered') AS delivered, count(*) FILTER (WHERE o = 'open') AS open,
       count(*) FILTER (WHERE o = 'delivered' AND on_time) AS on_time, count(*) FILTER (WHERE o = 'delivered' AND tracked) AS tracked
FROM judged GROUP BY user_id"""
