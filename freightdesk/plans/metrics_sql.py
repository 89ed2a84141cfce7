"""Reference SQL (DuckDB dialect) stating what the metrics queries return.

These statements run over views named after the landed tables and serve as
independent checks of the Spark plans in :mod:`freightdesk.plans.metrics`.
They use the default settings: as_of 2024-01-31 12:00:00 UTC, a 14-day
window (cutoff 2024-01-17 12:00:00 UTC), 60 minutes of grace, 300 loads per
rep, and the 80% / 90% qualification bar.
"""

# A stop time is 14 digits of local time plus a +HHMM/-HHMM offset; its UTC instant.
STOP_INSTANT_SQL = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{14}}[+-][0-9]{{2}}[0-5][0-9]') "
    "THEN try_strptime({x}, '%Y%m%d%H%M%S%z') AT TIME ZONE 'UTC' END"
)

# A zoneless ISO stamp with up to six fraction digits, read as UTC.
ISO_INSTANT_SQL = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
    "THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) END"
)

CUTOFF = "TIMESTAMP '2024-01-17 12:00:00'"
AS_OF = "TIMESTAMP '2024-01-31 12:00:00'"

# Distinct documents, final stop, and per-delivered-load facts.
FACTS_CTES = f"""
dm AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY id) = 1),
fin AS (
  SELECT id, dispatcher_user_id, status, coalesce(len(stops), 0) AS stop_count,
         list_filter(list_transform(stops, lambda s, i: {{'pos': i, 'st': s}}),
                     lambda x: x.st.movement_sequence = len(stops))[-1] AS f
  FROM dm),
fr AS (
  SELECT id, dispatcher_user_id, f.pos AS final_position, f.st AS st,
         {STOP_INSTANT_SQL.format(x="coalesce(f.st.sched_arrive_late, f.st.sched_arrive_early)")} AS appt,
         {STOP_INSTANT_SQL.format(x="f.st.actual_arrival")} AS arr
  FROM fin WHERE status = 'D'),
fr2 AS (
  SELECT *, CASE WHEN final_position IS NULL THEN 'no_final_stop'
                 WHEN appt IS NULL THEN 'bad_appointment'
                 WHEN arr IS NULL THEN 'bad_arrival' END AS reason
  FROM fr),
facts AS (
  SELECT id, dispatcher_user_id,
         CASE WHEN reason IS NULL THEN appt END AS appointment,
         CASE WHEN reason IS NULL THEN arr END AS arrival,
         CASE WHEN reason IS NULL THEN arr <= appt + INTERVAL 60 MINUTE END AS on_time,
         CASE WHEN reason IS NULL THEN arr > {CUTOFF} END AS in_window,
         reason, st
  FROM fr2)"""

SCORED_CTES = FACTS_CTES + """,
cand AS (SELECT * FROM facts WHERE reason IS NULL AND in_window
         AND dispatcher_user_id IN (SELECT user_id FROM reps)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dispatcher_user_id ORDER BY arrival DESC, id) AS rank FROM cand),
scored AS (SELECT dispatcher_user_id AS user_id, id, CAST(rank AS INTEGER) AS rank, arrival, appointment, on_time
           FROM ranked WHERE rank <= 300)"""

LAST_POSITION_CTES = """
lp AS (
  SELECT movement_id, count(DISTINCT seq) AS reports,
         arg_max(latitude, seq) FILTER (WHERE latitude IS NOT NULL) AS latitude,
         arg_max(longitude, seq) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
  FROM callins GROUP BY movement_id),
lpt AS (
  SELECT *, coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0, false) AS tracked
  FROM lp)"""

REFRESHED_CTES = SCORED_CTES + "," + LAST_POSITION_CTES + """,
sp AS (SELECT s.*, coalesce(l.tracked, false) AS tracked, l.latitude, l.longitude, l.movement_id IS NOT NULL AS has_callins
       FROM scored s LEFT JOIN lpt l ON l.movement_id = s.id),
cnt AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE tracked) AS t, count(*) FILTER (WHERE on_time) AS o,
               list(id ORDER BY rank) AS ids
        FROM sp GROUP BY user_id),
refreshed AS (
  SELECT r.user_id, r.email, r.manager_email, r.days,
         CASE WHEN list_contains(r.days, 'Wednesday') THEN 'yes' ELSE 'no' END AS in_office,
         r.last_used,
         CAST(coalesce(c.n, 0) AS BIGINT) AS load_counter,
         CAST(coalesce(c.t, 0) AS BIGINT) AS track_counter,
         CAST(coalesce(c.o, 0) AS BIGINT) AS ontime_counter,
         coalesce(c.ids, CAST([] AS VARCHAR[])) AS movements,
         coalesce(c.n, 0) > 0 AND 100 * coalesce(c.t, 0) >= 80 * coalesce(c.n, 0)
           AND 100 * coalesce(c.o, 0) >= 90 * coalesce(c.n, 0) AS qualified
  FROM reps r LEFT JOIN cnt c USING (user_id))"""

DELIVERED_LOADS_SQL = """
SELECT id, dispatcher_user_id, status, stops, order_ref, equipment, remarks
FROM movements WHERE status = 'D'
QUALIFY row_number() OVER (PARTITION BY id) = 1"""

FINAL_STOP_SQL = f"""
WITH {FACTS_CTES}
SELECT id, CAST(stop_count AS INTEGER) AS stop_count, CAST(f.pos AS INTEGER) AS final_position,
       f.st.movement_sequence AS movement_sequence, f.st.sched_arrive_early AS sched_arrive_early,
       f.st.sched_arrive_late AS sched_arrive_late, f.st.actual_arrival AS actual_arrival
FROM fin"""

STOP_TIMES_PARSED_SQL = f"""
WITH {FACTS_CTES},
ex AS (SELECT id, CAST(generate_subscripts(stops, 1) AS INTEGER) AS position, unnest(stops) AS s FROM dm),
p AS (SELECT id, position, s.movement_sequence AS movement_sequence,
             s.sched_arrive_early AS e_txt, {STOP_INSTANT_SQL.format(x="s.sched_arrive_early")} AS early,
             s.sched_arrive_late AS l_txt, {STOP_INSTANT_SQL.format(x="s.sched_arrive_late")} AS late,
             s.actual_arrival AS a_txt, {STOP_INSTANT_SQL.format(x="s.actual_arrival")} AS arrival
      FROM ex)
SELECT id, position, movement_sequence,
       early, CASE WHEN e_txt IS NULL THEN 'absent' WHEN early IS NOT NULL THEN 'ok' ELSE 'invalid' END AS early_state,
       late, CASE WHEN l_txt IS NULL THEN 'absent' WHEN late IS NOT NULL THEN 'ok' ELSE 'invalid' END AS late_state,
       arrival, CASE WHEN a_txt IS NULL THEN 'absent' WHEN arrival IS NOT NULL THEN 'ok' ELSE 'invalid' END AS arrival_state
FROM p"""

DELIVERY_FACTS_SQL = f"""
WITH {FACTS_CTES}
SELECT id, dispatcher_user_id, appointment, arrival, on_time, in_window, reason FROM facts"""

LOADS_IN_WINDOW_SQL = f"""
WITH {FACTS_CTES}
SELECT id, dispatcher_user_id, appointment, arrival, on_time FROM facts WHERE reason IS NULL AND in_window"""

LATEST_LOADS_PER_REP_SQL = f"""
WITH {SCORED_CTES}
SELECT user_id, id, rank, arrival, on_time FROM scored"""

LAST_POSITION_SQL = f"""
WITH {LAST_POSITION_CTES}
SELECT movement_id, reports, latitude, longitude, tracked FROM lpt"""

LOADS_WITH_POSITIONS_SQL = f"""
WITH {REFRESHED_CTES}
SELECT user_id, id, on_time, latitude, longitude, tracked FROM sp"""

REPS_WITH_LOADS_SQL = f"""
WITH {SCORED_CTES}
SELECT r.user_id, s.id, s.rank, s.arrival FROM reps r LEFT JOIN scored s USING (user_id)"""

QUALIFIED_REPS_SQL = f"""
WITH {REFRESHED_CTES}
SELECT user_id, load_counter, track_counter, ontime_counter, qualified FROM refreshed"""

REFRESH_METRICS_SQL = f"""
WITH {REFRESHED_CTES}
SELECT * FROM refreshed"""

QUALIFIED_DIGEST_USER_LIST_SQL = f"""
WITH {REFRESHED_CTES}
SELECT 'digest' AS kind, coalesce(list(user_id ORDER BY user_id) FILTER (WHERE qualified), CAST([] AS VARCHAR[])) AS user_list
FROM refreshed"""

METRICS_BACKFILL_SQL = "WITH " + FACTS_CTES + """,
""" + LAST_POSITION_CTES.strip() + """,
days AS (SELECT CAST(d AS DATE) AS as_of_date FROM range(DATE '2024-01-03', DATE '2024-02-01', INTERVAL 1 DAY) t(d)),
cand AS (SELECT d.as_of_date, f.* FROM facts f JOIN days d
           ON f.arrival > CAST(d.as_of_date AS TIMESTAMP) + INTERVAL 12 HOUR - INTERVAL 14 DAY
         WHERE f.reason IS NULL AND f.dispatcher_user_id IN (SELECT user_id FROM reps)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of_date, dispatcher_user_id ORDER BY arrival DESC, id) AS rank
           FROM cand),
cnt AS (SELECT r.as_of_date, r.dispatcher_user_id AS user_id, count(*) AS n,
               count(*) FILTER (WHERE coalesce(p.tracked, false)) AS t, count(*) FILTER (WHERE r.on_time) AS o
        FROM ranked r LEFT JOIN lpt p ON p.movement_id = r.id WHERE r.rank <= 300 GROUP BY 1, 2)
SELECT d.as_of_date, r.user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS load_counter,
       CAST(coalesce(c.t, 0) AS BIGINT) AS track_counter, CAST(coalesce(c.o, 0) AS BIGINT) AS ontime_counter,
       coalesce(c.n, 0) > 0 AND 100 * coalesce(c.t, 0) >= 80 * coalesce(c.n, 0)
         AND 100 * coalesce(c.o, 0) >= 90 * coalesce(c.n, 0) AS qualified
FROM reps r CROSS JOIN days d LEFT JOIN cnt c ON c.as_of_date = d.as_of_date AND c.user_id = r.user_id"""
