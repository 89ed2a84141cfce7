"""Hand-built cases for each boundary of the scoring, roster and assignment rules."""

import datetime as dt

from freightdesk.plans import assignment, metrics, quality, roster
from freightdesk.settings import JobSettings
from tests.tables import local_text, movement, rep, stop, write_tables

AS_OF = dt.datetime(2024, 1, 31, 12, 0, 0)
CUTOFF = dt.datetime(2024, 1, 17, 12, 0, 0)


def delivered(mid, dispatcher, arrival, appointment=None, late=None, **kw):
    appointment = appointment or arrival
    early = local_text(appointment)
    return movement(mid, dispatcher, stops=[stop(1, early, late, local_text(arrival))], **kw)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_window_is_strictly_after_cutoff_and_open_ended(spark):
    folder = write_tables(
        spark,
        reps=[rep("a")],
        movements=[
            delivered("1", "a", CUTOFF),
            delivered("2", "a", CUTOFF + dt.timedelta(seconds=1)),
            delivered("3", "a", AS_OF + dt.timedelta(hours=5)),
        ],
    )
    ids = {r["id"] for r in metrics.loads_in_window(spark, folder).collect()}
    assert ids == {"2", "3"}


def test_cutoff_zone_reads_the_lookback_as_wall_clock():
    chicago = JobSettings(cutoff_zone="America/Chicago")
    assert chicago.cutoff.replace(tzinfo=None) == dt.datetime(2024, 1, 17, 18, 0)
    summer = JobSettings(as_of=dt.datetime(2024, 7, 31, 12, 0), cutoff_zone="America/Chicago")
    assert summer.cutoff.replace(tzinfo=None) == dt.datetime(2024, 7, 17, 17, 0)
    assert JobSettings().cutoff.replace(tzinfo=None) == CUTOFF
    assert JobSettings().weekday == "Wednesday"


def test_final_stop_is_last_stop_numbered_with_the_count(spark):
    t = "20240120080000-0600"
    cases = {
        "a": [stop(2, t), stop(1, t)],
        "b": [stop(1, t), stop(2, t), stop(2, t)],
        "c": [stop(2, "20240120090000-0600"), stop(2, "20240120100000-0600")],
        "d": [stop(1, t), stop(3, t)],
        "e": [],
    }
    folder = write_tables(spark, movements=[movement(k, "x", stops=v) for k, v in cases.items()]
                          + [movement("f", "x", stops=None)])
    got = by_key(metrics.final_stop(spark, folder), "id")
    assert got["a"]["final_position"] == 1
    assert got["b"]["final_position"] is None
    assert got["c"]["final_position"] == 2 and got["c"]["sched_arrive_early"] == "20240120100000-0600"
    assert got["d"]["final_position"] is None
    assert got["e"]["final_position"] is None and got["e"]["stop_count"] == 0
    assert got["f"]["stop_count"] == 0


def _expected_final_position(numbers):
    """Brute force: 1-based position of the last stop numbered with the stop count."""
    hits = [i + 1 for i, n in enumerate(numbers) if n is not None and n == len(numbers)]
    return hits[-1] if hits else None


def _expected_anomaly(numbers):
    """Brute force: None when the numbers are exactly 1..n in order, else the anomaly kind."""
    n = len(numbers)
    if n == 0 or numbers == list(range(1, n + 1)):
        return None
    present = [x for x in numbers if x is not None]
    if len(set(present)) < len(present):
        return "repeated"
    if None in numbers or sorted(numbers) != list(range(1, n + 1)):
        return "gap"
    return "out_of_order"


def test_final_stop_and_anomalies_match_brute_force_with_null_numbers(spark):
    t = "20240120080000-0600"
    cases = {
        "a": [1, None, 3],
        "b": [None, None],
        "c": [2, None],
        "d": [3, 1, 2],
        "e": [1, 1],
        "f": [2, 2, 1],
        "g": [1, 2, 4],
        "h": [None],
        "i": [1],
        "j": [2, 1, None, 3],
    }
    rows = [movement(k, "x", stops=[stop(n, t) for n in v]) for k, v in cases.items()]
    # A load whose stop list holds a null entry: it has no number and never matches.
    rows.append(movement("k", "x", stops=[stop(1, t), None]))
    folder = write_tables(spark, movements=rows)
    finals = by_key(metrics.final_stop(spark, folder), "id")
    anomalies = by_key(quality.stop_sequence_anomalies(spark, folder), "id")
    for key, numbers in list(cases.items()) + [("k", [1, None])]:
        assert finals[key]["final_position"] == _expected_final_position(numbers), key
        want = _expected_anomaly(numbers)
        got = anomalies.get(key)
        assert (got["kind"] if got else None) == want, key
        if got:
            assert got["has_final"] == (len(numbers) in numbers), key


def test_on_time_is_inclusive_of_the_grace(spark):
    appt = dt.datetime(2024, 1, 25, 10, 0)
    folder = write_tables(
        spark,
        reps=[rep("a")],
        movements=[
            delivered("1", "a", appt + dt.timedelta(minutes=60), appointment=appt),
            delivered("2", "a", appt + dt.timedelta(minutes=60, seconds=1), appointment=appt),
            delivered("3", "a", appt - dt.timedelta(days=1), appointment=appt),
        ],
    )
    got = by_key(metrics.delivery_facts(spark, folder), "id")
    assert [got[i]["on_time"] for i in "123"] == [True, False, True]


def test_stop_times_need_an_offset_and_a_real_date(spark):
    texts = ["20240115083000-0600", "20240115083000-0000", "20240115083000", "junk", "", "20240230083000-0600"]
    folder = write_tables(spark, movements=[movement("m", "x", stops=[stop(i + 1, t) for i, t in enumerate(texts)])])
    got = {r["position"]: r for r in metrics.stop_times_parsed(spark, folder).collect()}
    assert got[1]["early"] == dt.datetime(2024, 1, 15, 14, 30)
    assert got[2]["early"] == dt.datetime(2024, 1, 15, 8, 30)
    assert [got[i]["early_state"] for i in range(1, 7)] == ["ok", "ok", "invalid", "invalid", "invalid", "invalid"]
    assert got[1]["late_state"] == "absent" and got[1]["arrival_state"] == "absent"


def test_appointment_prefers_late_bound_and_rejects_a_bad_one(spark):
    arr = local_text(dt.datetime(2024, 1, 25, 10, 0))
    early = local_text(dt.datetime(2024, 1, 25, 9, 30))
    folder = write_tables(
        spark,
        movements=[
            movement("1", "a", stops=[stop(1, early, None, arr)]),
            movement("2", "a", stops=[stop(1, early, "TBD", arr)]),
            movement("3", "a", stops=[stop(1, early, local_text(dt.datetime(2024, 1, 25, 12)), arr)]),
            movement("4", "a", stops=[stop(1, early, None, None)]),
            movement("5", "a", stops=[stop(2, early, None, arr)]),
        ],
    )
    got = by_key(metrics.delivery_facts(spark, folder), "id")
    assert got["1"]["appointment"] == dt.datetime(2024, 1, 25, 9, 30) and got["1"]["reason"] is None
    assert got["2"]["reason"] == "bad_appointment" and got["2"]["appointment"] is None
    assert got["3"]["appointment"] == dt.datetime(2024, 1, 25, 12, 0)
    assert got["4"]["reason"] == "bad_arrival"
    assert got["5"]["reason"] == "no_final_stop"


def test_last_position_skips_reports_without_latitude(spark):
    callins = [
        ("a", 1, 41.0, -87.0), ("a", 2, 0.0, 0.0),
        ("b", 1, 41.0, -87.0), ("b", 2, None, None),
        ("c", 1, 41.0, -87.0), ("c", 2, 42.0, None),
        ("d", 1, 41.0, None), ("d", 2, None, -87.0),
        ("d", 2, None, -87.0),
    ]
    folder = write_tables(spark, callins=callins)
    got = by_key(metrics.last_position(spark, folder), "movement_id")
    assert not got["a"]["tracked"]
    assert (got["b"]["latitude"], got["b"]["longitude"], got["b"]["tracked"]) == (41.0, -87.0, True)
    assert (got["c"]["latitude"], got["c"]["longitude"], got["c"]["tracked"]) == (42.0, -87.0, True)
    assert (got["d"]["latitude"], got["d"]["longitude"], got["d"]["tracked"]) == (41.0, None, False)
    assert got["d"]["reports"] == 2


def test_cap_keeps_the_latest_loads_and_unscored_reps_get_zeros(spark):
    base = dt.datetime(2024, 1, 20, 0, 0)
    loads = [delivered(f"L{i:03d}", "a", base + dt.timedelta(minutes=i)) for i in range(301)]
    folder = write_tables(spark, reps=[rep("a"), rep("idle"), rep("bare", days=None, qualified=None)], movements=loads)
    scored = metrics.latest_loads_per_rep(spark, folder).collect()
    assert len(scored) == 300 and "L000" not in {r["id"] for r in scored}
    got = by_key(metrics.refresh_metrics(spark, folder), "user_id")
    assert got["a"]["load_counter"] == 300 and got["a"]["track_counter"] == 0
    assert got["a"]["movements"][0] == "L300"
    assert got["idle"]["load_counter"] == 0 and got["idle"]["movements"] == [] and not got["idle"]["qualified"]
    assert got["bare"]["in_office"] == "no"


def test_qualification_bar_is_inclusive(spark):
    def loads_for(user, n, tracked, on_time):
        rows, calls = [], []
        for i in range(n):
            appt = dt.datetime(2024, 1, 25, 8, 0) + dt.timedelta(minutes=i)
            arr = appt if i < on_time else appt + dt.timedelta(hours=3)
            mid = f"{user}{i}"
            rows.append(delivered(mid, user, arr, appointment=appt))
            if i < tracked:
                calls.append((mid, 1, 41.0, -87.0))
        return rows, calls

    movements, callins = [], []
    for user, n, t, o in (("q", 10, 8, 9), ("t", 10, 7, 10), ("o", 10, 10, 8)):
        m, c = loads_for(user, n, t, o)
        movements += m
        callins += c
    folder = write_tables(spark, reps=[rep("q"), rep("t"), rep("o")], movements=movements, callins=callins)
    got = by_key(metrics.qualified_reps(spark, folder), "user_id")
    assert (got["q"]["load_counter"], got["q"]["track_counter"], got["q"]["ontime_counter"]) == (10, 8, 9)
    assert [got[u]["qualified"] for u in "qto"] == [True, False, False]


def test_scorecard_truncates_percentages_exactly(spark):
    folder = write_tables(
        spark,
        reps=[
            rep("a", counters=(100, 29, 95)),
            rep("b", counters=(3, 2, 3)),
            rep("c", counters=(0, 0, 0)),
            ("bare", None, None, None, "yes", None, None, None, None, None, None),
        ],
    )
    got = by_key(roster.scorecard(spark, folder), "user_id")
    assert (got["a"]["tracking"], got["a"]["ontime"], got["a"]["check"]) == (29, 95, False)
    assert (got["b"]["tracking"], got["b"]["ontime"]) == (66, 100)
    assert got["c"]["tracking"] is None and got["c"]["check"] is False
    assert got["bare"]["check"] is False and got["bare"]["qualified"] is None


def test_empty_rep_table_gives_empty_scorecard(spark):
    folder = write_tables(spark)
    assert roster.scorecard(spark, folder).count() == 0


def test_lru_order_puts_never_used_first(spark):
    folder = write_tables(
        spark,
        reps=[
            rep("a", last_used="2024-01-30T10:00:00"),
            rep("b", last_used=None),
            rep("c", last_used=""),
            rep("d", last_used="2024-01-30T09:00:00.5"),
            rep("e", last_used="n/a"),
            rep("f", in_office="Yes"),
        ],
    )
    order = [r["user_id"] for r in roster.rank_reps_lru(spark, folder).orderBy("rep_rank").collect()]
    assert order == ["b", "c", "d", "a"]
    rejects = quality.reject_quarantine(spark, folder).where("source = 'reps'").collect()
    assert [(r["record_key"], r["reason"], r["raw"]) for r in rejects] == [("e", "bad_last_used", "n/a")]


def _pool(n):
    return [movement(f"P{i}", "pool", status="A") for i in range(1, n + 1)] + [
        movement("PV", "pool", status="V"), movement("PN", "pool", status=None)
    ]


def test_one_run_gives_at_most_one_load_per_rep(spark):
    folder = write_tables(
        spark,
        reps=[rep("b", last_used=None), rep("c", last_used="2024-01-01T00:00:00")],
        movements=_pool(5),
    )
    got = {r["id"]: r["user_id"] for r in assignment.assign_loads(spark, folder).collect()}
    assert got == {"P1": "b", "P2": "c", "P3": None, "P4": None, "P5": None}
    stamps = by_key(assignment.stamp_last_used(spark, folder), "user_id")
    assert stamps["b"]["last_used"] < stamps["c"]["last_used"]
    assert stamps["b"]["last_used"] > AS_OF


def test_no_eligible_reps_leaves_every_load_pending(spark):
    folder = write_tables(spark, reps=[rep("b", qualified="false")], movements=_pool(5))
    assert all(r["user_id"] is None for r in assignment.assign_loads(spark, folder).collect())
    assert all(r["user_id"] is None for r in assignment.assign_loads_drain(spark, folder).collect())
    assert all(r["round"] is None for r in assignment.assign_until_drained(spark, folder).collect())


def test_drain_deals_in_rotation(spark):
    folder = write_tables(
        spark,
        reps=[rep("b", last_used=None), rep("c", last_used="2024-01-01T00:00:00")],
        movements=_pool(5),
    )
    got = {r["id"]: (r["user_id"], r["round"]) for r in assignment.assign_until_drained(spark, folder).collect()}
    assert got == {"P1": ("b", 1), "P2": ("c", 1), "P3": ("b", 2), "P4": ("c", 2), "P5": ("b", 3)}


def test_toggles_latest_wins_and_unknown_keys_are_added(spark):
    t0 = dt.datetime(2024, 1, 20, 8, 0)
    toggles = [
        (1, t0, "a", "no"),
        (2, t0 + dt.timedelta(hours=1), "a", "yes"),
        (3, t0 - dt.timedelta(hours=1), "a", "no"),
        (3, t0 - dt.timedelta(hours=1), "a", "no"),
        (4, t0, "b", "YES"),
        (5, t0, "new", None),
    ]
    folder = write_tables(spark, reps=[rep("a", in_office="no"), rep("b"), rep("c", in_office="no")], toggles=toggles)
    got = by_key(roster.apply_toggles(spark, folder), "user_id")
    assert got["a"]["in_office"] == "yes"
    assert got["b"]["in_office"] == "YES"
    assert got["c"]["in_office"] == "no" and not got["c"]["is_new"]
    assert got["new"]["is_new"] and got["new"]["in_office"] is None
    late = by_key(roster.late_toggle_events(spark, folder), "event_id")
    assert set(late) == {3}
    assert late[3]["lag_seconds"] == 7200


def test_pool_bodies_normalize_or_quarantine(spark):
    at = dt.datetime(2024, 1, 25, 8, 0)
    polls = [
        (1, at, "null"),
        (2, at, '{"id": "A", "dispatcher_user_id": "pool", "status": "A"}'),
        (3, at, '[{"id": "B", "status": "A", "customer": {"x": 1}}, {"id": "C", "order_ref": null}]'),
        # malformed on purpose, made up for the test
        (4, at, '[{"id": "D"'),
        (5, at, None),
        (6, at, "[]"),
        (7, at, "[1, 2]"),
    ]
    folder = write_tables(spark, pool_polls=polls)
    rows = sorted((r["poll_id"], r["position"], r["id"]) for r in quality.normalize_pool_polls(spark, folder).collect())
    assert rows == [(2, 1, "A"), (3, 1, "B"), (3, 2, "C")]
    rejects = {r["record_key"] for r in quality.reject_quarantine(spark, folder).where("source = 'pool_polls'").collect()}
    assert rejects == {"4", "7"}
