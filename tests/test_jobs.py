"""Publishing jobs: atomic runs, idempotent reruns, per-day backfill."""

import datetime as dt
import os
import tempfile

import pytest

from freightdesk import schemas
from freightdesk.plans import assignment, jobs, log_audits, metrics, overdue
from freightdesk.settings import JobSettings
from freightdesk.sources import versions
from tests.compare import diff, spark_rows, tables_dir
from tests.tables import local_text, movement, rep, stop, write_tables


def test_metrics_run_publishes_snapshot_digest_and_rejects(spark):
    folder = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="freightdesk-out-")
    before = os.path.getmtime(os.path.join(folder, "reps.parquet"))
    run_dir = jobs.run_refresh_metrics(spark, folder, out)
    jobs.run_refresh_metrics(spark, folder, out)
    assert os.path.getmtime(os.path.join(folder, "reps.parquet")) == before
    snapshot = jobs.latest_rep_snapshot(spark, out)
    assert not diff(spark_rows(snapshot), spark_rows(metrics.refresh_metrics(spark, folder)))
    outbox = versions.read_run_output(spark, run_dir, "outbox").collect()
    assert [r["kind"] for r in outbox] == ["digest"]
    rejects = versions.read_run_output(spark, run_dir, "rejects")
    assert rejects.count() > 0
    assert len([n for n in os.listdir(run_dir) if n.startswith("_COMMITTED_")]) == 2


def test_assignment_run_commits_once(spark):
    folder = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="freightdesk-out-")
    run_dir = jobs.run_assignment(spark, folder, out, run_id=7)
    again = jobs.run_assignment(spark, folder, out, run_id=7)
    assert again == run_dir
    assert len([n for n in os.listdir(run_dir) if n.startswith("_COMMITTED_")]) == 1
    assigned = versions.read_run_output(spark, run_dir, "assignments").where("user_id is not null")
    notices = versions.read_run_output(spark, run_dir, "outbox")
    updates = versions.read_run_output(spark, run_dir, "movement_updates")
    stamps = versions.read_run_output(spark, run_dir, "stamps")
    n = assigned.count()
    assert n > 0 and notices.count() == n and updates.count() == n and stamps.count() == n
    assert not diff(spark_rows(assigned, ["id", "user_id"]),
                    spark_rows(assignment.assign_loads(spark, folder).where("user_id is not null"), ["id", "user_id"]))


def test_backfill_rerun_replaces_only_its_days(spark, tmp_path):
    folder = tables_dir("sf0.001")
    out = os.path.relpath(tmp_path)
    days = [dt.date(2024, 1, 29), dt.date(2024, 1, 30), dt.date(2024, 1, 31)]
    jobs.run_metrics_backfill(spark, folder, out, days[0], days[-1])
    base = os.path.join(out, "backfill")
    first = {d: versions.committed_path(spark, os.path.join(base, f"as_of_date={d}")) for d in days}
    jobs.run_metrics_backfill(spark, folder, out, days[1], days[1])
    second = {d: versions.committed_path(spark, os.path.join(base, f"as_of_date={d}")) for d in days}
    assert first[days[0]] == second[days[0]] and first[days[2]] == second[days[2]]
    assert first[days[1]] != second[days[1]]
    history = jobs.read_backfill(spark, out, days)
    want = metrics.metrics_backfill(spark, folder, days[0], days[-1])
    assert not diff(spark_rows(history), spark_rows(want))
    last_day = history.where("as_of_date = date'2024-01-31'").drop("as_of_date")
    assert not diff(spark_rows(last_day), spark_rows(metrics.qualified_reps(spark, folder)))


def test_repeated_runs_with_stamps_equal_the_drained_deal(spark):
    """Running one-load-per-rep assignments again and again, stamping after each, deals like the drain."""
    reps = [
        rep("r1", last_used="2024-01-30T10:00:00"),
        rep("r2", last_used=None),
        rep("r3", last_used="2024-01-29T08:00:00.25"),
    ]
    pool = [movement(f"P{i:02d}", "pool", status="A") for i in range(1, 9)]
    expected = {r["id"]: (r["user_id"], r["round"])
                for r in assignment.assign_until_drained(spark, write_tables(spark, reps=reps, movements=pool)).collect()}
    placed = {}
    stamps = {}
    as_of = dt.datetime(2024, 1, 31, 12, 0)
    rnd = 0
    remaining = list(pool)
    while remaining:
        rnd += 1
        current = [
            rep(r[0], last_used=stamps.get(r[0], r[5])) for r in reps
        ]
        folder = write_tables(spark, reps=current, movements=remaining)
        settings = JobSettings(as_of=as_of + dt.timedelta(seconds=rnd))
        got = assignment.assign_loads(spark, folder, settings).collect()
        for row in got:
            if row["user_id"] is not None:
                placed[row["id"]] = (row["user_id"], rnd)
        for row in assignment.stamp_last_used(spark, folder, settings).collect():
            stamps[row["user_id"]] = row["last_used"].isoformat()
        remaining = [m for m in remaining if m[0] not in placed]
    assert placed == expected


def test_the_next_run_offers_what_is_left_to_whose_turn_it_is(spark, tmp_path):
    folder, out = tables_dir("sf0.01"), str(tmp_path)
    runs = [jobs.run_assignment(spark, folder, out, run_id=n) for n in (1, 2)]
    first, second = (
        [(r["id"], r["user_id"]) for r in versions.read_run_output(spark, run, "assignments").where("user_id is not null").orderBy("load_rank").collect()]
        for run in runs
    )
    assert first and second and not {i for i, _ in first} & {i for i, _ in second}
    drained = {r["id"]: r["user_id"] for r in assignment.assign_loads_drain(spark, folder).collect()}
    assert all(drained[i] == user for i, user in first + second)


def test_dispatch_cycles_build_on_each_other(spark, tmp_path):
    noon = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    arrival = local_text(dt.datetime(2024, 1, 30, 12))
    on_time = [movement(f"D{n}", f"r{n}", stops=[stop(1, arrival, arrival, arrival)]) for n in (1, 2, 3)]
    folder = write_tables(
        spark,
        # The stored flag says nobody qualifies; r3 leaves the office after the reset.
        reps=[rep(f"r{n}", qualified="false", in_office="no", email=f"r{n}@example.com") for n in (1, 2, 3)],
        movements=on_time + [movement(f"P{n}", "pool", status="A") for n in range(1, 6)],
        callins=[(f"D{n}", 1, 40.0, -90.0) for n in (1, 2, 3)],
        toggles=[(1, noon + dt.timedelta(minutes=5), "r3", "no")],
        assignment_log=[(7, "P1", "r1", noon - dt.timedelta(hours=1))],
    )
    runs = [jobs.run_dispatch_cycle(spark, folder, str(tmp_path), run_id=n) for n in (1, 2, 2)]

    def output(run, name):
        return versions.read_run_output(spark, run, name)

    logged = [[(r["assignment_id"], r["load_id"], r["user_id"]) for r in output(run, "assignment_log").orderBy("assignment_id").collect()]
              for run in runs[:2]]
    assert logged == [[(8, "P2", "r2"), (9, "P3", "r1")], [(10, "P4", "r2"), (11, "P5", "r1")]]
    documents = {(r["id"], r["dispatcher_user_id"]) for r in output(runs[0], "movement_updates").collect()}
    assert documents == {("P2", "r2"), ("P3", "r1")}
    assert sorted(r["kind"] for r in output(runs[0], "outbox").collect()) == ["assignment", "assignment", "digest"]
    flags = {r["user_id"]: (r["qualified"], r["in_office"]) for r in output(runs[1], "reps").collect()}
    assert flags == {"r1": (True, "yes"), "r2": (True, "yes"), "r3": (True, "no")}


def test_office_jobs_change_only_the_flag_and_reach_the_next_assignment(spark, tmp_path):
    noon = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    folder, out = write_tables(
        spark,
        reps=[rep("r1", in_office="no"), rep("r2", days=("Monday",)), rep("r3", in_office=None, last_used="2024-01-30T10:00:00")],
        movements=[movement("P1", "pool", status="A"), movement("P2", "pool", status="A")],
        toggles=[(1, noon - dt.timedelta(hours=1), "r3", "no"), (2, noon + dt.timedelta(hours=1), "r1", "no"),
                 (3, noon + dt.timedelta(hours=1), "new", "yes")],
    ), str(tmp_path)
    landed = spark_rows(jobs.stored_reps(spark, folder, out).drop("in_office"))

    def flags():
        return {r["user_id"]: r["in_office"] for r in jobs.stored_reps(spark, folder, out).collect()}

    jobs.run_office_reset(spark, folder, out)
    assert flags() == {"r1": "yes", "r2": "no", "r3": "yes"}
    assert spark_rows(jobs.stored_reps(spark, folder, out).drop("in_office")) == landed
    jobs.run_toggles(spark, folder, out, since=noon)
    assert flags() == {"r1": "no", "r2": "no", "r3": "yes", "new": "yes"}
    run = jobs.run_assignment(spark, folder, out, run_id=1)
    assigned = {r["id"]: r["user_id"] for r in versions.read_run_output(spark, run, "assignments").collect()}
    assert assigned == {"P1": "r3", "P2": None}


def test_a_late_run_opens_one_earlier_run(spark, tmp_path, monkeypatch):
    loads = [movement(f"P{n}", "pool", status="A") for n in range(1, 7)]
    folder, out = write_tables(spark, reps=[rep("r1"), rep("r2", last_used="2024-01-30T10:00:00")], movements=loads[:4]), str(tmp_path)
    opened = []
    read = versions.read_run_output
    monkeypatch.setattr(versions, "read_run_output", lambda s, run, *rest: opened.append(run) or read(s, run, *rest))
    counts, placed = [], []
    for run_id in (1, 2, 3, 4):
        if run_id == 4:
            spark.createDataFrame(loads[4:], schemas.MOVEMENTS).coalesce(1).write.parquet(f"{folder}/movements.parquet", mode="append")
        opened.clear()
        run = jobs.run_assignment(spark, folder, out, run_id)
        counts.append(len(opened))
        placed += [(r["id"], r["user_id"]) for r in read(spark, run, "assignments").where("user_id is not null").orderBy("id").collect()]
    assert placed == [("P1", "r1"), ("P2", "r2"), ("P3", "r1"), ("P4", "r2"), ("P5", "r1"), ("P6", "r2")]
    assert counts == [0, 1, 1, 1]
    with pytest.raises(ValueError, match="ascend"):
        jobs.run_assignment(spark, folder, out, run_id=0)


def test_a_new_metrics_run_changes_who_gets_loads_and_the_scorecard_page(spark, tmp_path):
    arrival = local_text(dt.datetime(2024, 1, 30, 12))
    noon = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    folder, out = write_tables(
        spark,
        reps=[rep("r1", qualified="true"), rep("r2", qualified="false")],
        movements=[movement("D1", "r2", stops=[stop(1, arrival, arrival, arrival)])] + [movement(f"P{n}", "pool", status="A") for n in (1, 2)],
        callins=[("D1", 1, 40.0, -90.0)],
        toggles=[(1, noon + dt.timedelta(minutes=1), "r1", "no")],
    ), str(tmp_path)

    def served(run_id):
        run = jobs.run_assignment(spark, folder, out, run_id)
        return {(r["id"], r["user_id"]) for r in versions.read_run_output(spark, run, "assignments").where("user_id is not null").collect()}

    assert served(1) == {("P1", "r1")}
    jobs.run_refresh_metrics(spark, folder, out)
    assert served(2) == {("P2", "r2")}
    page = {r["user_id"]: (r["in_office"], r["tracking"], r["check"], r["last_used"]) for r in jobs.scorecard_page(spark, folder, out).collect()}
    assert page["r1"][:3] == ("no", None, False) and page["r2"][:3] == ("yes", 100, True)
    assert page["r2"][3] > page["r1"][3] > dt.datetime(2024, 1, 31, 12)


def test_overdue_loads_warn_rep_and_manager_once(spark, tmp_path):
    missed, unread = local_text(dt.datetime(2024, 1, 31, 9)), "TBD"
    folder = write_tables(
        spark,
        reps=[rep("r1", email="r1@example.com", manager_email="m@example.com")],
        movements=[movement("1", "r1", "P", [stop(1, missed), stop(2, missed, unread)]), movement("2", "pool", "A", [stop(1, missed)]),
                   movement("3", "r1", "A", [stop(1, missed, arrival=""), None]), movement("4", "r1", "A", None)],
    )
    runs = [overdue.run_overdue_warnings(spark, folder, str(tmp_path)) for _ in range(2)]
    assert runs[0] == runs[1] and len([n for n in os.listdir(runs[0]) if n.startswith("_COMMITTED_")]) == 1
    warned = versions.read_run_output(spark, runs[0], "outbox").collect()
    assert [(r["to_addresses"], r["cc_addresses"]) for r in warned] == [(["r1@example.com"], ["m@example.com"])]
    assert {r["id"] for r in versions.read_run_output(spark, runs[0], "overdue").collect()} == {"1", "2"}
    assert [(r["record_key"], r["raw"]) for r in versions.read_run_output(spark, runs[0], "rejects").collect()] == [("1", '["TBD"]')]


def test_an_assignment_without_a_rep_is_audited(spark):
    folder = write_tables(spark, reps=[rep("r1")], assignment_log=[(1, "P1", None, dt.datetime(2024, 1, 30, 13))])
    assert [(r["assignment_id"], r["eligible"]) for r in log_audits.assignment_eligibility_audit(spark, folder).collect()] == [(1, False)]
