"""Reports over small hand-written tables, with every expected row spelled out."""

import datetime as dt

import pytest

from freightdesk.plans import quality, reports
from tests.tables import local_text, movement, rep, stop, write_tables

ARRIVAL = dt.datetime(2024, 1, 25, 10)


def load(mid, dispatcher, arrival=ARRIVAL, late_by=dt.timedelta(0)):
    return movement(mid, dispatcher, stops=[stop(1, local_text(arrival - late_by), None, local_text(arrival))])


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def team(spark):
    """Made up for the tests: a misses a position, b and e are flawless, c is late once and never tracked, d has no loads."""
    managers = {"a": "m", "b": "m", "c": None, "d": "M", "e": "m "}
    return write_tables(
        spark,
        reps=[rep(user, manager_email=manager) for user, manager in managers.items()],
        movements=[
            *(load(f"a{n}", "a") for n in range(3)), load("b0", "b"), load("e0", "e"),
            load("c0", "c"), load("c1", "c", late_by=dt.timedelta(minutes=61)),
        ],
        callins=[(i, 1, 41.5, -87.5) for i in ("a0", "a1", "b0", "e0")] + [("c0", 1, 0.0, -87.5), ("c1", 1, 41.5, None)],
    )


def test_managers_pool_the_loads_of_their_reps(spark, team):
    got = rows(
        reports.manager_rollup(spark, team),
        "manager_email", "reps", "qualified_reps", "loads", "tracked", "on_time", "tracking_pct", "ontime_pct",
    )
    assert got == {
        ("m", 2, 1, 4, 3, 4, 75, 100), ("m ", 1, 1, 1, 1, 1, 100, 100),
        (None, 1, 0, 2, 0, 1, 0, 50), ("M", 1, 0, 0, 0, 0, None, None),
    }


def test_equal_reps_share_a_rank_and_the_next_one_leaves_a_gap(spark, team):
    got = rows(reports.rep_ontime_rank(spark, team), "user_id", "ontime", "tracking", "rank", "reps_ranked")
    assert got == {("b", 100, 100, 1, 4), ("e", 100, 100, 1, 4), ("a", 100, 66, 3, 4), ("c", 50, 0, 4, 4)}


def test_each_untracked_load_has_one_cause(spark, team):
    got = rows(quality.tracking_gaps(spark, team), "user_id", "untracked", "no_callins", "no_latitude", "no_longitude")
    assert got == {("a", 1, 1, 0, 0), ("b", 0, 0, 0, 0), ("c", 2, 0, 1, 1), ("d", 0, 0, 0, 0), ("e", 0, 0, 0, 0)}


def test_a_load_counts_on_the_day_it_arrives_and_the_six_days_after(spark):
    folder = write_tables(spark, reps=[rep("a")], movements=[
        load("before", "a", dt.datetime(2023, 12, 25, 23, 59, 59)),
        load("first", "a", dt.datetime(2023, 12, 26)),
        load("evening", "a", dt.datetime(2024, 1, 10, 23, 59, 59)),
        load("midnight", "a", dt.datetime(2024, 1, 11), late_by=dt.timedelta(hours=2)),
        load("last", "a", dt.datetime(2024, 1, 31, 23, 59, 59)),
        load("after", "a", dt.datetime(2024, 2, 1)),
        load("other", "nobody"),
    ])
    got = {(r["day"].isoformat()[5:], r["loads"], r["on_time"], r["ontime_pct"]) for r in reports.rolling_ontime_7d(spark, folder).collect()}
    both = {(f"01-{day}", 2, 1, 50) for day in range(11, 17)}
    assert got == {("01-01", 1, 1, 100), ("01-10", 1, 1, 100), ("01-17", 1, 0, 0), ("01-31", 1, 1, 100)} | both
