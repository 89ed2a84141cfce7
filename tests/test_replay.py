"""The replay of pool polls gives what a plain walk through the polls gives."""

import datetime as dt
import json

import pytest

from freightdesk.plans.common import scoring_for
from freightdesk.plans.replay import dispatch_replay, replay_polls
from freightdesk.plans.staffing_sql import STATE_CTES
from tests.compare import diff, duck, spark_rows, tables_dir
from tests.tables import local_text, movement, rep, stop, write_tables

ELIGIBLE_SQL = f"""
WITH moments AS (SELECT DISTINCT NULL AS user_id, polled_at AS moment FROM pool_polls), {STATE_CTES}
SELECT DISTINCT epoch_us(moment), user_id FROM state WHERE qualified AND in_office = 'yes'"""


def walk(polls, eligible):
    """Rows of the replay, poll by poll, with lists and sorting only."""
    served, offers, given = {}, {}, {}
    for number, (moment, poll_id, body) in enumerate(sorted(polls, key=lambda p: p[:2])):
        try:
            loads = json.loads(body or "null") or []
        except ValueError:
            continue
        loads = [loads] if isinstance(loads, dict) else loads
        if not isinstance(loads, list) or not all(isinstance(load, dict) for load in loads):
            continue
        ids = [x["id"] for x in loads if x.get("id") and x.get("dispatcher_user_id") == "pool" and x.get("status") not in (None, "V")]
        open_ids = [i for i in dict.fromkeys(ids) if i not in given]
        reps = sorted((r for m, r in eligible if m == moment), key=lambda r: (served.get(r, (-1, 0)), r))
        for load in open_ids:
            offers[load] = offers.get(load, 0) + 1
        for place, (load, user) in enumerate(zip(open_ids, reps)):
            given[load] = (poll_id, moment, user)
            served[user] = (number, place)
    return sorted(((i, n, *given.get(i, (None, None, None))) for i, n in offers.items()), key=repr)


def replayed(df):
    micros = df.selectExpr("id", "offers", "poll_id", "unix_micros(assigned_at) as assigned_at", "user_id")
    return spark_rows(micros)


@pytest.mark.parametrize("scale,listings_per_span", [("sf0.01", 1_000_000), ("odd", 20)])
def test_replay_equals_a_walk_through_the_polls(spark, scale, listings_per_span):
    folder = tables_dir(scale)
    con = duck(folder)
    want = walk(con.sql("SELECT epoch_us(polled_at), poll_id, body FROM pool_polls").fetchall(), con.sql(ELIGIBLE_SQL).fetchall())
    got = replayed(replay_polls(scoring_for(spark, folder), listings_per_span))
    assert want and not diff(got, want), diff(got, want)


def made_up_tables(spark, polls, toggles=()):
    """Two reps who qualify and work every day, one who never does; made up for the tests."""
    week = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
    arrived = local_text(dt.datetime(2024, 1, 20, 8))
    return write_tables(
        spark,
        reps=[rep("a", week), rep("b", week), rep("c", week)],
        movements=[movement(f"old-{r}", r, stops=[stop(1, arrived, None, arrived)]) for r in "ab"],
        callins=[(f"old-{r}", 1, 41.5, -87.5) for r in "ab"],
        pool_polls=polls,
        toggles=list(toggles),
    )


def body(*ids):
    return json.dumps([{"id": i, "dispatcher_user_id": "pool", "status": "A"} for i in ids])


def test_surplus_loads_wait_for_a_later_poll_and_flags_count_at_the_moment(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour)

    folder = made_up_tables(
        spark,
        polls=[
            (1, at(22, 13), body("l1", "l2", "l2", "l3", "l4")),  # two reps, so l3 and l4 are left
            (2, at(22, 14), body("l4", "l5")),                    # b is out: a takes l4
            (3, at(23, 13), body("l5", "l1")),                    # back after the reset; b has waited longer
            (4, at(23, 14), "{broken"),
        ],
        toggles=[(1, at(22, 14), "b", "no")],
    )
    rows = {r["id"]: tuple(r)[1:] for r in dispatch_replay(spark, folder).select("id", "offers", "poll_id", "user_id").collect()}
    assert rows == {"l1": (1, 1, "a"), "l2": (1, 1, "b"), "l3": (1, None, None), "l4": (2, 2, "a"), "l5": (2, 3, "b")}


def test_replay_of_no_polls_is_empty(spark):
    assert dispatch_replay(spark, made_up_tables(spark, [])).collect() == []
