"""Rep state over time: the cap and the lookback at every run, and how many rows that takes."""

import datetime as dt
import random

import pytest

from freightdesk.plans import staffing
from freightdesk.settings import JobSettings
from tests.tables import local_text, movement, rep, stop, write_tables

AS_OF = dt.datetime(2024, 1, 31, 12, 0, 0)


def delivered(mid, user_id, arrival, on_time=True):
    return movement(mid, user_id, stops=[stop(1, local_text(arrival if on_time else arrival - dt.timedelta(hours=3)), None, local_text(arrival))])


def most_rows_shuffled(df) -> int:
    """Runs ``df``; the rows of its largest exchange."""
    df.collect()
    plans, most = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind == "ReusedExchangeExec":
            plans.append(plan.child())
        elif kind == "ShuffleExchangeExec":
            most = max(most, plan.metrics().apply("shuffleRecordsWritten").value())
        plans += [plan.children().apply(n) for n in range(plan.children().size())]
    return most


@pytest.mark.parametrize("query", [staffing.rep_state_history, staffing.hourly_pool_staffing])
def test_loads_are_not_repeated_for_every_run_they_count_in(spark, query):
    first = AS_OF - dt.timedelta(days=13, hours=20)
    folder = write_tables(spark, reps=[rep("a")], movements=[delivered(str(n), "a", first + dt.timedelta(minutes=n)) for n in range(200)])
    assert 200 <= most_rows_shuffled(query(spark, folder, JobSettings(min_tracking_pct=0))) < 300


def test_qualification_follows_the_latest_loads_within_each_lookback(spark):
    draw = random.Random(5)
    hours = [(u, draw.randrange(-60, 30 * 24), draw.random() < 0.6) for u in "abcd" for _ in range(dict(a=6, b=20, c=60, d=150)[u])]
    loads = [(str(n), u, AS_OF - dt.timedelta(hours=h), ok) for n, (u, h, ok) in enumerate(hours)]
    folder = write_tables(spark, reps=[rep(u) for u in "abcd"], movements=[delivered(*load) for load in loads + loads[::7]])
    for zone, offset in (("UTC", 0), ("America/Chicago", 6), ("Asia/Tokyo", -9)):
        settings = JobSettings(max_loads_per_rep=4, min_tracking_pct=0, min_ontime_pct=60, cutoff_zone=zone)
        periods = staffing.rep_state_history(spark, folder, settings).selectExpr(
            "user_id", "qualified", "unix_seconds(valid_from) AS since", "unix_seconds(valid_to) AS until").collect()
        for run in (AS_OF - dt.timedelta(days=n) for n in range(14, 0, -1)):
            at = run.replace(tzinfo=dt.timezone.utc).timestamp()
            for user in "abcd":
                cutoff = run - dt.timedelta(days=14) + dt.timedelta(hours=offset)
                counted = sorted((load for load in loads if load[1] == user and cutoff < load[2] <= run), key=lambda x: (-x[2].timestamp(), x[0]))[:4]
                want = bool(counted) and 100 * sum(x[3] for x in counted) >= 60 * len(counted)
                assert [p.qualified for p in periods if p.user_id == user and p.since <= at < p.until] == [want], (zone, run, user)
