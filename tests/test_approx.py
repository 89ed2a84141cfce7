"""Approximate queries stay within their stated error bounds."""

import math

from freightdesk.plans import approx, approx_sql
from tests.compare import duck, tables_dir


def test_distinct_loads_per_dispatcher_within_bound(spark):
    folder = tables_dir("sf0.1")
    got = {r[0]: r[1] for r in approx.approx_distinct_loads_per_dispatcher(spark, folder).collect()}
    exact = dict(duck(folder).sql(approx_sql.EXACT_DISTINCT_LOADS_PER_DISPATCHER_SQL).fetchall())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_daily_pool_loads_within_bound(spark):
    folder = tables_dir("sf0.1")
    got = {r["day"]: (r["polls"], r["loads_estimate"]) for r in approx.approx_daily_pool_loads(spark, folder).collect()}
    exact = {d: (p, n) for d, p, n in duck(folder).sql(approx_sql.EXACT_DAILY_POOL_LOADS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for day, (polls, n) in exact.items():
        assert got[day][0] == polls
        assert got[day][1] == n if n < 100 else abs(got[day][1] - n) <= 0.05 * n


def test_lateness_quantiles_pick_values_of_the_right_rank(spark):
    folder = tables_dir("sf0.01")
    got = {r["user_id"]: r for r in approx.approx_lateness_quantiles(spark, folder).collect()}
    values = {}
    for user, x in duck(folder).sql(approx_sql.LATENESS_MINUTES_SQL).fetchall():
        values.setdefault(user, []).append(x)
    assert got.keys() == values.keys()
    for user, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[user]["loads"] == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - got[user][col]) < 1e-9]
            assert ranks, (user, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (user, col)


def test_top_dispatchers_within_bound(spark):
    folder = tables_dir("sf0.1")
    k = 20
    rows = approx.approx_top_dispatchers(spark, folder, k).collect()
    exact = dict(duck(folder).sql(approx_sql.EXACT_DISPATCHER_SHARES_SQL).fetchall())
    shares = sorted(exact.values(), reverse=True)
    s = shares[k - 1] if len(shares) >= k else 0.0
    listed = {r["dispatcher_user_id"] for r in rows}
    assert len(rows) <= k
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    for key, share in exact.items():
        if share > s + 0.002:
            assert key in listed
        if share < s - 0.002:
            assert key not in listed
    for r in rows:
        assert abs(r["share_estimate"] - exact[r["dispatcher_user_id"]]) <= 0.001
