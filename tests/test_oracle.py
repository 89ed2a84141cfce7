"""Every query with reference SQL returns exactly the SQL's rows."""

import pytest

from freightdesk.plans import (
    assignment,
    assignment_sql,
    dispatch,
    dispatch_sql,
    log_audits,
    log_audits_sql,
    metrics,
    metrics_sql,
    overdue,
    overdue_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    roster,
    roster_sql,
    staffing,
    staffing_sql,
)
from tests.compare import diff, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (metrics, metrics_sql, name)
    for name in (
        "delivered_loads", "final_stop", "stop_times_parsed", "delivery_facts", "loads_in_window",
        "latest_loads_per_rep", "last_position", "loads_with_positions", "reps_with_loads",
        "qualified_reps", "refresh_metrics", "metrics_backfill",
    )
] + [
    (roster, roster_sql, name)
    for name in (
        "read_reps", "rep_schedule", "reps_for_weekday", "weekday_roster_coverage", "eligible_reps",
        "rank_reps_lru", "daily_office_reset", "apply_toggles", "office_flag_state", "toggle_activity",
        "late_toggle_events", "redacted_reps", "scorecard", "stored_qualification_audit",
    )
] + [
    (assignment, assignment_sql, name)
    for name in (
        "pool_loads", "assign_loads", "assign_loads_drain", "assign_until_drained",
        "assignment_fairness", "stamp_last_used", "movement_updates",
    )
] + [
    (quality, quality_sql, name)
    for name in (
        "read_movements", "read_callins", "normalize_pool_polls", "reject_quarantine", "reject_summary",
        "repeated_documents", "stop_sequence_anomalies", "unknown_dispatcher_loads", "future_arrivals",
        "idle_reps", "callin_coverage", "tracking_gaps",
    )
] + [
    (reports, reports_sql, name)
    for name in (
        "manager_rollup", "lateness_buckets", "rolling_ontime_7d", "qualification_changes",
        "weekly_delivery_trend", "rep_ontime_rank", "rep_snapshot_upsert", "qualification_streaks",
        "ontime_by_equipment", "rep_weekly_scorecard_history",
    )
] + [(dispatch, dispatch_sql, name) for name in ("current_reps", "dispatch_cycle", "published_scorecard")] + [
    (log_audits, log_audits_sql, name) for name in ("assignment_reconciliation", "assignment_eligibility_audit", "assignment_outcomes")
] + [(staffing, staffing_sql, name) for name in ("rep_state_history", "hourly_pool_staffing")] + [(overdue, overdue_sql, "overdue_loads")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_query_matches_reference_sql(spark, scale, module, sql_module, name):
    folder = tables_dir(scale)
    df = getattr(module, name)(spark, folder)
    sql = getattr(sql_module, name.upper() + "_SQL")
    got = spark_rows(df)
    want = duck_rows(duck(folder), sql, df.columns)
    assert not diff(got, want), diff(got, want)


def test_digest_lists_exactly_the_qualified_reps(spark):
    folder = tables_dir("sf0.01")
    digest = metrics.qualified_digest(spark, folder).collect()
    assert len(digest) == 1
    want = duck(folder).sql(metrics_sql.QUALIFIED_DIGEST_USER_LIST_SQL).fetchall()[0][1]
    row = digest[0]
    assert row["kind"] == "digest"
    assert list(row["user_list"]) == list(want)
    for user in want:
        assert user in row["body"]


def test_notices_match_reference_sql(spark):
    folder = tables_dir("sf0.01")
    df = assignment.assignment_notices(spark, folder)
    cols = ["kind", "load_id", "user_id", "to_addresses", "cc_addresses"]
    got = spark_rows(df, cols)
    want = duck_rows(duck(folder), assignment_sql.ASSIGNMENT_NOTICES_SQL, cols)
    assert not diff(got, want), diff(got, want)
    rows = df.collect()
    assert len({r["message_id"] for r in rows}) == len(rows)
    assert all(r["load_id"] in r["subject"] and r["load_id"] in r["body"] for r in rows)
