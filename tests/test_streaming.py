"""Streams equal their batch definitions in any split into micro-batches, across restarts."""

import datetime as dt
import tempfile

import pytest

from freightdesk import schemas
from freightdesk.plans import metrics, quality, roster
from freightdesk.streaming import assignments, callins, deliveries, pool, streams_sql, toggles, writeback
from freightdesk.session import ROCKSDB_STATE_STORE
from freightdesk.sources import versions
from freightdesk.streaming.common import run_to_completion
from tests.compare import diff, duck, duck_rows, spark_rows, tables_dir
from tests.tables import movement, rep, write_tables


def landing_folder(spark, source, table, static=("reps", "movements", "toggles")):
    """A folder where ``table`` lands as several files (one per predicate), others copied whole."""
    folder = tempfile.mkdtemp(prefix="freightdesk-landing-")
    for name in static:
        if name != table:
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def land(spark, source, folder, table, predicate):
    spark.read.parquet(f"{source}/{table}.parquet").where(predicate).coalesce(1).write.mode("append").parquet(
        f"{folder}/{table}.parquet"
    )


def test_toggle_stream_survives_restart_and_replays(spark):
    source = tables_dir("sf0.01")
    folder = landing_folder(spark, source, "toggles")
    state = tempfile.mkdtemp(prefix="freightdesk-state-")
    land(spark, source, folder, "toggles", "event_id % 3 = 0")
    land(spark, source, folder, "toggles", "event_id % 3 = 1")
    query, folders = toggles.start_toggle_stream(spark, folder, state, max_files_per_trigger=1)
    run_to_completion(query)
    land(spark, source, folder, "toggles", "event_id % 3 = 2")
    land(spark, source, folder, "toggles", "event_id % 5 = 0")
    query, folders = toggles.start_toggle_stream(spark, folder, state, max_files_per_trigger=1)
    run_to_completion(query)
    got = toggles.current_flags(spark, folder, folders)
    assert not diff(spark_rows(got), spark_rows(roster.apply_toggles(spark, source)))


def test_callin_stream_in_many_batches(spark):
    source = tables_dir("sf0.01")
    folder = landing_folder(spark, source, "callins")
    for i in range(3):
        land(spark, source, folder, "callins", f"pmod(hash(movement_id, seq), 3) = {i}")
    land(spark, source, folder, "callins", "seq = 1")
    query, folders = callins.start_callin_stream(spark, folder, max_files_per_trigger=1)
    run_to_completion(query)
    got = callins.current_positions(spark, folders)
    assert not diff(spark_rows(got), spark_rows(metrics.last_position(spark, source)))


def test_callin_stream_compacted_between_runs(spark):
    source = tables_dir("sf0.01")
    folder = landing_folder(spark, source, "callins")
    state = tempfile.mkdtemp(prefix="freightdesk-state-")
    land(spark, source, folder, "callins", "pmod(hash(movement_id, seq), 3) = 0")
    land(spark, source, folder, "callins", "seq = 1")
    query, folders = callins.start_callin_stream(spark, folder, state, max_files_per_trigger=1)
    run_to_completion(query)
    first = callins.compact_positions(spark, folders)
    assert callins.compact_positions(spark, folders) == first
    land(spark, source, folder, "callins", "pmod(hash(movement_id, seq), 3) = 1")
    query, folders = callins.start_callin_stream(spark, folder, state, max_files_per_trigger=1)
    run_to_completion(query)
    assert callins.compact_positions(spark, folders) > first
    land(spark, source, folder, "callins", "pmod(hash(movement_id, seq), 3) = 2")
    query, folders = callins.start_callin_stream(spark, folder, state, max_files_per_trigger=1)
    run_to_completion(query)
    got = callins.current_positions(spark, folders)
    assert not diff(spark_rows(got), spark_rows(metrics.last_position(spark, source)))


def test_delivery_stream_dedupes_across_batches(spark):
    source = tables_dir("sf0.01")
    folder = landing_folder(spark, source, "movements", static=("reps",))
    land(spark, source, folder, "movements", "cast(id as bigint) % 2 = 0")
    land(spark, source, folder, "movements", "cast(id as bigint) % 2 = 1")
    land(spark, source, folder, "movements", "cast(id as bigint) % 7 = 0")
    query, folders = deliveries.start_delivery_stream(spark, folder, max_files_per_trigger=1)
    run_to_completion(query)
    got = deliveries.scored_so_far(spark, folders)
    assert not diff(spark_rows(got), spark_rows(metrics.delivery_facts(spark, source)))
    rejects = deliveries.rejects_so_far(spark, folders)
    want = quality.reject_quarantine(spark, source).where("source = 'movements'")
    assert not diff(spark_rows(rejects), spark_rows(want))


def _land_polls_in_time_order(spark, source, folder):
    bounds = ["2024-01-24", "2024-01-28"]
    land(spark, source, folder, "pool_polls", f"polled_at < timestamp'{bounds[0]}'")
    land(spark, source, folder, "pool_polls", f"polled_at >= timestamp'{bounds[0]}' and polled_at < timestamp'{bounds[1]}'")
    land(spark, source, folder, "pool_polls", f"polled_at >= timestamp'{bounds[1]}'")


def test_pool_streams_in_time_ordered_batches(spark):
    source = tables_dir("sf0.01")
    folder = landing_folder(spark, source, "pool_polls")
    _land_polls_in_time_order(spark, source, folder)
    con = duck(source)

    query, folders = pool.start_first_seen_stream(spark, folder, max_files_per_trigger=1)
    run_to_completion(query)
    got = pool.first_seen_table(spark, folders)
    assert not diff(spark_rows(got), duck_rows(con, streams_sql.STREAM_POOL_FIRST_SEEN_SQL, got.columns))

    got = pool.stream_pool_backlog(spark, folder)
    assert not diff(spark_rows(got), duck_rows(con, streams_sql.STREAM_POOL_BACKLOG_SQL, got.columns))


def test_assignment_stream_never_assigns_twice(spark):
    source = tables_dir("sf0.01")
    folder = landing_folder(spark, source, "pool_polls")
    _land_polls_in_time_order(spark, source, folder)
    state = tempfile.mkdtemp(prefix="freightdesk-state-")
    query, folders = assignments.start_assignment_stream(spark, folder, state, max_files_per_trigger=1)
    run_to_completion(query)
    query, folders = assignments.start_assignment_stream(spark, folder, state, max_files_per_trigger=1)
    run_to_completion(query)
    got = assignments.assignments_so_far(spark, folders)
    want = duck_rows(duck(source), streams_sql.STREAM_ASSIGNMENTS_SQL, got.columns)
    assert not diff(spark_rows(got), want)
    assert got.groupBy("id").count().where("count > 1").count() == 0


def test_live_roster_stream_assigns_each_load_once_to_eligible_reps(spark):
    source = tables_dir("sf0.01")
    got = assignments.stream_assignments_live_roster(spark, source)
    pool_ids = {r[0] for r in duck(source).sql(streams_sql.STREAM_ASSIGNMENTS_SQL).fetchall()}
    rows = got.collect()
    assert {r["id"] for r in rows} == pool_ids and len(rows) == len(pool_ids)
    qualified = {r["user_id"] for r in spark.read.parquet(f"{source}/reps.parquet").where("qualified = 'true'").collect()}
    assert all(r["user_id"] is None or r["user_id"] in qualified for r in rows)


def test_streams_with_rocksdb_state_match_reference_sql(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        folder = tables_dir("sf0.01")
        for query, sql in (
            (deliveries.stream_delivery_scoring, streams_sql.STREAM_DELIVERY_SCORING_SQL),
            (toggles.stream_toggles, streams_sql.STREAM_TOGGLES_SQL),
        ):
            df = query(spark, folder)
            got = spark_rows(df)
            want = duck_rows(duck(folder), sql, df.columns)
            assert not diff(got, want), diff(got, want)
    finally:
        spark.conf.set(key, previous)


def test_a_load_waits_until_somebody_is_eligible(spark, tmp_path):
    folder = write_tables(spark, reps=[rep("u1", in_office="no", qualified="true")])
    spark.sql("SELECT 1L AS event_id, timestamp'2024-01-30 10:30:00' AS ts, 'u1' AS user_id, 'yes' AS toggle").write.parquet(
        f"{folder}/toggles.parquet", mode="overwrite"
    )
    listed = '{"id":"%s","dispatcher_user_id":"pool","status":"A"}'
    state = str(tmp_path / "state")
    for n, hour in ((1, 10), (2, 11)):
        spark.sql(f"SELECT {n}L AS poll_id, timestamp'2024-01-30 {hour}:00:00' AS polled_at, '{listed % n}' AS body").coalesce(1).write.parquet(
            f"{folder}/pool_polls.parquet", mode="overwrite" if n == 1 else "append"
        )
        found = assignments.stream_assignments_live_roster(spark, folder, state).collect()
        assert {(r["id"], r["load_rank"], r["user_id"]) for r in found} == ({("1", 1, None)} if n == 1 else {("1", 1, "u1"), ("2", 2, "u1")})


def test_the_newest_metrics_snapshot_decides_who_qualifies(spark, tmp_path):
    out = str(tmp_path / "metrics")
    folder = write_tables(spark, reps=[rep("u1", qualified="true"), rep("u2", qualified="false")], pool_polls=[
        (1, dt.datetime(2024, 1, 30, 10), '{"id":"1","dispatcher_user_id":"pool","status":"A"}'),
    ])
    scored = spark.sql("SELECT * FROM VALUES ('u1', false), ('u2', true) AS t(user_id, qualified)")
    versions.publish_run(spark, versions.version_path(f"{out}/metrics_runs", 1), {"reps": scored})
    query, folders = assignments.start_assignment_stream(spark, folder, live_roster=True, metrics_dir=out)
    run_to_completion(query)
    assert [(r["id"], r["user_id"]) for r in assignments.assignments_so_far(spark, folders).collect()] == [("1", "u2")]


def test_a_poll_that_lands_after_its_hour_closed_is_counted(spark, tmp_path):
    folder, state = write_tables(spark), str(tmp_path / "state")
    found = []
    for n, (hour, minute) in enumerate([(10, 5), (15, 0), (16, 0), (10, 30)], 1):
        spark.sql(f"SELECT {n}L AS poll_id, timestamp'2024-01-30 {hour}:{minute:02d}:00' AS polled_at, '{{\"id\":\"{n}\"}}' AS body").coalesce(1).write.parquet(
            f"{folder}/pool_polls.parquet", mode="append"
        )
        found = pool.stream_pool_backlog(spark, folder, state).selectExpr("hour(window_start)", "polls", "distinct_loads").collect()
    assert {tuple(r) for r in found} == {(10, 2, 2), (15, 1, 1), (16, 1, 1)}


def _land_rows(spark, folder, table, rows):
    spark.createDataFrame(rows, schemas.BY_TABLE[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet", mode="append")


@pytest.mark.parametrize("live", [False, True], ids=["fixed", "live"])
def test_a_load_listed_before_its_document_lands_is_written_once(spark, tmp_path, live):
    folder, state = write_tables(spark, reps=[rep("u1", email="u1@example.com")]), str(tmp_path)
    body = '{"id":"%s","dispatcher_user_id":"pool","status":"A"}'

    def poll(n, load):
        _land_rows(spark, folder, "pool_polls", [(n, dt.datetime(2024, 1, 30, 10 + n), body % load)])
        query, folders = assignments.start_assignment_stream(spark, folder, state, live_roster=live)
        run_to_completion(query)
        runs = folders.output("runs")
        return [
            sorted(r[0] for r in versions.read_all_run_outputs(spark, runs, name, f"{column} string").collect())
            for name, column in (("movement_updates", "id"), ("outbox", "subject"))
        ]

    assert poll(1, "7") == [[], []]
    assert poll(2, "7") == [[], []]
    _land_rows(spark, folder, "movements", [movement("7", "pool", status="A"), movement("8", "pool", status="A")])
    once = [["7"], ["New load assigned: 7"]]
    assert poll(3, "7") == once and poll(4, "7") == once
    assert poll(5, "8") == [["7", "8"], ["New load assigned: 7", "New load assigned: 8"]]
    found = assignments.latest_lookups(versions.read_all_run_outputs(spark, f"{state}/runs", "lookup", assignments.LOOKUP))
    assert {(r["id"], r["found"], r["conflict"]) for r in found.collect()} == {("7", True, False), ("8", True, False)}


def test_writeback_in_any_order_equals_reference_sql(spark):
    source = tables_dir("sf0.01")
    folder = landing_folder(spark, source, "movements", static=("reps",))
    state = tempfile.mkdtemp(prefix="freightdesk-state-")
    for loads, entries in (("id % 2 = 0", "assignment_id % 3 = 0"), ("id % 2 = 1", "assignment_id % 3 = 1"), ("id % 5 = 0", "assignment_id % 3 <> 0")):
        land(spark, source, folder, "movements", loads)
        land(spark, source, folder, "assignment_log", entries)
        query, folders = writeback.start_writeback_stream(spark, folder, state)
        run_to_completion(query)
    got = writeback.written_documents(spark, folders)
    want = duck_rows(duck(source), streams_sql.STREAM_ASSIGNMENT_WRITEBACK_SQL, got.columns)
    assert want and not diff(spark_rows(got), want)
    notices = versions.read_all_run_outputs(spark, folders.output("runs"), "outbox", "load_id string, user_id string")
    pairs = duck(source).sql("SELECT DISTINCT load_id, user_id FROM assignment_log JOIN movements ON id = load_id "
                             "WHERE dispatcher_user_id = 'pool' AND status <> 'V'").fetchall()
    assert sorted(tuple(r) for r in notices.collect()) == sorted(pairs)
