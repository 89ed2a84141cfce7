"""Inputs as they really arrive: folders named by URI, and response bodies that are almost JSON."""

import shutil

from freightdesk.plans import monitoring, monitoring_sql
from freightdesk.sources import pool_polls
from freightdesk.sources.tables import stream_table
from tests.compare import diff, duck, duck_rows, spark_rows, tables_dir


def test_a_streamed_folder_is_read_whatever_its_path_looks_like(spark, tmp_path):
    (tmp_path / "toggles.parquet").mkdir()
    shutil.copy(f"{tables_dir('sf0.01')}/toggles.parquet", tmp_path / "toggles.parquet" / "part-0.parquet")
    counts = []
    for n, path in enumerate((str(tmp_path), f"file://{tmp_path}")):
        query = stream_table(spark, path, "toggles").writeStream.format("memory").queryName(f"toggles_{n}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"toggles_{n}").count())
    assert counts[0] == counts[1] > 0


def test_bodies_with_text_after_the_first_value_are_rejects(spark):
    # Made up for the test: the first four are malformed, the others are fine.
    bodies = ['{"id":"A"} trailing', '[{"id":"B"}]]', '{"id":"C"}{"id":"D"}', "null x", '{"id":"E"}', ' [{"id":"F"}] ', "null", None]
    polls = spark.createDataFrame([(n, b) for n, b in enumerate(bodies)], "poll_id long, body string").selectExpr(
        "poll_id", "timestamp'2024-01-21 00:00:00' AS polled_at", "body"
    )
    assert {r["record_key"] for r in pool_polls.poll_rejects(polls).collect()} == {"0", "1", "2", "3"}
    assert {r["id"] for r in pool_polls.normalize_pool_polls(polls).collect()} == {"E", "F"}


def test_stale_snapshot_readers_match_their_sql(spark):
    folder = tables_dir("sf0.01")
    found = monitoring.stale_snapshot_readers(spark, folder)
    want = duck_rows(duck(folder), monitoring_sql.STALE_SNAPSHOT_READERS_SQL, found.columns)
    assert want and not diff(spark_rows(found), want)


def test_dwell_time_runs_from_the_first_listing_to_the_first_assignment(spark, tmp_path):
    listed = '{"id":"%s","dispatcher_user_id":"pool","status":"A"}'
    spark.sql(f"""SELECT * FROM VALUES (1L, timestamp'2024-01-30 10:00:00', '{listed % 1}'), (2L, timestamp'2024-01-30 11:00:00', '{listed % 1}'),
        (3L, timestamp'2024-01-31 10:30:00', '{listed % 2}') AS t(poll_id, polled_at, body)""").write.parquet(f"{tmp_path}/pool_polls.parquet")
    spark.sql("""SELECT * FROM VALUES (1L, '1', 'u', timestamp'2024-01-30 13:00:00'), (2L, '1', 'v', timestamp'2024-01-30 11:30:00')
        AS t(assignment_id, load_id, user_id, assigned_at)""").write.parquet(f"{tmp_path}/assignment_log.parquet")
    assert {r["id"]: r["hours"] for r in monitoring.pool_dwell_time(spark, str(tmp_path)).collect()} == {"1": 1.5, "2": 1.5}
