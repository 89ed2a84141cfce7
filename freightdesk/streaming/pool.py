"""Streams over the raw pool responses: first sighting, hourly backlog, assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.sources import pool_polls as polls
from freightdesk.sources import versions
from freightdesk.sources.tables import read_table, stream_table
from freightdesk.streaming.common import (
    compact_changes,
    current_rows,
    folders_for,
    publish_changes,
    run_to_completion,
    trigger_options,
)

FIRST_SEEN = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("polls", T.LongType()),
        T.StructField("first_poll_id", T.LongType()),
    ]
)


def start_first_seen_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            continuous: bool = False, interval: str = "1 minute",
                            max_files_per_trigger: int | None = None):
    """Per load id: first and last poll time, number of polls, first poll id.

    The running aggregate lives in stream state.  Each micro-batch publishes
    only the rows it changed, tagged with the batch id, so a batch writes in
    proportion to what it saw, not to every load listed so far; readers take
    each id's latest change (``first_seen_table``).
    """
    folders = folders_for(spark, "pool_first_seen", state_dir)
    out = folders.output("first_seen")
    listed = polls.normalize_pool_polls(stream_table(spark, tables_dir, "pool_polls", max_files_per_trigger))
    per_load = (
        listed.where(F.col("id").isNotNull())
        .dropDuplicates(["id", "poll_id"])
        .groupBy("id")
        .agg(
            F.min(F.struct("polled_at", "poll_id")).alias("first"),
            F.max("polled_at").alias("last_seen"),
            F.count(F.lit(1)).alias("polls"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "id", F.col("first.polled_at").alias("first_seen"), "last_seen", "polls",
            F.col("first.poll_id").alias("first_poll_id"),
        )
        publish_changes(changed, out, batch_id)

    query = (
        per_load.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(**trigger_options(continuous, interval))
        .start()
    )
    return query, folders


def first_seen_table(spark: SparkSession, folders) -> DataFrame:
    """The current per-load table: each id's row from the latest batch that changed it."""
    return current_rows(spark, folders.output("first_seen"), FIRST_SEEN, "id")


def compact_first_seen(spark: SparkSession, folders) -> int | None:
    """Fold the first-seen changes published so far into one base for cheaper reads."""
    return compact_changes(spark, folders.output("first_seen"), FIRST_SEEN, "id")


def stream_pool_first_seen(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    query, folders = start_first_seen_stream(spark, tables_dir, state_dir)
    run_to_completion(query)
    return first_seen_table(spark, folders)


BACKLOG = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("polls", T.LongType()),
        T.StructField("bad_polls", T.LongType()),
        T.StructField("max_listed", T.LongType()),
        T.StructField("distinct_loads", T.LongType()),
    ]
)


def backlog_windows(poll_rows: DataFrame, watermark: str | None) -> DataFrame:
    """Hourly windows of polls: polls, bad polls, largest listing, distinct loads.

    Two stacked aggregates: the first reduces to one row per (window, poll)
    and one per (window, listed load), the second counts them per window.
    Distinct loads are exact without keeping id sets per window.
    """
    rows = poll_rows if watermark is None else poll_rows.withWatermark("polled_at", watermark)
    classified = polls.with_parsed_body(rows)
    keyed = classified.select(
        F.window("polled_at", "1 hour").alias("window"),
        F.explode(
            F.array_union(
                F.array(F.struct(F.lit("poll").alias("kind"), F.col("poll_id").cast("string").alias("key"),
                                 (F.col("body_kind") == "bad").alias("bad"), F.size("loads").cast("long").alias("listed"))),
                F.transform(
                    "loads",
                    lambda v: F.struct(F.lit("load").alias("kind"), F.try_variant_get(v, "$.id", "string").alias("key"),
                                       F.lit(False).alias("bad"), F.lit(0).cast("long").alias("listed")),
                ),
            )
        ).alias("k"),
    ).where(F.col("k.key").isNotNull())
    per_key = keyed.groupBy("window", F.col("k.kind").alias("kind"), F.col("k.key").alias("key")).agg(
        F.max(F.col("k.bad").cast("int")).alias("bad"), F.max("k.listed").alias("listed")
    )
    per_window = per_key.groupBy("window").agg(
        F.count_if(F.col("kind") == "poll").alias("polls"),
        F.sum(F.when(F.col("kind") == "poll", F.col("bad")).otherwise(0)).cast("long").alias("bad_polls"),
        F.max(F.when(F.col("kind") == "poll", F.col("listed"))).alias("max_listed"),
        F.count_if(F.col("kind") == "load").alias("distinct_loads"),
    )
    return per_window.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "polls", "bad_polls", "max_listed", "distinct_loads",
    )


def start_backlog_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         watermark: str = "1 hour", continuous: bool = False, interval: str = "1 minute",
                         max_files_per_trigger: int | None = None):
    """Emit each hourly window once, when the watermark passes its end.

    Polls that land more than ``watermark`` behind the newest may miss their
    window; ``backlog_table`` counts them.
    """
    folders = folders_for(spark, "pool_backlog", state_dir)
    out = folders.output("windows")
    raw = stream_table(spark, tables_dir, "pool_polls", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, out, batch_id)

    query = (
        backlog_windows(raw, watermark).writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(**trigger_options(continuous, interval))
        .start()
    )
    return query, folders


def backlog_table(spark: SparkSession, tables_dir: str, folders) -> DataFrame:
    """The backlog of every hour that holds a landed poll.

    The stream leaves out hours the watermark has not passed yet, and polls that
    landed after their hour was closed.  Both show as hours with more landed
    polls than the stream counted; only those are aggregated again.
    """
    closed = versions.read_all_versions(spark, folders.output("windows"), BACKLOG)
    landed = read_table(spark, tables_dir, "pool_polls").withColumn("window_start", F.date_trunc("hour", "polled_at"))
    short = (
        landed.groupBy("window_start").agg(F.count(F.lit(1)).alias("landed"))
        .join(closed.select("window_start", "polls"), "window_start", "left")
        .where("polls is null or polls < landed")
        .select("window_start")
    )
    again = backlog_windows(landed.join(short, "window_start", "left_semi").drop("window_start"), None)
    return closed.join(short, "window_start", "left_anti").select(*BACKLOG.fieldNames()).unionByName(again)


def stream_pool_backlog(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly backlog windows once all landed polls are processed."""
    query, folders = start_backlog_stream(spark, tables_dir, state_dir)
    run_to_completion(query)
    return backlog_table(spark, tables_dir, folders)
