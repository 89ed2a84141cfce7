"""Office-flag commands applied continuously.

The state is Spark's streaming aggregate ``max(struct(ts, event_id, toggle))``
per key: a late command (older ts) never beats a newer one, and a replayed
command changes nothing.  Each micro-batch emits the keys whose winner
changed (update mode); the batch merges them into the previous published
winners table and commits the result as the version numbered by the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.operators.toggles import merge_flags
from freightdesk.sources import versions
from freightdesk.sources.tables import read_table, stream_table
from freightdesk.streaming.common import folders_for, run_to_completion, trigger_options

WINNERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("toggle", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
    ]
)


def start_toggle_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Start the stream; returns (query, folders)."""
    folders = folders_for(spark, "toggles", state_dir)
    winners_dir = folders.output("winners")
    commands = stream_table(spark, tables_dir, "toggles", max_files_per_trigger)
    latest = commands.groupBy("user_id").agg(F.max(F.struct("ts", "event_id", "toggle")).alias("w"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("user_id", "w.toggle", "w.ts", "w.event_id")
        previous = versions.read_latest(spark, winners_dir, WINNERS, below=batch_id)
        merged = previous.join(changed.select("user_id"), "user_id", "left_anti").unionByName(changed)
        versions.write_version(merged, winners_dir, batch_id)

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(**trigger_options(continuous, interval))
        .start()
    )
    return query, folders


def current_flags(spark: SparkSession, tables_dir: str, folders) -> DataFrame:
    """The published flag table: stored reps with the latest winners applied."""
    winners = versions.read_latest(spark, folders.output("winners"), WINNERS)
    return merge_flags(read_table(spark, tables_dir, "reps"), winners)


def stream_toggles(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply every landed command as a stream; returns user_id, in_office, is_new."""
    query, folders = start_toggle_stream(spark, tables_dir, state_dir)
    run_to_completion(query)
    return current_flags(spark, tables_dir, folders)
