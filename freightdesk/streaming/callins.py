"""Last position and tracked status kept current as position reports stream in.

Reports are deduplicated by (load, seq) in the state store, then aggregated
per load with ``max_by`` on the report number, so the result depends on seq
and not on arrival order or batch boundaries.  Each batch publishes only the
loads it changed; readers take each load's latest change, so a batch's
write does not grow with the number of loads ever tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.operators.positions import tracked_flag
from freightdesk.sources.tables import stream_table
from freightdesk.streaming.common import (
    compact_changes,
    current_rows,
    folders_for,
    publish_changes,
    run_to_completion,
    trigger_options,
)

POSITIONS = T.StructType(
    [
        T.StructField("movement_id", T.StringType()),
        T.StructField("reports", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("tracked", T.BooleanType()),
    ]
)


def start_callin_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        continuous: bool = False, interval: str = "1 minute",
                        max_files_per_trigger: int | None = None):
    folders = folders_for(spark, "callins", state_dir)
    out = folders.output("positions")
    reports = stream_table(spark, tables_dir, "callins", max_files_per_trigger)
    has_lat = F.col("latitude").isNotNull()
    has_both = has_lat & F.col("longitude").isNotNull()
    per_load = (
        reports.dropDuplicates(["movement_id", "seq"])
        .groupBy("movement_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.max_by("latitude", F.when(has_lat, F.col("seq"))).alias("latitude"),
            F.max_by("longitude", F.when(has_both, F.col("seq"))).alias("longitude"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("tracked", tracked_flag(F.col("latitude"), F.col("longitude")))
        publish_changes(changed.select(*POSITIONS.fieldNames()), out, batch_id)

    query = (
        per_load.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(**trigger_options(continuous, interval))
        .start()
    )
    return query, folders


def stream_callin_tracking(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the position stream over the landed reports; returns the current positions."""
    query, folders = start_callin_stream(spark, tables_dir, state_dir)
    run_to_completion(query)
    return current_positions(spark, folders)


def current_positions(spark: SparkSession, folders) -> DataFrame:
    """The current position of every load with reports: its row from the latest batch that changed it."""
    return current_rows(spark, folders.output("positions"), POSITIONS, "movement_id")


def compact_positions(spark: SparkSession, folders) -> int | None:
    """Fold the position changes published so far into one base for cheaper reads."""
    return compact_changes(spark, folders.output("positions"), POSITIONS, "movement_id")
