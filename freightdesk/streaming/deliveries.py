"""Delivered loads scored as their documents land.

Scoring is per document (final stop, parsing, flags); the only state is the
set of load ids already scored, kept by Spark's streaming deduplication, so
a copy landing in a later batch adds nothing.  Each batch appends its scored
loads and its rejects as one committed version of each delta folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.operators.delivery import delivery_facts
from freightdesk.plans.quality import movement_rejects
from freightdesk.schemas import REJECTS
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources import versions
from freightdesk.sources.tables import stream_table
from freightdesk.streaming.common import folders_for, run_to_completion, trigger_options

FACTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("dispatcher_user_id", T.StringType()),
        T.StructField("appointment", T.TimestampType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("on_time", T.BooleanType()),
        T.StructField("in_window", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_delivery_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          settings: JobSettings = DEFAULT, continuous: bool = False,
                          interval: str = "1 minute", max_files_per_trigger: int | None = None):
    folders = folders_for(spark, "deliveries", state_dir)
    facts_dir, rejects_dir = folders.output("facts"), folders.output("rejects")
    documents = stream_table(spark, tables_dir, "movements", max_files_per_trigger)
    scored = delivery_facts(documents, settings, dedupe=False, with_raw=True).dropDuplicates(["id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        versions.write_version(batch.select(*FACTS.fieldNames()), facts_dir, batch_id)
        versions.write_version(movement_rejects(batch), rejects_dir, batch_id)
        batch.unpersist()

    query = (
        scored.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(**trigger_options(continuous, interval))
        .start()
    )
    return query, folders


def scored_so_far(spark: SparkSession, folders) -> DataFrame:
    return versions.read_all_versions(spark, folders.output("facts"), FACTS)


def rejects_so_far(spark: SparkSession, folders) -> DataFrame:
    return versions.read_all_versions(spark, folders.output("rejects"), REJECTS)


def stream_delivery_scoring(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            settings: JobSettings = DEFAULT) -> DataFrame:
    """Score every landed document as a stream; returns one row per distinct delivered id."""
    query, folders = start_delivery_stream(spark, tables_dir, state_dir, settings)
    run_to_completion(query)
    return scored_so_far(spark, folders)
