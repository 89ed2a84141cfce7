"""Writing the new dispatcher into load documents, whichever lands first: the assignment or the document.

Both tables are read as streams and joined on the load id.  Either side waits in
the join's state (RocksDB under ``build_session``) for as long as it takes, so
the state grows with the pool documents and the log.  Repeated rows are dropped
before the join.  A second branch pairs each (load, rep) only once, for the
notices.  Each micro-batch commits its updates and notices together under its
batch id; a batch replayed after a stop finds them committed and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.plans.assignment import notices_for
from freightdesk.schemas import MOVEMENTS, OUTBOX
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources import versions
from freightdesk.sources.tables import read_table, stream_table
from freightdesk.streaming.common import folders_for, run_to_completion, trigger_options

UPDATES = f"assigned_at timestamp, assignment_id bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in MOVEMENTS.fields)}"


def start_writeback_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, settings: JobSettings = DEFAULT,
                           continuous: bool = False, interval: str = "1 minute", max_files_per_trigger: int | None = None):
    folders = folders_for(spark, "assignment_writeback", state_dir)
    runs = folders.output("runs")
    log = stream_table(spark, tables_dir, "assignment_log", max_files_per_trigger).withColumnRenamed("load_id", "id")
    waiting = stream_table(spark, tables_dir, "movements", max_files_per_trigger).where(
        (F.col("dispatcher_user_id") == settings.pool_id) & (F.col("status") != "V")
    )
    documents = waiting.drop("dispatcher_user_id").dropDuplicates(["id"])
    updates = log.dropDuplicates(["assignment_id"]).join(documents, "id").withColumnRenamed("user_id", "dispatcher_user_id")
    pairs = log.select("id", F.col("user_id").alias("dispatcher_user_id")).dropDuplicates().join(
        waiting.select("id").dropDuplicates(), "id"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        run_dir = versions.version_path(runs, batch_id)
        if versions.committed(spark, run_dir):
            return
        batch = batch.persist()
        told = batch.where("notice").select("id", F.col("dispatcher_user_id").alias("user_id"))
        versions.publish_run(spark, run_dir, {
            "movement_updates": batch.where("not notice").select("assigned_at", "assignment_id", *MOVEMENTS.fieldNames()),
            "outbox": notices_for(told, read_table(spark, tables_dir, "reps")).select(*OUTBOX.fieldNames(), "load_id", "user_id"),
        })
        batch.unpersist()

    both = updates.withColumn("notice", F.lit(False)).unionByName(pairs.withColumn("notice", F.lit(True)), allowMissingColumns=True)
    query = (
        both.writeStream.foreachBatch(process)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(**trigger_options(continuous, interval))
        .start()
    )
    return query, folders


def written_documents(spark: SparkSession, folders) -> DataFrame:
    """The current document of every load written so far: that of its latest assignment."""
    updates = versions.read_all_run_outputs(spark, folders.output("runs"), "movement_updates", UPDATES)
    latest = updates.groupBy("id").agg(F.max(F.struct("assigned_at", "assignment_id", "dispatcher_user_id")).alias("last"))
    documents = updates.select("id", "assignment_id", *[f for f in MOVEMENTS.fieldNames() if f not in ("id", "dispatcher_user_id")])
    return documents.join(
        latest.select("id", "last.assignment_id", "last.dispatcher_user_id"), ["id", "assignment_id"]
    ).select(*MOVEMENTS.fieldNames())


def stream_assignment_writeback(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                settings: JobSettings = DEFAULT) -> DataFrame:
    """Reassigned documents of all logged loads still in the pool, from two streams in any order."""
    query, folders = start_writeback_stream(spark, tables_dir, state_dir, settings)
    run_to_completion(query)
    return written_documents(spark, folders)
