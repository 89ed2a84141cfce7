"""Continuous assignment of pool loads from the raw poll responses.

Each micro-batch normalises the polls, keeps pool loads that are not void,
takes each load's first appearance (earliest poll time, poll id, position),
keeps only loads never listed in an earlier batch, numbers them after the
loads assigned so far, and deals them to the eligible reps in rotation.
Which loads are new comes from a streaming deduplication on the load id,
whose state remembers every load seen, so a batch does not rescan the
assignment history.  The batch's
assignments, reassigned documents, outbox, stamps and rejects are committed
together as one run keyed by the batch id, so a restart that replays the
batch finds it committed and adds nothing.  Each run also holds what the next
one needs to go on (the last rank, waiting loads, every rep's latest stamp), so
a batch opens one earlier run, however long the stream has been running.

A poll may list a load before its document lands.  Such a load keeps its rank
and rep and is looked up again in every batch; its update and notice are written
by the batch that finds the document.

With a fixed roster the rotation is the drained deal: load ``i`` goes to rep
``((i - 1) mod u) + 1``.  With a live roster the eligible reps are
recomputed every batch from the stored reps with the office-flag commands
posted up to the batch's last poll, ordered least recently used first by the
stamps of earlier batches.  Given the output folder of the daily metrics job, its
newest snapshot decides who qualifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.functions import times
from freightdesk.operators import assignment as assign_ops
from freightdesk.operators.ranking import with_global_row_number
from freightdesk.operators.roster import lru_order
from freightdesk.operators.toggles import distinct_commands, winning_toggles
from freightdesk.plans.assignment import notices_for
from freightdesk.plans.jobs import with_newest_scores
from freightdesk.schemas import OUTBOX
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources import pool_polls as polls
from freightdesk.sources import versions
from freightdesk.sources.movements import distinct_movements
from freightdesk.sources.tables import read_table, stream_table
from freightdesk.streaming.common import folders_for, run_to_completion, trigger_options

ASSIGNED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("load_rank", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
    ]
)
STAMPS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("last_used", T.TimestampType())])

_BRANCH, _NEW_ID = "_branch", "_new_id"
_RAW, _NEW = "raw", "new"


def pool_listings(raw_polls: DataFrame, pool_id: str) -> DataFrame:
    """Listings of pool loads that are not void, one row per (poll, position)."""
    return polls.normalize_pool_polls(raw_polls).where(
        F.col("id").isNotNull() & (F.col("dispatcher_user_id") == pool_id)
        & F.col("status").isNotNull() & (F.col("status") != "V")
    )


def first_appearances(batch: DataFrame, pool_id: str) -> DataFrame:
    """Pool loads listed in the batch, one row per id at its earliest listing."""
    listed = pool_listings(batch, pool_id)
    first = listed.groupBy("id").agg(F.min(F.struct("polled_at", "poll_id", "position")).alias("f"))
    return first.select("id", "f.polled_at", "f.poll_id", "f.position")


def lookup_documents(assigned: DataFrame, movements_distinct: DataFrame, pool_id: str) -> DataFrame:
    """Stored document state of each assigned load, with a conflict flag.

    A conflict is a load missing from the documents, no longer owned by the
    pool, or void; such loads must not be rewritten.
    """
    docs = movements_distinct.select(
        F.col("id"), F.col("dispatcher_user_id").alias("stored_dispatcher"), F.col("status").alias("stored_status"),
        F.lit(True).alias("_found"),
    )
    joined = assigned.where(F.col("user_id").isNotNull()).select("id", "user_id").join(docs, "id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    conflict = (
        ~found
        | ~F.coalesce(F.col("stored_dispatcher") == pool_id, F.lit(False))
        | F.col("stored_status").isNull()
        | (F.col("stored_status") == "V")
    )
    return joined.select("id", "user_id", found.alias("found"), "stored_dispatcher", "stored_status",
                         conflict.alias("conflict"))


def _live_roster(reps_raw: DataFrame, toggles: DataFrame, until_col,
                 stamps: DataFrame) -> tuple[DataFrame, int]:
    """Eligible reps for one batch with commands up to ``until`` applied, LRU-ranked."""
    posted = distinct_commands(toggles).join(F.broadcast(until_col), F.col("ts") <= F.col("until"), "inner")
    latest = winning_toggles(posted).select("user_id", F.col("toggle").alias("_toggle"), F.lit(True).alias("_has"))
    with_flags = reps_raw.join(latest, "user_id", "left").withColumn(
        "in_office", F.when(F.col("_has"), F.col("_toggle")).otherwise(F.col("in_office"))
    )
    text = F.col("last_used")
    candidates = (
        with_flags.where((F.col("qualified") == "true") & (F.col("in_office") == "yes") & ~times.malformed_stamp(text))
        .select("user_id", "email", "manager_email", times.iso_instant(text).alias("stored_used"),
                times.never_used(text).alias("stored_never"))
        .join(stamps.select("user_id", F.col("last_used").alias("stamped")), "user_id", "left")
        .select(
            "user_id", "email", "manager_email",
            F.coalesce("stamped", "stored_used").alias("last_used"),
            (F.col("stored_never") & F.col("stamped").isNull()).alias("never_used"),
        )
    )
    return with_global_row_number(candidates, lru_order(), "rep_rank")


def start_assignment_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            settings: JobSettings = DEFAULT, live_roster: bool = False,
                            continuous: bool = False, interval: str = "5 minutes",
                            max_files_per_trigger: int | None = None, metrics_dir: str | None = None):
    folders = folders_for(spark, "assignments_live" if live_roster else "assignments", state_dir)
    runs = folders.output("runs")
    fixed = None if live_roster else assign_ops.ranked_reps(read_table(spark, tables_dir, "reps"))

    def process(tagged: DataFrame, batch_id: int) -> None:
        if versions.committed(spark, versions.version_path(runs, batch_id)):
            return
        # Opened anew in every batch, so that files landed since the start count.
        reps_raw, raw_movements, toggles = (read_table(spark, tables_dir, t) for t in ("reps", "movements", "toggles"))
        if metrics_dir is not None:
            reps_raw = with_newest_scores(reps_raw, metrics_dir)

        def carried(name: str, schema) -> DataFrame:
            """What the run before left for this one."""
            if batch_id == 0:
                return spark.createDataFrame([], schema)
            return versions.read_run_output(spark, versions.version_path(runs, batch_id - 1), name, schema)

        tagged = tagged.persist()
        batch = tagged.where(F.col(_BRANCH) == _RAW).drop(_BRANCH, _NEW_ID)
        new_ids = tagged.where(F.col(_BRANCH) == _NEW).select(F.col(_NEW_ID))
        offset = carried("last_rank", "load_rank bigint").agg(F.coalesce(F.max("load_rank"), F.lit(0))).first()[0]
        first = first_appearances(batch, settings.pool_id)
        fresh = first.join(new_ids, first["id"].eqNullSafe(new_ids[_NEW_ID]), "left_semi")
        numbered, _ = with_global_row_number(
            fresh, [F.col("polled_at"), F.col("poll_id"), F.col("position"), F.col("id")], "local_rank"
        )
        loads = numbered.withColumn("load_rank", F.col("local_rank") + F.lit(offset)).drop("position")
        if fixed is None:
            until = batch.agg(F.max("polled_at").alias("until"))
            reps, u = _live_roster(reps_raw, toggles, until, carried("stamps", STAMPS))
            # Loads that found nobody eligible wait at the head of the queue.
            waiting = carried("assignments", ASSIGNED).where("user_id is null").select("id", "load_rank", "poll_id")
            queue = waiting.unionByName(loads.select("id", "load_rank", "poll_id"))
            loads, _ = with_global_row_number(queue, [F.col("load_rank")], "local_rank")
            dealt = assign_ops.assign_round_robin(loads.withColumn("load_rank", F.col("local_rank")), reps, u)
            assigned = loads.join(dealt.select("id", "user_id"), "id", "left")
        else:
            reps, u = fixed
            assigned = loads.join(
                assign_ops.assign_round_robin(loads, reps, u).select("id", "user_id"), "id", "left"
            )
        assigned = assigned.select(*ASSIGNED.fieldNames()).persist()
        undocumented = carried("undocumented", ASSIGNED)
        placed = assigned.where("user_id is not null").withColumn("late", F.lit(False)).unionByName(
            undocumented.withColumn("late", F.lit(True))
        ).persist()
        movements = distinct_movements(raw_movements.join(placed.select("id"), "id", "left_semi"))
        lookup = lookup_documents(placed, movements, settings.pool_id).persist()
        clean = lookup.where(~F.col("conflict")).select("id", "user_id")
        batch_time = batch.agg(
            F.greatest(F.max("polled_at"), F.lit(settings.as_of)).alias("base")
        )
        stamped = (
            placed.join(clean.select("id"), "id", "left_semi")  # a load in conflict uses up nobody's turn
            .groupBy("user_id")
            .agg(F.max("load_rank").alias("m"))
            .crossJoin(F.broadcast(batch_time))
            .select("user_id", F.timestamp_add("MICROSECOND", F.col("m"), F.col("base")).alias("last_used"))
        )
        stamps = carried("stamps", STAMPS).unionByName(stamped).groupBy("user_id").agg(F.max("last_used").alias("last_used"))
        last_rank = assigned.agg(F.greatest(F.max("load_rank"), F.lit(offset)).alias("load_rank"))
        versions.publish_run(spark, versions.version_path(runs, batch_id), {
            "assignments": assigned,
            "undocumented": placed.drop("late").join(lookup.where(~F.col("found")).select("id"), "id", "left_semi"),
            # A load still without its document has its row from an earlier batch.
            "lookup": lookup.join(placed.where("late").select("id", "late"), "id", "left").where("found or late is null").drop("late"),
            "movement_updates": assign_ops.reassigned_documents(movements, clean),
            "outbox": notices_for(clean, reps_raw).select(*OUTBOX.fieldNames()),
            "stamps": stamps,
            "last_rank": last_rank,
            "rejects": polls.poll_rejects(batch),
        })
        for held in (lookup, placed, assigned, tagged):
            held.unpersist()

    # Both branches come from one source, so they share its offsets in every
    # micro-batch: the raw polls, and the ids of pool loads not listed in any
    # earlier batch (the dedup state remembers every id seen).
    raw_polls = stream_table(spark, tables_dir, "pool_polls", max_files_per_trigger)
    raw_branch = raw_polls.select("*", F.lit(_RAW).alias(_BRANCH), F.lit(None).cast("string").alias(_NEW_ID))
    new_branch = (
        pool_listings(raw_polls, settings.pool_id)
        .select(F.col("id").alias(_NEW_ID))
        .dropDuplicates([_NEW_ID])
        .select(F.lit(_NEW).alias(_BRANCH), _NEW_ID)
    )
    tagged_stream = raw_branch.unionByName(new_branch, allowMissingColumns=True)
    query = (
        tagged_stream.writeStream
        .foreachBatch(process)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(**trigger_options(continuous, interval))
        .start()
    )
    return query, folders


def latest_assignments(runs: DataFrame) -> DataFrame:
    """One row per load: a waiting load is written by every run until one assigns it."""
    rows = runs.groupBy("id").agg(F.max(F.struct(F.col("user_id").isNotNull(), "load_rank", "poll_id", "user_id")).alias("row"))
    return rows.select("id", "row.load_rank", "row.poll_id", "row.user_id")


def assignments_so_far(spark: SparkSession, folders) -> DataFrame:
    return latest_assignments(versions.read_all_run_outputs(spark, folders.output("runs"), "assignments", ASSIGNED))


def stream_assignments(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       settings: JobSettings = DEFAULT) -> DataFrame:
    """Assign every landed pool load as a stream; one row per distinct pool load."""
    query, folders = start_assignment_stream(spark, tables_dir, state_dir, settings)
    run_to_completion(query)
    return assignments_so_far(spark, folders)


def stream_assignments_live_roster(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                   settings: JobSettings = DEFAULT) -> DataFrame:
    """Continuous assignment whose eligible reps follow the office-flag commands."""
    query, folders = start_assignment_stream(spark, tables_dir, state_dir, settings, live_roster=True)
    run_to_completion(query)
    return assignments_so_far(spark, folders)


LOOKUP = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("stored_dispatcher", T.StringType()),
        T.StructField("stored_status", T.StringType()),
        T.StructField("conflict", T.BooleanType()),
    ]
)


def lookup_assigned_movements(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                              settings: JobSettings = DEFAULT) -> DataFrame:
    """Stored document state of every load the stream assigned, with conflicts flagged."""
    query, folders = start_assignment_stream(spark, tables_dir, state_dir, settings)
    run_to_completion(query)
    return latest_lookups(versions.read_all_run_outputs(spark, folders.output("runs"), "lookup", LOOKUP))


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """One row per load: one found after its document landed replaces the one from before."""
    values = [f for f in LOOKUP.fieldNames() if f != "id"]
    newest = lookups.groupBy("id").agg(F.max_by(F.struct(*values), "found").alias("row"))
    return newest.select("id", *[f"row.{v}" for v in values])
