"""The assignment job: pool loads to eligible reps, least recently used first.

One run numbers the pool loads by id and the eligible reps by how long ago
they last got a load, pairs load ``i`` with rep ``i`` (at most one load per
rep), and from that single assignment table derives everything it publishes:
the reassigned load documents, one notice per assignment, and new
``last_used`` stamps that move each assigned rep to the back of the rotation.
"""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions import messages
from freightdesk.operators import assignment
from freightdesk.plans.common import Tables, scoring_for
from freightdesk.plans.metrics import digest_message
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources.movements import distinct_movements


@dataclasses.dataclass
class AssignmentRun:
    """Ranked inputs of one assignment run, computed once and shared."""

    tables: Tables
    settings: JobSettings = DEFAULT

    @cached_property
    def _pool(self) -> tuple[DataFrame, int]:
        return assignment.ranked_pool(self.tables.movements, self.settings.pool_id)

    @cached_property
    def _reps(self) -> tuple[DataFrame, int]:
        return assignment.ranked_reps(self.tables.reps)

    @property
    def loads(self) -> DataFrame:
        return self._pool[0]

    @property
    def reps(self) -> DataFrame:
        return self._reps[0]

    @property
    def rep_count(self) -> int:
        return self._reps[1]

    @cached_property
    def once(self) -> DataFrame:
        return assignment.assign_once(self.loads, self.reps)

    @cached_property
    def drained(self) -> DataFrame:
        return assignment.assign_round_robin(self.loads, self.reps, self.rep_count)

    def notices(self, assignments: DataFrame) -> DataFrame:
        return notices_for(assignments, self.tables.reps)

    def documents(self, assignments: DataFrame) -> DataFrame:
        """Only pool documents of assigned loads are shuffled to remove copies."""
        placed = assignments.where(F.col("user_id").isNotNull()).select("id")
        pool = self.tables.movements.where(F.col("dispatcher_user_id") == self.settings.pool_id)
        return assignment.reassigned_documents(distinct_movements(pool.join(placed, "id", "left_semi")), assignments)


def run_for(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> AssignmentRun:
    return AssignmentRun(Tables(spark, tables_dir), settings)


def notices_for(assignments: DataFrame, reps_raw: DataFrame) -> DataFrame:
    """One assignment notice per placed load, to the rep and copied to their manager."""
    placed = assignments.where(F.col("user_id").isNotNull()).select(F.col("id").alias("load_id"), "user_id")
    contacts = reps_raw.select("user_id", "email", "manager_email")
    joined = placed.join(contacts, "user_id", "left")
    return joined.select(
        messages.message_id(F.lit(messages.ASSIGNMENT), F.col("load_id")).alias("message_id"),
        F.lit(messages.ASSIGNMENT).alias("kind"),
        "load_id",
        "user_id",
        messages.address_list(F.col("email")).alias("to_addresses"),
        messages.address_list(F.col("manager_email")).alias("cc_addresses"),
        messages.notice_subject(F.col("load_id")).alias("subject"),
        messages.notice_body(F.col("load_id"), F.col("user_id")).alias("body"),
    )


def pool_loads(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Unassigned loads (pool-owned, not void) numbered by id."""
    return run_for(spark, tables_dir, settings).loads.select("id", "load_rank", "status", "order_ref", "equipment")


def assign_loads(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """One run: load ``i`` to the ``i``-th least recently used rep; the rest pending."""
    return run_for(spark, tables_dir, settings).once


def assign_loads_drain(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """What repeated runs add up to: every pool load dealt in rotation."""
    return run_for(spark, tables_dir, settings).drained


def assign_until_drained(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Runs repeated until the pool is empty, with the run that placed each load.

    Each run stamps its reps after their stored stamps and in assignment
    order, so the next run's least-recently-used order is the same rotation
    continued; the rounds therefore follow in closed form from the drained
    deal, without iterating on the driver.
    """
    run = run_for(spark, tables_dir, settings)
    return assignment.rounds_of(run.drained, run.rep_count)


def assignment_fairness(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per eligible rep: how many loads the rotation gives them, and the first one."""
    run = run_for(spark, tables_dir, settings)
    per_rep = run.drained.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("assigned"), F.min("load_rank").alias("first_rank")
    )
    return run.reps.select("user_id", "rep_rank").join(per_rep, "user_id", "left").select(
        "user_id",
        "rep_rank",
        F.coalesce("assigned", F.lit(0).cast("bigint")).alias("assigned"),
        "first_rank",
    )


def stamp_last_used(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """New ``last_used`` stamps of the reps who got a load in this run."""
    run = run_for(spark, tables_dir, settings)
    return assignment.last_used_stamps(run.once, settings.as_of)


def movement_updates(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Reassigned load documents: stored documents with only the dispatcher changed."""
    run = run_for(spark, tables_dir, settings)
    return run.documents(run.once)


def assignment_notices(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """One notification per assigned load."""
    run = run_for(spark, tables_dir, settings)
    return run.notices(run.once)


def outbox_of(digest: DataFrame, notices: DataFrame) -> DataFrame:
    """The digest and the notices as one outbox table."""
    d = digest.select(
        "message_id", "kind", "to_addresses",
        F.array().cast("array<string>").alias("cc_addresses"), "subject", "body",
    )
    n = notices.select("message_id", "kind", "to_addresses", "cc_addresses", "subject", "body")
    return d.unionByName(n)


def outbox_messages(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The outbox of a run: the qualified digest and every assignment notice."""
    digest = digest_message(scoring_for(spark, tables_dir, settings).refreshed, settings)
    run = run_for(spark, tables_dir, settings)
    return outbox_of(digest, run.notices(run.once))
