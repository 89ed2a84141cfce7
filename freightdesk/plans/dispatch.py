"""The dispatch day on shared state: fresh scores, office changes and earlier assignments decide who gets what.

Where :mod:`freightdesk.plans.assignment` trusts the flags stored with the
reps, these queries recompute them, and take the assignment log as the record
of which loads are gone and who was served last.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions import times
from freightdesk.functions.scores import meets_bar, truncated_pct
from freightdesk.operators import assignment
from freightdesk.operators.ranking import with_global_row_number
from freightdesk.plans.assignment import AssignmentRun
from freightdesk.plans.common import Scoring, Tables, scoring_for
from freightdesk.settings import DEFAULT, JobSettings

CURRENT_REP_COLUMNS = (
    "user_id", "email", "manager_email", "days", "in_office", "last_used",
    "load_counter", "track_counter", "ontime_counter", "qualified",
)


def merged_reps(refreshed: DataFrame, tables: Tables, as_of: dt.datetime) -> DataFrame:
    """One row per key in reps or toggles: ``CURRENT_REP_COLUMNS`` and ``bad_stamp`` for an unreadable stored stamp.

    ``refreshed`` are the reps as the metrics run at ``as_of`` left them.  Toggles
    and the log are reduced to one row per key before they meet the reps.
    """
    after_reset = F.when(F.col("ts") > as_of, F.struct("ts", "event_id", "toggle"))
    posted = tables.toggles.groupBy("user_id").agg(F.max(after_reset).alias("command"))
    served = tables.assignment_log.groupBy("user_id").agg(F.max("assigned_at").alias("served"))
    merged = refreshed.join(posted, "user_id", "full").join(served, "user_id", "left")
    reset = F.coalesce("in_office", F.lit("no"))
    return merged.withColumns({
        "in_office": F.when(F.col("command").isNotNull(), F.col("command.toggle")).otherwise(reset),
        "last_used": F.greatest(times.iso_instant(F.col("last_used")), "served"),
        "bad_stamp": times.malformed_stamp(F.col("last_used")),
    }).select(*CURRENT_REP_COLUMNS, "bad_stamp")


class DispatchCycle(AssignmentRun):
    """An assignment run over the loads not yet in the log and the reps who qualify now."""

    @cached_property
    def merged_reps(self) -> DataFrame:
        return merged_reps(Scoring(self.tables, self.settings).refreshed, self.tables, self.settings.as_of)

    @cached_property
    def _pool(self) -> tuple[DataFrame, int]:
        handed_out = self.tables.assignment_log.select(F.col("load_id").alias("id"))
        return assignment.ranked_pool(self.tables.movements.join(handed_out, "id", "left_anti"), self.settings.pool_id)

    @cached_property
    def _reps(self) -> tuple[DataFrame, int]:
        eligible = self.merged_reps.where(F.col("qualified") & (F.col("in_office") == "yes") & ~F.col("bad_stamp"))
        return with_global_row_number(
            eligible.select("user_id", "last_used"), [F.col("last_used").asc_nulls_first(), F.col("user_id").asc()], "rep_rank"
        )


def current_reps(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The rep table as all jobs leave it: fresh metrics, office reset, later toggles and assignment stamps."""
    scoring = scoring_for(spark, tables_dir, settings)
    return merged_reps(scoring.refreshed, scoring.tables, settings.as_of).select(*CURRENT_REP_COLUMNS)


def scorecard_of(reps: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """The scorecard of ``reps`` (``CURRENT_REP_COLUMNS``): whole percentages and the check, no contact data."""
    loads, tracked, on_time = F.col("load_counter"), F.col("track_counter"), F.col("ontime_counter")
    bar = meets_bar(loads, tracked, on_time, settings.min_tracking_pct, settings.min_ontime_pct)
    return reps.select(
        "user_id", "in_office", "last_used", "load_counter", "track_counter", "ontime_counter", "qualified",
        truncated_pct(tracked, loads).alias("tracking"), truncated_pct(on_time, loads).alias("ontime"),
        F.coalesce(bar, F.lit(False)).alias("check"),
    )


def published_scorecard(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The scorecard page with fresh scores, office flags and last assignments."""
    return scorecard_of(current_reps(spark, tables_dir, settings), settings)


def dispatch_cycle(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Loads still waiting, offered to the reps who qualify now, least recently served first."""
    return DispatchCycle(Tables(spark, tables_dir), settings).once
