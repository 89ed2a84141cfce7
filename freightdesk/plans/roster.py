"""Rep roster jobs: typed reads, schedules, eligibility, office flags, scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions import times
from freightdesk.functions.scores import meets_bar, passes_check, stored_flag, truncated_pct
from freightdesk.operators import roster, toggles
from freightdesk.operators.assignment import ranked_reps
from freightdesk.plans.common import Tables
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources.reps import typed_reps

REDACTED_COLUMNS = ("email", "manager_email", "days", "movements")


def read_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole rep table with typed fields (malformed stamps read as NULL)."""
    return typed_reps(Tables(spark, tables_dir).reps)


def rep_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rep's key, working days (missing as ``[]``) and office flag."""
    return roster.rep_schedule(Tables(spark, tables_dir).reps)


def reps_for_weekday(spark: SparkSession, tables_dir: str, weekday: str = "Wednesday") -> DataFrame:
    """Reps who work on ``weekday`` (exact full English name)."""
    return roster.reps_for_weekday(Tables(spark, tables_dir).reps, weekday)


def weekday_roster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reps working each weekday and how many of them are stored as qualified."""
    return roster.weekday_coverage(Tables(spark, tables_dir).reps)


def eligible_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reps who may receive loads: stored qualified and in the office."""
    return roster.eligible_reps(Tables(spark, tables_dir).reps).select(
        "user_id", "email", "manager_email", "last_used"
    )


def rank_reps_lru(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible reps in least-recently-used order, numbered ``rep_rank``."""
    ranked, _ = ranked_reps(Tables(spark, tables_dir).reps)
    return ranked.select("user_id", "rep_rank", "last_used")


def daily_office_reset(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Office flag from each rep's schedule for the weekday of ``as_of``."""
    return roster.daily_office_reset(Tables(spark, tables_dir).reps, settings.weekday)


def apply_toggles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep office flags after the posted commands; unknown keys become bare reps."""
    t = Tables(spark, tables_dir)
    return toggles.apply_toggles(t.reps, t.toggles)


def office_flag_state(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Effective office flag: the daily reset, overridden by later toggles."""
    t = Tables(spark, tables_dir)
    reset = roster.daily_office_reset(t.reps, settings.weekday).select(
        "user_id", F.col("in_office").alias("reset_value")
    )
    later = toggles.winning_toggles(
        toggles.distinct_commands(t.toggles).where(F.col("ts") > F.lit(settings.as_of))
    ).select("user_id", "toggle", F.lit(True).alias("_has"))
    joined = reset.join(later, "user_id", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(
        "user_id",
        "reset_value",
        F.when(has, F.col("toggle")).otherwise(F.col("reset_value")).alias("in_office"),
        F.when(has, F.lit("toggle")).otherwise(F.lit("reset")).alias("source"),
    )


def toggle_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily command counts per target key, valid yes/no versus unusable values."""
    t = Tables(spark, tables_dir)
    cmds = toggles.distinct_commands(t.toggles)
    valid = F.coalesce(F.col("toggle").isin("yes", "no"), F.lit(False))
    daily = cmds.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("invalid"),
        F.max(F.struct("ts", "event_id", "toggle")).alias("w"),
    )
    keys = t.reps.select("user_id", F.lit(True).alias("_known"))
    return daily.join(keys, "user_id", "left").select(
        "user_id",
        "day",
        "commands",
        "valid",
        "invalid",
        F.col("w.toggle").alias("last_value"),
        F.coalesce("_known", F.lit(False)).alias("known"),
    )


def late_toggle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands that landed after a newer command for the same key."""
    return toggles.late_commands(Tables(spark, tables_dir).toggles)


def redacted_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rep table without contact, schedule and load-list fields."""
    return Tables(spark, tables_dir).reps.drop(*REDACTED_COLUMNS)


def scorecard_of(reps_raw: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Stored counters as truncated percentages with a pass flag, redacted.

    Nothing is recomputed from loads; ``check`` ignores the stored flag and the
    office flag.
    """
    tracking = truncated_pct(F.col("track_counter"), F.col("load_counter"))
    ontime = truncated_pct(F.col("ontime_counter"), F.col("load_counter"))
    return reps_raw.select(
        "user_id",
        "in_office",
        times.iso_instant(F.col("last_used")).alias("last_used"),
        "load_counter",
        "track_counter",
        "ontime_counter",
        stored_flag(F.col("qualified")).alias("qualified"),
        tracking.alias("tracking"),
        ontime.alias("ontime"),
        passes_check(tracking, ontime, settings.min_tracking_pct, settings.min_ontime_pct).alias("check"),
    )


def scorecard(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per-rep scorecard from the stored rep table."""
    return scorecard_of(Tables(spark, tables_dir).reps, settings)


def stored_qualification_audit(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Stored qualified flags compared with what the stored counters imply."""
    reps = Tables(spark, tables_dir).reps.where(F.col("load_counter").isNotNull())
    loads, tracked, on_time = F.col("load_counter"), F.col("track_counter"), F.col("ontime_counter")
    implied = meets_bar(loads, tracked, on_time, settings.min_tracking_pct, settings.min_ontime_pct)
    check = passes_check(
        truncated_pct(tracked, loads), truncated_pct(on_time, loads), settings.min_tracking_pct, settings.min_ontime_pct
    )
    stored = stored_flag(F.col("qualified"))
    return reps.select(
        "user_id",
        stored.alias("stored"),
        implied.alias("implied"),
        check.alias("check"),
        F.coalesce(stored != implied, F.lit(True)).alias("mismatch"),
    )
