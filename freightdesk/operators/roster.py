"""Rep roster operators: schedules, eligibility, office flags and toggles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.functions import times
from freightdesk.settings import WEEKDAYS


def rep_schedule(reps_raw: DataFrame) -> DataFrame:
    """Key, working days (NULL as ``[]``, order and repeats kept) and office flag."""
    return reps_raw.select(
        "user_id",
        F.coalesce(F.col("days"), F.array().cast("array<string>")).alias("days"),
        "in_office",
    )


def reps_for_weekday(reps_raw: DataFrame, weekday: str) -> DataFrame:
    """Reps whose schedule lists ``weekday`` exactly."""
    return reps_raw.where(F.coalesce(F.array_contains("days", weekday), F.lit(False))).select(
        "user_id", "email", "in_office"
    )


def eligible_reps(reps_raw: DataFrame) -> DataFrame:
    """Reps stored as qualified ('true') and in the office ('yes'), exactly."""
    return reps_raw.where((F.col("qualified") == "true") & (F.col("in_office") == "yes"))


def lru_candidates(reps_raw: DataFrame) -> DataFrame:
    """Eligible reps with a readable stamp, with the least-recently-used sort key.

    Never-used reps (NULL or empty stamp) sort first, then the oldest stamp,
    then the key.  Reps with a malformed stamp are left out (quarantined).
    """
    text = F.col("last_used")
    return eligible_reps(reps_raw).where(~times.malformed_stamp(text)).select(
        "user_id",
        "email",
        "manager_email",
        times.iso_instant(text).alias("last_used"),
        times.never_used(text).alias("never_used"),
    )


def lru_order() -> list:
    """Sort keys of the least-recently-used order (a total order: ends with the key)."""
    return [F.col("never_used").desc(), F.col("last_used").asc_nulls_first(), F.col("user_id").asc()]


def daily_office_reset(reps_raw: DataFrame, weekday: str) -> DataFrame:
    """Office flag from the schedule for ``weekday``; the stored flag as previous."""
    from freightdesk.operators.scoring import office_flag_for_day

    return reps_raw.select(
        "user_id",
        F.lit(weekday).alias("weekday"),
        F.col("in_office").alias("previous"),
        office_flag_for_day("days", weekday).alias("in_office"),
    )


def weekday_coverage(reps_raw: DataFrame) -> DataFrame:
    """Seven rows, Monday first: reps working each day and how many qualify.

    Each rep's distinct day names are exploded and aggregated map-side; the
    seven-row calendar is a fixed-size literal, so joining it is free.
    """
    per_day = (
        reps_raw.select(
            F.explode(F.array_distinct("days")).alias("weekday"),
            (F.col("qualified") == "true").alias("is_qualified"),
        )
        .where(F.col("weekday").isin(*WEEKDAYS))
        .groupBy("weekday")
        .agg(
            F.count(F.lit(1)).alias("working_reps"),
            F.count_if(F.coalesce(F.col("is_qualified"), F.lit(False))).alias("qualified_reps"),
        )
    )
    spark = reps_raw.sparkSession
    calendar = spark.createDataFrame(
        [(name, i) for i, name in enumerate(WEEKDAYS)], "weekday string, day_index int"
    )
    return (
        F.broadcast(calendar)
        .join(per_day, "weekday", "left")
        .select(
            "weekday",
            "day_index",
            F.coalesce("working_reps", F.lit(0).cast("bigint")).alias("working_reps"),
            F.coalesce("qualified_reps", F.lit(0).cast("bigint")).alias("qualified_reps"),
        )
    )
