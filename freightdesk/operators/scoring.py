"""Per-rep counters, qualification and the refreshed rep record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.functions.scores import meets_bar
from freightdesk.settings import JobSettings


def rep_counters(scored: DataFrame) -> DataFrame:
    """Per rep with scored loads: the three counters and the load ids.

    ``movements`` lists ids newest arrival first (the scored rank).  The list
    is bounded by the per-rep cap, so collecting it is safe whatever the skew.
    """
    return scored.groupBy("user_id").agg(
        F.count("id").alias("load_counter"),
        F.count_if(F.col("tracked")).alias("track_counter"),
        F.count_if(F.col("on_time")).alias("ontime_counter"),
        F.array_sort(F.collect_list(F.struct("rank", "id")))["id"].alias("movements"),
    )


def office_flag_for_day(days_col: str, weekday: str):
    """'yes' when the schedule lists ``weekday`` exactly, else 'no'."""
    return F.when(F.coalesce(F.array_contains(F.col(days_col), weekday), F.lit(False)), F.lit("yes")).otherwise(
        F.lit("no")
    )


def refreshed_reps(reps_raw: DataFrame, counters: DataFrame, settings: JobSettings) -> DataFrame:
    """Every stored rep with fresh counters, qualification and office flag.

    Reps without scored loads get zero counters, ``[]`` and qualified false.
    Stored counters and flags are ignored; contact fields, days and the
    last-used stamp are copied as stored.
    """
    joined = reps_raw.select("user_id", "email", "manager_email", "days", "last_used").join(
        counters, "user_id", "left"
    )
    loads = F.coalesce(F.col("load_counter"), F.lit(0).cast("bigint"))
    tracked = F.coalesce(F.col("track_counter"), F.lit(0).cast("bigint"))
    on_time = F.coalesce(F.col("ontime_counter"), F.lit(0).cast("bigint"))
    return joined.select(
        "user_id",
        "email",
        "manager_email",
        "days",
        office_flag_for_day("days", settings.weekday).alias("in_office"),
        "last_used",
        loads.alias("load_counter"),
        tracked.alias("track_counter"),
        on_time.alias("ontime_counter"),
        F.coalesce(F.col("movements"), F.array().cast("array<string>")).alias("movements"),
        meets_bar(loads, tracked, on_time, settings.min_tracking_pct, settings.min_ontime_pct).alias("qualified"),
    )
