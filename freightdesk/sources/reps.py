"""The rep store: typed reads and quarantine of unreadable stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.functions import times
from freightdesk.functions.scores import stored_flag


def typed_reps(raw: DataFrame) -> DataFrame:
    """The rep table with typed fields.

    ``days`` NULL becomes ``[]`` (order and repeats kept); ``last_used`` is
    parsed as a UTC instant and ``never_used`` marks NULL or empty stamps (a
    malformed stamp is NULL with ``never_used`` false); ``qualified`` becomes
    a boolean from the stored 'true'/'false' text.  Strings keep their case
    and spaces.
    """
    return raw.select(
        "user_id",
        "email",
        "manager_email",
        F.coalesce(F.col("days"), F.array().cast("array<string>")).alias("days"),
        "in_office",
        times.iso_instant(F.col("last_used")).alias("last_used"),
        times.never_used(F.col("last_used")).alias("never_used"),
        "load_counter",
        "track_counter",
        "ontime_counter",
        "movements",
        stored_flag(F.col("qualified")).alias("qualified"),
    )


def rep_rejects(raw: DataFrame) -> DataFrame:
    """Reps whose ``last_used`` text is present but not a valid ISO instant."""
    return raw.where(times.malformed_stamp(F.col("last_used"))).select(
        F.lit("reps").alias("source"),
        F.col("user_id").alias("record_key"),
        F.lit("bad_last_used").alias("reason"),
        F.col("last_used").alias("raw"),
    )
