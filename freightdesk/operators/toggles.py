"""Office-flag commands: latest-wins merge and late-arrival detection.

A command's place in time is its ``ts``; ties go to the greater ``event_id``.
Taking ``max(struct(ts, event_id, toggle))`` per key gives the winner with a
plain aggregate that combines map-side, so a key with a third of all commands
is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_commands(toggles: DataFrame) -> DataFrame:
    """Replayed commands (same event_id) collapse to one.

    A replay repeats the whole row, so a plain distinct is exact and plans as
    a hash aggregate.
    """
    return toggles.distinct()


def winning_toggles(toggles: DataFrame) -> DataFrame:
    """Per key: the value of the latest command (greatest ts, then event_id).

    The value is kept as posted, NULL included.  Columns: user_id, toggle, ts,
    event_id.
    """
    latest = toggles.groupBy("user_id").agg(F.max(F.struct("ts", "event_id", "toggle")).alias("w"))
    return latest.select("user_id", "w.toggle", "w.ts", "w.event_id")


def apply_toggles(reps_raw: DataFrame, toggles: DataFrame) -> DataFrame:
    """Rep office flags after the commands; unknown keys become bare reps.

    Columns: user_id, in_office, is_new.
    """
    return merge_flags(reps_raw, winning_toggles(distinct_commands(toggles)))


def merge_flags(reps_raw: DataFrame, winning: DataFrame) -> DataFrame:
    """Stored reps with each key's winning command applied (user_id, toggle)."""
    winners = winning.select(F.col("user_id").alias("t_user"), "toggle")
    stored = reps_raw.select(F.col("user_id").alias("r_user"), "in_office")
    merged = stored.join(winners, stored["r_user"] == winners["t_user"], "full")
    return merged.select(
        F.coalesce("r_user", "t_user").alias("user_id"),
        F.when(F.col("t_user").isNotNull(), F.col("toggle")).otherwise(F.col("in_office")).alias("in_office"),
        F.col("r_user").isNull().alias("is_new"),
    )


def late_commands(toggles: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Commands that landed after a newer command for the same key.

    For each command, ``newer_ts`` is the greatest ts among earlier-landed
    commands (smaller event_id) of the same key, when that is later than its
    own ts.  This is a running maximum per key.  To keep a very hot key from
    landing in one task, commands are split into event-id ranges of
    ``bucket_width``: the running maximum inside a range is a window over
    (key, range), and the maximum of all earlier ranges comes from a small
    per-(key, range) aggregate.
    """
    cmds = distinct_commands(toggles).select(
        "event_id", "user_id", "ts", F.call_function("div", F.col("event_id"), F.lit(bucket_width)).alias("bucket")
    )
    within = Window.partitionBy("user_id", "bucket").orderBy("event_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cmds = cmds.withColumn("prior_in_bucket", F.max("ts").over(within))
    per_bucket = cmds.groupBy("user_id", "bucket").agg(F.max("ts").alias("bucket_max"))
    before = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        "user_id", "bucket", F.max("bucket_max").over(before).alias("prior_buckets")
    )
    joined = cmds.join(prefix, ["user_id", "bucket"], "left")
    newer = F.greatest("prior_in_bucket", "prior_buckets")
    return joined.where(newer > F.col("ts")).select(
        "event_id",
        "user_id",
        "ts",
        newer.alias("newer_ts"),
        F.call_function("div", F.unix_micros(newer) - F.unix_micros("ts"), F.lit(1_000_000)).alias("lag_seconds"),
    )
