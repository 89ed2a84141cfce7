"""Management and trend reports built on the metrics run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.functions import times
from freightdesk.functions.scores import stored_flag, truncated_pct
from freightdesk.operators import positions
from freightdesk.operators.delivery import lateness_band
from freightdesk.operators.toggles import distinct_commands, winning_toggles
from freightdesk.plans.common import scoring_for
from freightdesk.plans.metrics import metrics_backfill
from freightdesk.settings import DEFAULT, JobSettings


def manager_rollup(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per manager: reps, qualified reps and pooled scored-load counters."""
    refreshed = scoring_for(spark, tables_dir, settings).refreshed
    per_manager = refreshed.groupBy("manager_email").agg(
        F.count(F.lit(1)).alias("reps"),
        F.count_if(F.col("qualified")).alias("qualified_reps"),
        F.sum("load_counter").alias("loads"),
        F.sum("track_counter").alias("tracked"),
        F.sum("ontime_counter").alias("on_time"),
    )
    return per_manager.select(
        "*",
        truncated_pct(F.col("tracked"), F.col("loads")).alias("tracking_pct"),
        truncated_pct(F.col("on_time"), F.col("loads")).alias("ontime_pct"),
    )


def lateness_buckets(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per rep: scored loads by lateness band around the grace period."""
    scored = scoring_for(spark, tables_dir, settings).scored
    band = lateness_band(times.micros_between(F.col("arrival"), F.col("appointment")))
    return scored.groupBy("user_id", band.alias("band")).agg(F.count(F.lit(1)).alias("loads"))


def rolling_ontime_7d(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2024, 1, 1),
    last_day: dt.date = dt.date(2024, 1, 31),
    settings: JobSettings = DEFAULT,
) -> DataFrame:
    """Per rep and day: deliveries and on-time deliveries over the trailing seven days.

    Only loads arriving within six days before the first report day up to
    the last one can count, and that range is applied before repeated copies
    are removed, so the shuffle carries the report range and not the whole
    history.  Loads are then counted per (rep, arrival date), which shrinks a
    hot rep to one row per day before any shuffle; each daily count
    contributes to the seven report days it falls in.
    """
    s = scoring_for(spark, tables_dir, settings)
    keys = s.tables.reps.select(F.col("user_id").alias("dispatcher_user_id"))
    reaches_report = F.to_date("arrival").between(F.lit(first_day - dt.timedelta(days=6)), F.lit(last_day))
    loads = s.facts.where(F.col("reason").isNull() & reaches_report).join(keys, "dispatcher_user_id", "left_semi")
    daily = loads.groupBy(F.col("dispatcher_user_id").alias("user_id"), F.to_date("arrival").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("on_time")).alias("o")
    )
    spread = daily.select(
        "user_id", "n", "o", F.explode(F.sequence(F.col("d"), F.date_add("d", 6))).alias("day")
    ).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    totals = spread.groupBy("user_id", "day").agg(F.sum("n").alias("loads"), F.sum("o").alias("on_time"))
    return totals.where(F.col("loads") > 0).select(
        "user_id", "day", "loads", "on_time", truncated_pct(F.col("on_time"), F.col("loads")).alias("ontime_pct")
    )


def qualification_changes(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Reps whose qualification in this run differs from the stored flag."""
    s = scoring_for(spark, tables_dir, settings)
    stored = s.tables.reps.select(
        "user_id", stored_flag(F.col("qualified")).alias("stored"),
        F.col("load_counter").alias("stored_load_counter"),
    )
    fresh = s.refreshed.select("user_id", "qualified", "load_counter")
    joined = stored.join(fresh, "user_id", "inner")
    return joined.where(~F.coalesce(F.col("stored") == F.col("qualified"), F.lit(False))).select(
        "user_id",
        "stored",
        "qualified",
        F.when(F.col("qualified"), F.lit("gained")).otherwise(F.lit("lost")).alias("change"),
        "stored_load_counter",
        "load_counter",
    )


def weekly_delivery_trend(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Company-wide weekly scorable deliveries with on-time and tracked shares."""
    s = scoring_for(spark, tables_dir, settings)
    loads = s.facts.where(F.col("reason").isNull()).select("id", "arrival", "on_time")
    with_pos = positions.attach_positions(loads, s.tables.callins)
    weekly = with_pos.groupBy(F.to_date(F.date_trunc("week", "arrival")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("on_time")).alias("on_time"),
        F.count_if(F.col("tracked")).alias("tracked"),
    )
    return weekly.select(
        "*",
        truncated_pct(F.col("on_time"), F.col("loads")).alias("ontime_pct"),
        truncated_pct(F.col("tracked"), F.col("loads")).alias("tracked_pct"),
    )


def rep_ontime_rank(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Reps with scored loads ranked by on-time rate, then tracking rate.

    Truncated percentages take at most 101 x 101 value pairs, so ranks are
    computed over that bounded table of pairs (one small task) and joined
    back; no step puts all reps into one task.
    """
    refreshed = scoring_for(spark, tables_dir, settings).refreshed.where(F.col("load_counter") > 0)
    rated = refreshed.select(
        "user_id",
        truncated_pct(F.col("ontime_counter"), F.col("load_counter")).alias("ontime"),
        truncated_pct(F.col("track_counter"), F.col("load_counter")).alias("tracking"),
    )
    pairs = rated.groupBy("ontime", "tracking").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.orderBy(F.col("ontime").desc(), F.col("tracking").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everyone = Window.partitionBy(F.lit(1))
    ranked_pairs = pairs.select(
        "ontime",
        "tracking",
        (F.coalesce(F.sum("n").over(ahead), F.lit(0)) + 1).cast("bigint").alias("rank"),
        F.sum("n").over(everyone).cast("bigint").alias("reps_ranked"),
    )
    return rated.join(F.broadcast(ranked_pairs), ["ontime", "tracking"], "left").select(
        "user_id", "ontime", "tracking", "rank", "reps_ranked"
    )


def rep_snapshot_upsert(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The stored rep table merged with refreshed records and bare reps from toggles.

    Stored keys take their refreshed record whole; a toggle key unknown to
    the table is inserted as a bare rep whose only attribute is its latest
    office flag.
    """
    s = scoring_for(spark, tables_dir, settings)
    refreshed = s.refreshed
    winners = winning_toggles(distinct_commands(s.tables.toggles)).select("user_id", "toggle")
    new_keys = winners.join(s.tables.reps.select("user_id"), "user_id", "left_anti")
    bare = new_keys.select(
        "user_id",
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("manager_email"),
        F.lit(None).cast("array<string>").alias("days"),
        F.col("toggle").alias("in_office"),
        F.lit(None).cast("string").alias("last_used"),
        F.lit(None).cast("bigint").alias("load_counter"),
        F.lit(None).cast("bigint").alias("track_counter"),
        F.lit(None).cast("bigint").alias("ontime_counter"),
        F.lit(None).cast("array<string>").alias("movements"),
        F.lit(None).cast("boolean").alias("qualified"),
    )
    return refreshed.unionByName(bare)


def qualification_streaks(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2024, 1, 3),
    last_day: dt.date = dt.date(2024, 1, 31),
    settings: JobSettings = DEFAULT,
) -> DataFrame:
    """Per rep over a range of run days: days qualified, longest and current qualified streak.

    Built on the daily qualification history.  Streaks are gaps-and-islands
    over each rep's days: the day index minus the running count of qualified
    days is constant along a streak.  Each rep contributes one row per run
    day, so every window holds a bounded number of rows.
    """
    history = metrics_backfill(spark, tables_dir, first_day, last_day, settings).select(
        "user_id", "as_of_date", "qualified"
    )
    day_index = F.datediff("as_of_date", F.lit(first_day))
    by_day = Window.partitionBy("user_id").orderBy("as_of_date")
    qualified_days = history.where(F.col("qualified")).withColumn(
        "island", day_index - F.row_number().over(by_day)
    )
    islands = qualified_days.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("as_of_date").alias("ends")
    )
    per_rep = islands.groupBy("user_id").agg(
        F.sum("length").alias("qualified_days"),
        F.max("length").alias("longest_streak"),
        F.max(F.when(F.col("ends") == F.lit(last_day), F.col("length"))).alias("current_streak"),
    )
    zero = F.lit(0).cast("bigint")
    return history.select("user_id").distinct().join(per_rep, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("qualified_days").cast("bigint"), zero).alias("qualified_days"),
        F.coalesce(F.col("longest_streak").cast("bigint"), zero).alias("longest_streak"),
        F.coalesce(F.col("current_streak").cast("bigint"), zero).alias("current_streak"),
    )


def ontime_by_equipment(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Scored loads per trailer type: how many, on-time and tracked shares.

    The trailer type is a pass-through field of the load document; the
    scored loads (at most the per-rep cap) pick it up with a semi-join-reduced
    lookup on the load id.
    """
    s = scoring_for(spark, tables_dir, settings)
    scored = s.scored_positions.select("id", "on_time", "tracked")
    kinds = (
        s.tables.movements.select("id", "equipment")
        .join(scored.select("id"), "id", "left_semi")
        .distinct()
    )
    per_kind = scored.join(kinds, "id", "left").groupBy("equipment").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("on_time")).alias("on_time"),
        F.count_if(F.col("tracked")).alias("tracked"),
    )
    return per_kind.select(
        "*",
        truncated_pct(F.col("on_time"), F.col("loads")).alias("ontime_pct"),
        truncated_pct(F.col("tracked"), F.col("loads")).alias("tracked_pct"),
    )


def rep_weekly_scorecard_history(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2024, 1, 3),
    last_day: dt.date = dt.date(2024, 1, 31),
    settings: JobSettings = DEFAULT,
) -> DataFrame:
    """Per rep and week (from Monday): days qualified, and percentages with their change, to see who is slipping.

    Each day of the qualification history already covers the whole lookback,
    so a week shows the counters of its last day.
    """
    history = metrics_backfill(spark, tables_dir, first_day, last_day, settings)
    counters = ["load_counter", "track_counter", "ontime_counter"]
    weekly = history.groupBy("user_id", F.trunc("as_of_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("qualified").alias("qualified_days"),
        *[F.max_by(c, "as_of_date").alias(c) for c in counters],
    ).withColumns({
        "tracking": truncated_pct(F.col("track_counter"), F.col("load_counter")),
        "ontime": truncated_pct(F.col("ontime_counter"), F.col("load_counter")),
    })
    by_week = Window.partitionBy("user_id").orderBy("week_start")
    return weekly.withColumns({f"{c}_change": F.col(c) - F.lag(c).over(by_week) for c in ("tracking", "ontime")})
