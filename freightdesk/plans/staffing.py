"""Who could take loads, moment by moment, and whether that was enough for the pool."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.plans.common import Scoring, scoring_for
from freightdesk.plans.log_audits import qualified_at, run_before
from freightdesk.plans.monitoring import pool_dwell_time
from freightdesk.settings import DEFAULT, JobSettings

HOUR = dt.timedelta(hours=1)


def with_neighbour(events: DataFrame, value: str, name: str, ahead: bool = False) -> DataFrame:
    """``events`` (user_id, at, ...) with ``value`` of the same rep's event before, or after, as ``name``.

    Neighbours are sought hour by hour; only the first and last event of each
    hour look further, so a busy rep's events are split over tasks.  ``value``
    must not be null.
    """
    hourly = events.withColumn("_hour", F.date_trunc("hour", "at"))
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    edges = hourly.groupBy("user_id", "_hour").agg(edge(value, "at").alias("_edge"))
    beyond = edges.select("user_id", "_hour", step("_edge").over(Window.partitionBy("user_id").orderBy("_hour")).alias("_beyond"))
    near = hourly.withColumn("_near", step(value).over(Window.partitionBy("user_id", "_hour").orderBy("at")))
    return near.join(beyond, ["user_id", "_hour"]).select(*events.columns, F.coalesce("_near", "_beyond").alias(name))


def state_history(scoring: Scoring) -> DataFrame:
    """Each rep's periods without a change of qualification or office flag over the lookback before ``as_of``."""
    settings, tables = scoring.settings, scoring.tables
    runs = [settings.as_of - dt.timedelta(days=n) for n in range(settings.lookback_days, 0, -1)]
    daily = tables.reps.select("user_id", "days", F.explode(F.array(*map(F.lit, runs))).alias("run_at"))
    qualified = qualified_at(scoring, daily.select("user_id", "run_at"))
    works = F.coalesce(F.array_contains("days", F.date_format("run_at", "EEEE")), F.lit(False))
    resets = daily.select("user_id", F.col("run_at").alias("at"), "run_at", F.when(works, "yes").otherwise("no").alias("in_office"))
    posted = tables.toggles.where((F.col("ts") > F.lit(runs[0])) & (F.col("ts") < F.lit(settings.as_of)))
    commands = (
        posted.groupBy("user_id", F.col("ts").alias("at")).agg(F.max(F.struct("event_id", "toggle")).alias("last"))
        .select("user_id", "at", run_before(F.col("at"), settings).alias("run_at"), F.col("last.toggle").alias("in_office"))
        .where("at > run_at")  # a command posted at the very moment of a reset is replaced by it
        .join(tables.reps.select("user_id"), "user_id", "left_semi")
    )
    events = resets.unionByName(commands).join(qualified, ["user_id", "run_at"], "left").select(
        "user_id", "at", F.struct(F.coalesce("qualified", F.lit(False)).alias("qualified"), "in_office").alias("state")
    )
    changes = with_neighbour(events, "state", "before").where(~F.col("before").eqNullSafe(F.col("state"))).drop("before")
    qualified, in_office = F.col("state.qualified"), F.col("state.in_office")
    return with_neighbour(changes, "at", "next", ahead=True).select(
        "user_id", F.col("at").alias("valid_from"), F.coalesce("next", F.lit(settings.as_of)).alias("valid_to"),
        qualified.alias("qualified"), in_office.alias("in_office"),
        F.coalesce(qualified & (in_office == "yes"), F.lit(False)).alias("eligible"),
    )


def rep_state_history(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Timeline of each rep's qualification and office flag over the two weeks before ``as_of``."""
    return state_history(scoring_for(spark, tables_dir, settings))


def _next_hour(at: Column) -> Column:
    """The first full hour at or after ``at``."""
    floor = F.date_trunc("hour", at)
    return F.when(at == floor, at).otherwise(floor + F.lit(HOUR))


def hourly_pool_staffing(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT, days: int = 10) -> DataFrame:
    """For every full hour: loads waiting, newly listed and handed out, and reps who could have taken one.

    Starts at midnight ``days`` days before ``as_of``.  Every load and every
    period adds one at its first full hour and takes it away at the hour after
    its last; the sums are running totals over one row per hour.
    """
    first = (settings.as_of - dt.timedelta(days=days)).replace(hour=0, minute=0, second=0, microsecond=0)
    last = settings.as_of - HOUR
    loads = pool_dwell_time(spark, tables_dir, settings)
    listed, handed_out = _next_hour(F.col("first_listed")), _next_hour(F.col("assigned_at"))
    waits = F.coalesce(handed_out > listed, F.lit(True))
    reps = rep_state_history(spark, tables_dir, settings).where("eligible")

    def steps(rows: DataFrame, hour: Column, **counts: int) -> DataFrame:
        names = ("waiting", "listed", "assigned", "available_reps")
        return rows.select(hour.alias("hour"), *[F.lit(counts.get(n, 0)).cast("long").alias(n) for n in names])

    every_hour = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(HOUR))).alias("hour"))
    changes = [
        steps(every_hour, F.col("hour")),
        steps(loads.where(waits), listed, waiting=1),
        steps(loads.where(waits & F.col("assigned_at").isNotNull()), handed_out, waiting=-1),
        steps(loads, F.date_trunc("hour", "first_listed"), listed=1),
        steps(loads.where("assigned_at is not null"), F.date_trunc("hour", "assigned_at"), assigned=1),
        steps(reps, _next_hour(F.col("valid_from")), available_reps=1),
        steps(reps, _next_hour(F.col("valid_to")), available_reps=-1),
    ]
    summed = functools.reduce(DataFrame.unionByName, changes)
    per_hour = summed.groupBy("hour").agg(*[F.sum(c).alias(c) for c in summed.columns[1:]])
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per hour
    totals = per_hour.select(
        "hour", F.sum("waiting").over(so_far).alias("waiting"), "listed", "assigned", F.sum("available_reps").over(so_far).alias("available_reps")
    )
    return totals.where(F.col("hour").between(F.lit(first), F.lit(last)))
