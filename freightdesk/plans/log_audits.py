"""Audits of past assignments: did they reach the load documents, and were the reps eligible at the time?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.functions.scores import meets_bar
from freightdesk.operators import delivery, positions
from freightdesk.plans.common import Scoring, Tables
from freightdesk.settings import DEFAULT, JobSettings


def assignment_reconciliation(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per logged load: how often it was handed out, and whether its document names the latest rep.

    ``state`` is 'missing' (no document), 'applied', 'lost' (still in the pool) or 'overridden'.
    """
    tables = Tables(spark, tables_dir)
    latest = F.max(F.struct("assigned_at", "assignment_id", "user_id"))
    logged = tables.assignment_log.distinct().groupBy(F.col("load_id").alias("id")).agg(
        F.count(F.lit(1)).alias("handouts"), F.count_distinct("user_id").alias("reps"), latest.alias("latest")
    )
    documents = tables.movements.select(
        "id", F.col("dispatcher_user_id").alias("stored_dispatcher"), F.col("status").alias("stored_status"), F.lit(True).alias("found")
    ).join(logged.select("id"), "id", "left_semi").distinct()
    state = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("stored_dispatcher") == F.col("latest.user_id"), "applied")
        .when(F.col("stored_dispatcher") == settings.pool_id, "lost")
        .otherwise("overridden")
    )
    return logged.join(documents, "id", "left").select(
        F.col("id").alias("load_id"), "handouts", "reps", "latest.user_id", "stored_dispatcher", "stored_status", state.alias("state")
    )


def run_before(at: Column, settings: JobSettings) -> Column:
    """The daily run at or before ``at``; runs keep the time of day of ``as_of``."""
    clock = settings.as_of.time()
    since_midnight = F.make_dt_interval(F.lit(0), F.lit(clock.hour), F.lit(clock.minute), F.lit(clock.second))
    return F.date_trunc("day", at - since_midnight) + since_midnight


def qualified_at(scoring: Scoring, runs: DataFrame) -> DataFrame:
    """The pairs of ``runs`` (user_id, run_at) that qualified on what had arrived by then.

    A load counts from the first run after its arrival until the lookback leaves
    it out, or until as many later loads as the cap have arrived.  So it adds one
    at the first of these runs and takes it away at the second, and a run's
    counters are running totals; loads are never repeated for the runs they count in.
    Loads are capped per rep and day first; a load below the cap of its own day
    is below that of every run.
    """
    settings = scoring.settings
    k, lookback = settings.max_loads_per_rep, settings.lookback_days
    day = F.make_dt_interval(F.lit(1))

    def leaves_out(run: Column) -> Column:
        return F.col("arrival") <= F.to_utc_timestamp(run - F.make_dt_interval(F.lit(lookback)), settings.cutoff_zone)

    first_run = run_before(F.timestamp_add("MICROSECOND", F.lit(-1), "arrival"), settings) + day
    arrived = scoring.facts_with_copies.where("reason is null and dispatcher_user_id is not null").select(
        F.col("dispatcher_user_id").alias("user_id"), "id", "arrival", "on_time", first_run.alias("first_run")
    )
    oldest_first = Window.partitionBy("user_id").orderBy("arrival", F.col("id").desc())  # at most k loads a day
    # The cutoff's zone moves the end of the lookback by less than a day.
    last_runs = F.sequence(*[F.col("first_run") + F.make_dt_interval(F.lit(lookback + n)) for n in (-1, 1)], day)
    outdated = F.array_min(F.filter(last_runs, leaves_out))
    counted = delivery.latest_loads(arrived, ["user_id", "first_run"], k).select(
        "user_id", "id", "on_time", "first_run", F.least(outdated, F.lead("first_run", k).over(oldest_first)).alias("end_run")
    )
    counters = ("loads", "tracked", "on_time")
    spans = positions.attach_positions(counted, scoring.tables.callins).groupBy("user_id", "first_run", "end_run").agg(
        F.count(F.lit(1)).alias("loads"), F.count_if("tracked").alias("tracked"), F.count_if("on_time").alias("on_time")
    )
    steps = spans.select("user_id", F.inline(F.array(*[
        F.struct(F.col(run).alias("run_at"), *[(F.col(c) * sign).alias(c) for c in counters]) for run, sign in (("first_run", 1), ("end_run", -1))
    ])))
    so_far = Window.partitionBy("user_id").orderBy("run_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.unionByName(runs.select("user_id", "run_at", F.lit(True).alias("asked")), allowMissingColumns=True).select(
        "user_id", "run_at", "asked", *[F.sum(c).over(so_far).alias(c) for c in counters]
    )
    bar = meets_bar(F.col("loads"), F.col("tracked"), F.col("on_time"), settings.min_tracking_pct, settings.min_ontime_pct)
    return totals.where(F.col("asked") & bar).select("user_id", "run_at", F.lit(True).alias("qualified")).distinct()


def with_latest_command(assignments: DataFrame, toggles: DataFrame, settings: JobSettings) -> DataFrame:
    """``assignments`` with ``command``, the rep's latest toggle since the run before, null without one.

    The running maximum is taken hour by hour, starting from what earlier
    hours of the same run day had, so a busy rep's day is split over tasks.
    """
    posted = toggles.select("user_id", F.col("ts").alias("at"), F.struct("ts", "event_id", "toggle").alias("posted"))
    posted = posted.withColumn("run_at", run_before(F.col("at"), settings)).where(F.col("at") > F.col("run_at"))
    events = assignments.withColumn("at", F.col("assigned_at")).unionByName(posted, allowMissingColumns=True).withColumn(
        "hour", F.date_trunc("hour", "at")
    )
    span = ["user_id", "run_at"]
    earlier_hours = Window.partitionBy(*span).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # 25 rows at most
    before = events.groupBy(*span, "hour").agg(F.max("posted").alias("last")).select(
        *span, "hour", F.max("last").over(earlier_hours).alias("before")
    )
    so_far = Window.partitionBy(*span, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # An entry without a rep matches no span and stays, without a command.
    known = events.withColumn("within", F.max("posted").over(so_far)).join(before, [*span, "hour"], "left")
    return known.where("assignment_id is not null").select(
        *assignments.columns, F.coalesce("within", "before").alias("command")
    )


def assignment_eligibility_audit(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Each past assignment with whether its rep was qualified and in the office at that moment."""
    scoring = Scoring(Tables(spark, tables_dir), settings)
    tables = scoring.tables
    assignments = tables.assignment_log.distinct().withColumn("run_at", run_before(F.col("assigned_at"), settings))
    stored = tables.reps.select("user_id", "days", F.lit(True).alias("known"))
    judged = (
        with_latest_command(assignments, tables.toggles, settings)
        .join(stored, "user_id", "left")
        .join(qualified_at(scoring, assignments.select("user_id", "run_at").distinct()), ["user_id", "run_at"], "left")
    )
    works = F.coalesce(F.array_contains("days", F.date_format("run_at", "EEEE")), F.lit(False))
    in_office = F.when(F.col("command").isNotNull(), F.col("command.toggle")).otherwise(F.when(works, "yes").otherwise("no"))
    qualified = F.coalesce(F.col("qualified") & F.col("known"), F.lit(False))
    return judged.select(
        "assignment_id", "load_id", "user_id", "assigned_at", "run_at", qualified.alias("qualified"), in_office.alias("in_office"),
        F.coalesce(qualified & (in_office == "yes"), F.lit(False)).alias("eligible"),
    )


def assignment_outcomes(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per rep, what became of the loads handed to them; a load belongs to the rep who got it last.

    Only documents and positions of logged loads are shuffled.
    """
    tables = Tables(spark, tables_dir)
    latest = F.max(F.struct("assigned_at", "assignment_id", "user_id"))
    logged = tables.assignment_log.groupBy(F.col("load_id").alias("id")).agg(latest.alias("latest")).select(
        "id", "latest.user_id", "latest.assigned_at"
    )
    documents = tables.movements.join(logged.select("id"), "id", "left_semi")
    facts = delivery.delivery_facts(documents, settings).select("id", "arrival", "on_time", "reason", F.lit(True).alias("arrived"))
    stored = documents.select("id", "status", F.lit(True).alias("found")).distinct()
    judged = positions.attach_positions(
        logged.join(stored, "id", "left").join(facts, "id", "left"), tables.callins.join(logged.select(F.col("id").alias("movement_id")), "movement_id", "left_semi")
    )
    outcome = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("status") == "V", "void")
        .when(F.col("reason").isNotNull(), "unscorable")
        .when(F.col("arrived") & (F.col("arrival") < F.col("assigned_at")), "already_delivered")
        .when(F.col("arrived"), "delivered")
        .otherwise("open")
    )
    delivered = F.col("outcome") == "delivered"
    return judged.withColumn("outcome", outcome).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loads"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("missing", "void", "unscorable", "already_delivered", "delivered", "open")],
        F.count_if(delivered & F.col("on_time")).alias("on_time"),
        F.count_if(delivered & F.col("tracked")).alias("tracked"),
    )
