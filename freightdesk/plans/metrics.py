"""The daily metrics job and the steps it is made of.

The job rescores every rep on the deliveries of the trailing window: it picks
each delivered load's final stop, parses appointment and arrival, flags
on-time arrivals (within the grace after the appointment), keeps each rep's
latest loads up to the cap, attaches the last reported position to decide
tracking, counts, and applies the qualification bar.  It also resets office
flags from the weekday schedule and publishes a digest of qualified reps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions import messages
from freightdesk.functions.scores import meets_bar
from freightdesk.operators import delivery, positions, stops
from freightdesk.plans.common import Scoring, Tables, scoring_for
from freightdesk.settings import DEFAULT, JobSettings


def delivered_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loads with status exactly 'D', every stored column kept."""
    movements = Tables(spark, tables_dir).movements
    return delivery.delivered_loads(movements).dropDuplicates(["id"])


def final_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load's delivery stop: last stop whose number equals the stop count."""
    movements = Tables(spark, tables_dir).movements
    return stops.final_stops(movements.select("id", "stops")).distinct()


def stop_times_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop's three times parsed to instants, each marked ok/absent/invalid."""
    movements = Tables(spark, tables_dir).movements
    return stops.parsed_stop_times(movements.select("id", "stops").distinct())


def delivery_facts(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per delivered load: parsed appointment and arrival, flags, or a reject reason."""
    return scoring_for(spark, tables_dir, settings).facts


def loads_in_window(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Scorable delivered loads arriving strictly after the lookback cutoff."""
    return scoring_for(spark, tables_dir, settings).window_loads.select(
        "id", "dispatcher_user_id", "appointment", "arrival", "on_time"
    )


def latest_loads_per_rep(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The scored loads: each rep's in-window deliveries, latest first, up to the cap."""
    return scoring_for(spark, tables_dir, settings).scored.select("user_id", "id", "rank", "arrival", "on_time")


def last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load with reports: last latitude, last longitude and the tracked flag."""
    callins = Tables(spark, tables_dir).callins
    return positions.last_positions(callins).select("movement_id", "reports", "latitude", "longitude", "tracked")


def loads_with_positions(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Each scored load with its last position; no call-ins means untracked."""
    return scoring_for(spark, tables_dir, settings).scored_positions.select(
        "user_id", "id", "on_time", "latitude", "longitude", "tracked"
    )


def reps_with_loads(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Every rep joined to its scored loads; reps without one keep a single empty row."""
    s = scoring_for(spark, tables_dir, settings)
    loads = s.scored.select("user_id", "id", "rank", "arrival")
    return s.tables.reps.select("user_id").join(loads, "user_id", "left")


def qualified_reps(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Which reps qualify today, with the three counters behind the decision."""
    return scoring_for(spark, tables_dir, settings).refreshed.select(
        "user_id", "load_counter", "track_counter", "ontime_counter", "qualified"
    )


def refresh_metrics(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The refreshed rep snapshot: new counters, load ids, qualification and office flag."""
    return scoring_for(spark, tables_dir, settings).refreshed


def digest_message(refreshed: DataFrame, settings: JobSettings) -> DataFrame:
    """Exactly one digest row listing the qualified reps (sorted), even if none.

    The list is the one output that gathers many reps into a single row; it
    is built with a map-side partial aggregate and holds only rep keys.
    """
    day_text = F.lit(settings.as_of.date().isoformat())
    listed = refreshed.where(F.col("qualified")).agg(
        F.array_sort(F.collect_list("user_id")).alias("user_list")
    )
    return listed.select(
        messages.message_id(F.lit(messages.DIGEST), day_text).alias("message_id"),
        F.lit(messages.DIGEST).alias("kind"),
        F.array(*[F.lit(a) for a in settings.digest_recipients]).cast("array<string>").alias("to_addresses"),
        messages.digest_subject(day_text).alias("subject"),
        messages.digest_body(F.col("user_list"), day_text).alias("body"),
        "user_list",
    )


def qualified_digest(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """The morning digest message listing the reps who qualified in this run."""
    return digest_message(scoring_for(spark, tables_dir, settings).refreshed, settings)


def metrics_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2024, 1, 3),
    last_day: dt.date = dt.date(2024, 1, 31),
    settings: JobSettings = DEFAULT,
) -> DataFrame:
    """Qualification history: the metrics recomputed independently for each day.

    The window has no upper bound, so for any run day the in-window loads of
    a rep are a prefix of that rep's loads in (arrival desc, id) order, and
    the day's scored loads are the rep's overall top ``k`` whose arrival is
    after the day's cutoff.  The cap therefore runs once (a partial top-k
    ahead of the shuffle), and only those at most ``k`` rows per rep are
    paired with the run days and counted per (day, rep).  Every day's result
    equals an independent run of the daily job.
    """
    s = scoring_for(spark, tables_dir, settings)
    ndays = (last_day - first_day).days + 1
    days = [first_day + dt.timedelta(days=i) for i in range(ndays)]
    scorable = s.facts_with_copies.where(F.col("reason").isNull() & (F.col("arrival") > settings.for_day(first_day).cutoff))
    top = delivery.latest_loads_per_rep(scorable, s.tables.reps, settings.max_loads_per_rep)
    with_tracking = positions.attach_positions(top, s.tables.callins)
    run_days = F.array(
        *[F.struct(F.lit(d).alias("as_of_date"), F.lit(settings.for_day(d).cutoff).alias("cutoff")) for d in days]
    )
    paired = with_tracking.select(
        "user_id", "on_time", "tracked",
        F.explode(F.filter(run_days, lambda r: F.col("arrival") > r["cutoff"])).alias("run"),
    )
    counted = paired.groupBy(F.col("run.as_of_date").alias("as_of_date"), "user_id").agg(
        F.count(F.lit(1)).alias("load_counter"),
        F.count_if(F.col("tracked")).alias("track_counter"),
        F.count_if(F.col("on_time")).alias("ontime_counter"),
    )
    grid = s.tables.reps.select("user_id", F.explode(F.array(*[F.lit(d) for d in days])).alias("as_of_date"))
    full = grid.join(counted, ["as_of_date", "user_id"], "left")
    zero = F.lit(0).cast("bigint")
    loads = F.coalesce("load_counter", zero)
    tracked_n = F.coalesce("track_counter", zero)
    on_time_n = F.coalesce("ontime_counter", zero)
    return full.select(
        "as_of_date",
        "user_id",
        loads.alias("load_counter"),
        tracked_n.alias("track_counter"),
        on_time_n.alias("ontime_counter"),
        meets_bar(loads, tracked_n, on_time_n, settings.min_tracking_pct, settings.min_ontime_pct).alias("qualified"),
    )
