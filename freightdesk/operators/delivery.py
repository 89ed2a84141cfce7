"""Scoring delivered loads: the facts behind every rep metric.

The plan for a large fact table is: push ``status = 'D'`` and the needed
columns into the Parquet scan, evaluate the final stop per row (narrow), drop
the wide columns, then remove repeated copies with one shuffle hashed on the
load id.  The parsed times are derived once per row (``computed_once``), so
the window and reject filters above them do not repeat the parsing.  The per-rep cap is a ranking window that Spark plans as a partial
top-k before the shuffle, so a dispatcher that owns a third of all loads
sends at most ``k`` rows per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightdesk.functions import times
from freightdesk.operators.columns import computed_once
from freightdesk.operators.stops import with_final_stop
from freightdesk.settings import JobSettings

DELIVERED = "D"
CAP_GROUPS = 64

NO_FINAL_STOP = "no_final_stop"
BAD_APPOINTMENT = "bad_appointment"
BAD_ARRIVAL = "bad_arrival"


def delivered_loads(movements: DataFrame) -> DataFrame:
    """Loads whose status is exactly 'D' (case-sensitive, untrimmed)."""
    return movements.where(F.col("status") == F.lit(DELIVERED))


def delivery_facts(
    movements: DataFrame, settings: JobSettings, dedupe: bool = True, with_raw: bool = False
) -> DataFrame:
    """Per delivered load: appointment, arrival, on-time and window flags, or a reason.

    Columns: id, dispatcher_user_id, appointment, arrival, on_time, in_window,
    reason, and with ``with_raw`` the final stop as JSON (``final_stop_json``).
    ``reason`` is 'no_final_stop', 'bad_appointment'
    or 'bad_arrival', tested in that order; a row with a reason has NULL
    appointment, arrival and flags.  The appointment is the late bound when
    present, else the early bound; it is chosen before parsing, so a malformed
    late bound is rejected rather than replaced.
    """
    picked = with_final_stop(
        delivered_loads(movements).select("id", "dispatcher_user_id", "status", "stops")
    )
    appointment_text = F.coalesce(F.col("sched_arrive_late"), F.col("sched_arrive_early"))
    appointment = times.stop_instant(appointment_text)
    arrival = times.stop_instant(F.col("actual_arrival"))
    reason = (
        F.when(F.col("final_position").isNull(), F.lit(NO_FINAL_STOP))
        .when(appointment.isNull(), F.lit(BAD_APPOINTMENT))
        .when(arrival.isNull(), F.lit(BAD_ARRIVAL))
    )
    final_json = F.when(
        F.col("final_position").isNotNull(),
        F.to_json(
            F.struct("movement_sequence", "sched_arrive_early", "sched_arrive_late", "actual_arrival"),
            {"ignoreNullFields": "false"},
        ),
    )
    derived = {"reason": reason, "_appointment": appointment, "_arrival": arrival}
    if with_raw:
        derived["final_stop_json"] = final_json
    facts = computed_once(picked, ["id", "dispatcher_user_id"], derived)
    if dedupe:
        # Rows sharing an id are identical copies, so their narrow projections
        # are identical too: a plain distinct removes them with a hash
        # aggregate on fixed columns instead of a sort-based first() per id.
        facts = facts.distinct()
    grace = F.make_dt_interval(mins=F.lit(settings.grace_minutes))
    ok = F.col("reason").isNull()
    return facts.select(
        "id",
        "dispatcher_user_id",
        F.when(ok, F.col("_appointment")).alias("appointment"),
        F.when(ok, F.col("_arrival")).alias("arrival"),
        F.when(ok, F.col("_arrival") <= F.col("_appointment") + grace).alias("on_time"),
        F.when(ok, F.col("_arrival") > F.lit(settings.cutoff)).alias("in_window"),
        "reason",
        *(["final_stop_json"] if with_raw else []),
    )


def loads_in_window(facts: DataFrame) -> DataFrame:
    """Scorable loads arriving strictly after the cutoff (no upper bound)."""
    return facts.where(F.col("reason").isNull() & F.col("in_window"))


def latest_loads(loads: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` latest loads of each group by arrival, ties by id, numbered ``rank``.

    Copies of a load share a rank and are removed after the cap.
    """
    latest_first = Window.partitionBy(*group).orderBy(F.col("arrival").desc(), F.col("id").asc())
    return loads.withColumn("rank", F.dense_rank().over(latest_first)).where(F.col("rank") <= k).distinct()


def latest_loads_per_rep(window_loads: DataFrame, reps: DataFrame, k: int) -> DataFrame:
    """Each rep's ``k`` latest in-window loads: the scored loads.

    Ranks by arrival descending, then id, within ``dispatcher_user_id``.
    ``window_loads`` may still hold repeated copies of a load: copies share
    dispatcher, arrival and id, so ``dense_rank`` gives them one rank and
    distinct loads consecutive ranks, and the copies are dropped after the
    cap inside the dispatcher partitioning (no exchange on the load id).  The
    rank filter runs as a partial top-k ahead of the shuffle, and before the
    semi-join with the rep keys; both depend only on the dispatcher, so the
    order does not change the result.

    Every scan task may send ``k`` rows of one busy rep.  They are capped in
    ``CAP_GROUPS`` groups of tasks first, so the last step sees at most
    ``CAP_GROUPS * k`` rows of a rep however long the table is.
    """
    columns = ["dispatcher_user_id", "id", "arrival", "appointment", "on_time"]
    grouped = window_loads.select(*columns, (F.spark_partition_id() % CAP_GROUPS).alias("_tasks"))
    capped = latest_loads(latest_loads(grouped, ["dispatcher_user_id", "_tasks"], k).select(*columns), ["dispatcher_user_id"], k)
    rep_keys = reps.select(F.col("user_id").alias("dispatcher_user_id"))
    return (
        capped.select(
            "dispatcher_user_id",
            "id",
            F.col("rank").cast("int").alias("rank"),
            "arrival",
            "appointment",
            "on_time",
        )
        .join(rep_keys, "dispatcher_user_id", "left_semi")
        .withColumnRenamed("dispatcher_user_id", "user_id")
    )


def lateness_band(minutes_late_micros):
    """Lateness band of an arrival, from microseconds after the appointment."""
    hour = 3600 * 1_000_000
    return (
        F.when(minutes_late_micros < 0, F.lit("early"))
        .when(minutes_late_micros <= hour, F.lit("on_schedule"))
        .when(minutes_late_micros <= 2 * hour, F.lit("late_1h_2h"))
        .otherwise(F.lit("late_over_2h"))
    )
