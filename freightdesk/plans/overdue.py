"""Loads under way that missed an appointment, while rep and manager can still act."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions import messages, times
from freightdesk.operators.columns import computed_once
from freightdesk.plans.common import Tables
from freightdesk.plans.jobs import run_number
from freightdesk.schemas import OUTBOX
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources import versions

UNDER_WAY = ("A", "P")


def open_appointments(movements: DataFrame) -> DataFrame:
    """Loads under way with ``due`` and ``unreadable``: the appointments of stops that reported no arrival.

    ``due`` are their instants, ``unreadable`` the texts that are none.  Worked
    out row by row; nothing is shuffled.
    """
    def texts(stop):
        return F.coalesce(stop["sched_arrive_late"], stop["sched_arrive_early"])

    under_way = movements.where(F.col("status").isin(*UNDER_WAY))
    expected = F.filter("stops", lambda s: s.isNotNull() & s["actual_arrival"].isNull() & texts(s).isNotNull())
    read = computed_once(under_way, ["id", "dispatcher_user_id"], {
        "appointments": F.transform(expected, lambda s: F.struct(texts(s).alias("text"), times.stop_instant(texts(s)).alias("at"))),
    })
    return read.select(
        "id", "dispatcher_user_id",
        F.filter(F.col("appointments")["at"], lambda at: at.isNotNull()).alias("due"),
        F.filter("appointments", lambda a: a["at"].isNull())["text"].alias("unreadable"),
    )


def overdue_of(appointments: DataFrame, settings: JobSettings) -> DataFrame:
    """Loads with an appointment more than the grace before ``as_of``; copies of a load count once."""
    limit = settings.as_of - dt.timedelta(minutes=settings.grace_minutes)
    missed = appointments.withColumn("missed", F.filter("due", lambda at: at < F.lit(limit)))
    return missed.where(F.size("missed") > 0).select(
        "id", "dispatcher_user_id", F.size("missed").cast("long").alias("overdue_stops"), F.array_min("missed").alias("overdue_since")
    ).distinct()


def overdue_loads(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Loads under way with missed appointments: how many stops, and since when."""
    return overdue_of(open_appointments(Tables(spark, tables_dir).movements), settings)


def overdue_warnings(overdue: DataFrame, reps: DataFrame) -> DataFrame:
    """One warning per overdue load whose dispatcher is a rep, copied to their manager."""
    contacts = reps.select(F.col("user_id").alias("dispatcher_user_id"), "email", "manager_email")
    since = F.date_format("overdue_since", "yyyy-MM-dd HH:mm 'UTC'")
    return overdue.join(contacts, "dispatcher_user_id").select(
        messages.message_id(F.lit(messages.OVERDUE), F.col("id"), since).alias("message_id"),
        F.lit(messages.OVERDUE).alias("kind"),
        messages.address_list(F.col("email")).alias("to_addresses"),
        messages.address_list(F.col("manager_email")).alias("cc_addresses"),
        F.concat(F.lit("Load overdue: "), "id").alias("subject"),
        F.format_string("<p>Load <b>%s</b> has missed %d appointments, the first at %s.</p>", "id", "overdue_stops", since).alias("body"),
    )


def run_overdue_warnings(spark: SparkSession, tables_dir: str, output_dir: str, settings: JobSettings = DEFAULT) -> str:
    """Publish the overdue loads, their warnings and the unreadable appointments in one commit.

    A rerun for the same ``as_of`` finds the commit and adds nothing.
    """
    tables = Tables(spark, tables_dir)
    run_dir = versions.version_path(os.path.join(output_dir, "overdue_runs"), run_number(settings.as_of))
    appointments = open_appointments(tables.movements)
    overdue = overdue_of(appointments, settings)
    versions.publish_run(spark, run_dir, {
        "overdue": overdue,
        "outbox": overdue_warnings(overdue, tables.reps).select(*OUTBOX.fieldNames()),
        "rejects": appointments.where(F.size("unreadable") > 0).select(
            F.lit("movements").alias("source"), F.col("id").alias("record_key"),
            F.lit("bad_appointment").alias("reason"), F.to_json("unreadable").alias("raw"),
        ).distinct(),
    })
    return run_dir
