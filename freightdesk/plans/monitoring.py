"""Service-level monitoring: how long loads wait, and who works from outdated rep tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.plans.common import Tables
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources.pool_polls import normalize_pool_polls
from freightdesk.sources.tables import read_table


def pool_dwell_time(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Hours from each pool load's first listing to its first assignment, or to ``as_of`` while it waits.

    Negative when a load was handed out before its first readable listing.
    """
    listings = normalize_pool_polls(Tables(spark, tables_dir).pool_polls).where(
        F.col("id").isNotNull() & (F.col("dispatcher_user_id") == settings.pool_id) & (F.col("status") != "V")
    )
    listed = listings.groupBy("id").agg(F.min("polled_at").alias("first_listed"))
    log = read_table(spark, tables_dir, "assignment_log")
    handed_out = log.groupBy(F.col("load_id").alias("id")).agg(F.min("assigned_at").alias("assigned_at"))
    until = F.coalesce("assigned_at", F.lit(settings.as_of))
    hours = (F.unix_micros(until) - F.unix_micros("first_listed")) / F.lit(3_600_000_000.0)
    return listed.join(handed_out, "id", "left").select("id", "first_listed", "assigned_at", hours.alias("hours"))


def stale_snapshot_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers that read a rep table version after a later metrics run had been published.

    The newest run published by the time of a read is a running maximum over
    time.  It is taken day by day, starting from what earlier days had
    published, so no task sees more than one day's reads.
    """
    published = read_table(spark, tables_dir, "rep_versions").where("committed_at is not null").distinct()
    reads = read_table(spark, tables_dir, "version_reads").distinct().join(
        published.select("version_id", "as_of"), "version_id"
    )
    events = reads.select(F.col("read_at").alias("at"), "consumer", "version_id", "as_of", F.lit(None).cast("timestamp").alias("run")).unionByName(
        published.select(F.col("committed_at").alias("at"), F.col("as_of").alias("run")), allowMissingColumns=True
    ).withColumn("day", F.to_date("at"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    before = events.groupBy("day").agg(F.max("run").alias("last")).select("day", F.max("last").over(earlier_days).alias("before"))
    so_far = Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("today", F.max("run").over(so_far)).join(before, "day").withColumn("newest", F.greatest("today", "before"))
    return known.where("run is null and newest > as_of").groupBy("consumer", "version_id", "as_of").agg(
        F.count(F.lit(1)).alias("stale_reads"), F.min("at").alias("first_stale_read"), F.max("at").alias("last_stale_read"),
        F.max("newest").alias("newest_as_of"),
    )
