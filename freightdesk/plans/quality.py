"""Landing reads and data-quality reports: rejects, repeats, bad keys, odd stops.

Records that cannot be processed are quarantined with a reason instead of
failing a job; these reports count and list them so the feeding systems can
be fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.functions.scores import truncated_pct
from freightdesk.operators import delivery, positions, stops
from freightdesk.plans.common import Tables, scoring_for
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources import pool_polls as polls
from freightdesk.sources.movements import distinct_callins, distinct_movements
from freightdesk.sources.reps import rep_rejects

MOVEMENT_COLUMNS = ("id", "dispatcher_user_id", "status", "stops", "stop_count", "order_ref", "equipment", "remarks")


def read_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load documents with a declared nested schema, one row per id, plus stop_count."""
    return distinct_movements(Tables(spark, tables_dir).movements).select(*MOVEMENT_COLUMNS)


def read_callins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports, one row per (load, report number), with has_fix."""
    return distinct_callins(Tables(spark, tables_dir).callins)


def normalize_pool_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load listed in each raw pool response."""
    return polls.normalize_pool_polls(Tables(spark, tables_dir).pool_polls)


def movement_rejects(facts: DataFrame) -> DataFrame:
    """Delivered loads that cannot be scored, with the final stop as raw JSON."""
    return facts.where(F.col("reason").isNotNull()).select(
        F.lit("movements").alias("source"),
        F.col("id").alias("record_key"),
        "reason",
        F.col("final_stop_json").alias("raw"),
    )


def quarantine(t: Tables, settings: JobSettings = DEFAULT) -> DataFrame:
    """All rejected records of the landed tables, one row each."""
    facts = delivery.delivery_facts(t.movements, settings, with_raw=True)
    return (
        movement_rejects(facts)
        .unionByName(rep_rejects(t.reps))
        .unionByName(polls.poll_rejects(t.pool_polls))
    )


def reject_quarantine(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Quarantine table: every record a job cannot process, with a reason and raw text."""
    return quarantine(Tables(spark, tables_dir), settings)


def reject_summary(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Counts of quarantined records by source and reason, with their share."""
    t = Tables(spark, tables_dir)
    counts = quarantine(t, settings).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))
    delivered = scoring_for(spark, tables_dir, settings).facts.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("movements").alias("source"), "n"
    )
    reps = t.reps.agg(F.count(F.lit(1)).alias("n")).select(F.lit("reps").alias("source"), "n")
    poll_rows = t.pool_polls.agg(F.count(F.lit(1)).alias("n")).select(F.lit("pool_polls").alias("source"), "n")
    bases = delivered.unionByName(reps).unionByName(poll_rows)
    return counts.join(F.broadcast(bases), "source", "left").select(
        "source", "reason", "rejects", truncated_pct(F.col("rejects"), F.col("n")).alias("share_pct")
    )


def repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing audit: documents, reports and commands that arrived more than once."""
    t = Tables(spark, tables_dir)

    def repeats(df: DataFrame, source: str, key) -> DataFrame:
        return (
            df.groupBy(key.alias("record_key"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "record_key", "copies")
        )

    return (
        repeats(t.movements, "movements", F.col("id"))
        .unionByName(repeats(t.callins, "callins",
                             F.concat(F.col("movement_id"), F.lit("#"), F.col("seq").cast("string"))))
        .unionByName(repeats(t.toggles, "toggles", F.col("event_id").cast("string")))
    )


def stop_sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads whose stop numbering is not simply 1 to n in stored order."""
    movements = Tables(spark, tables_dir).movements.select("id", "stops")
    return stops.sequence_anomalies(movements).distinct()


def unknown_dispatcher_loads(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Delivered loads whose dispatcher is no rep and not the pool, by raw value.

    The anti-join with the rep keys runs before the repeats are removed, so
    only the (few) unknown rows are shuffled by id.
    """
    t = Tables(spark, tables_dir)
    delivered = t.movements.where(F.col("status") == "D").select("id", "dispatcher_user_id")
    keys = t.reps.select(F.col("user_id").alias("dispatcher_user_id"))
    unknown = delivered.join(keys, "dispatcher_user_id", "left_anti").where(
        ~F.col("dispatcher_user_id").eqNullSafe(F.lit(settings.pool_id))
    )
    per_value = unknown.distinct().groupBy("dispatcher_user_id").agg(F.count(F.lit(1)).alias("loads"))
    normalized = t.reps.select(F.col("user_id").alias("_near"))
    return per_value.join(
        normalized, F.lower(F.trim(per_value["dispatcher_user_id"])) == normalized["_near"], "left"
    ).select("dispatcher_user_id", "loads", F.col("_near").isNotNull().alias("near_match"))


def future_arrivals(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Scorable delivered loads whose arrival lies after the run time."""
    facts = scoring_for(spark, tables_dir, settings).facts
    as_of = F.lit(settings.as_of)
    return facts.where(F.col("reason").isNull() & (F.col("arrival") > as_of)).select(
        "id",
        "dispatcher_user_id",
        "arrival",
        F.call_function("div", F.unix_micros("arrival") - F.unix_micros(as_of), F.lit(60_000_000)).alias("minutes_ahead"),
    )


def idle_reps(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Reps with no scored load, split into no deliveries versus stale or rejected ones."""
    s = scoring_for(spark, tables_dir, settings)
    idle = s.tables.reps.select("user_id").join(s.scored.select("user_id"), "user_id", "left_anti")
    per_rep = s.facts.groupBy(F.col("dispatcher_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("reason").isNull() & ~F.col("in_window")).alias("stale"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    zero = F.lit(0).cast("bigint")
    joined = idle.join(per_rep, "user_id", "left")
    delivered = F.coalesce("delivered", zero)
    return joined.select(
        "user_id",
        delivered.alias("delivered"),
        F.coalesce("stale", zero).alias("stale"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.when(delivered == 0, F.lit("no_deliveries")).otherwise(F.lit("stale_or_rejected")).alias("kind"),
    )


def callin_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load with reports: reports, usable fixes, zero and missing coordinates, known id."""
    t = Tables(spark, tables_dir)
    quality = positions.callin_quality(t.callins)
    ids = t.movements.select(F.col("id").alias("movement_id")).distinct().withColumn("_known", F.lit(True))
    return quality.join(ids, "movement_id", "left").select(
        "movement_id", "reports", "fixes", "zero_fixes", "missing",
        F.coalesce("_known", F.lit(False)).alias("known"),
    )


def tracking_gaps(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per rep: why scored loads were untracked (no call-ins, no latitude, longitude)."""
    s = scoring_for(spark, tables_dir, settings)
    loads = s.scored_positions
    untracked = ~F.col("tracked")
    no_callins = untracked & ~F.col("has_callins")
    no_lat = untracked & F.col("has_callins") & F.coalesce(F.col("latitude") == 0, F.lit(True))
    per_rep = loads.groupBy("user_id").agg(
        F.count_if(untracked).alias("untracked"),
        F.count_if(no_callins).alias("no_callins"),
        F.count_if(no_lat).alias("no_latitude"),
    )
    zero = F.lit(0).cast("bigint")
    joined = s.tables.reps.select("user_id").join(per_rep, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce("untracked", zero).alias("untracked"),
        F.coalesce("no_callins", zero).alias("no_callins"),
        F.coalesce("no_latitude", zero).alias("no_latitude"),
        (F.coalesce("untracked", zero) - F.coalesce("no_callins", zero) - F.coalesce("no_latitude", zero)).alias(
            "no_longitude"
        ),
    )
