"""Approximate aggregates for dashboards and skew monitoring at scale.

Distinct counts use mergeable HLL sketches (Apache DataSketches, built into
Spark) that combine map-side, so a group of any size ships one small sketch
per task.  They are exact for small groups and within a fraction of a
percent for large ones.  Quantiles use ``percentile_approx``.  Heavy hitters
are counted exactly, as map-side combining leaves little to gain from a sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.plans.common import Tables, scoring_for
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources import pool_polls as polls

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col):
    """HLL sketch estimate of the number of distinct values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(HLL_LG_K)))


def approx_distinct_loads_per_dispatcher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct loads per raw dispatcher value (all statuses)."""
    movements = Tables(spark, tables_dir).movements
    return (
        movements.where(F.col("dispatcher_user_id").isNotNull())
        .groupBy("dispatcher_user_id")
        .agg(distinct_estimate(F.col("id")).alias("loads_estimate"))
    )


def approx_daily_pool_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: polls run and estimated distinct loads listed."""
    raw = Tables(spark, tables_dir).pool_polls
    per_day_polls = raw.groupBy(F.to_date("polled_at").alias("day")).agg(F.count(F.lit(1)).alias("polls"))
    listed = polls.normalize_pool_polls(raw).groupBy(F.to_date("polled_at").alias("day")).agg(
        distinct_estimate(F.col("id")).alias("loads_estimate")
    )
    return per_day_polls.join(listed, "day", "left").select(
        "day", "polls", F.coalesce("loads_estimate", F.lit(0).cast("bigint")).alias("loads_estimate")
    )


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> DataFrame:
    """Per rep with scored loads: approximate median and 90th percentile of minutes late."""
    scored = scoring_for(spark, tables_dir, settings).scored
    minutes = ((F.unix_micros("arrival") - F.unix_micros("appointment")) / F.lit(60_000_000.0)).alias("x")
    return (
        scored.select("user_id", minutes)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.percentile_approx("x", F.lit(0.5), F.lit(QUANTILE_ACCURACY)).alias("p50_minutes"),
            F.percentile_approx("x", F.lit(0.9), F.lit(QUANTILE_ACCURACY)).alias("p90_minutes"),
        )
    )


def approx_top_dispatchers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` dispatchers owning the largest share of delivered loads.

    Every distinct load counts: copies are removed by a hash aggregate on
    (id, dispatcher), which spreads by load id however many loads one
    dispatcher owns.  The final top-k is a distributed ``orderBy().limit()``.
    """
    movements = Tables(spark, tables_dir).movements
    delivered = movements.where((F.col("status") == "D") & F.col("dispatcher_user_id").isNotNull())
    per_value = (
        delivered.select("id", "dispatcher_user_id")
        .distinct()
        .groupBy("dispatcher_user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = per_value.agg(F.sum("n").alias("total"))
    shares = per_value.crossJoin(F.broadcast(total)).select(
        "dispatcher_user_id", (F.col("n") / F.col("total")).alias("share_estimate")
    )
    top = shares.orderBy(F.col("share_estimate").desc(), F.col("dispatcher_user_id").asc()).limit(k)
    return top.select(
        "dispatcher_user_id",
        F.row_number().over(Window.orderBy(F.col("share_estimate").desc(), F.col("dispatcher_user_id").asc()))
        .cast("int")
        .alias("position"),
        "share_estimate",
    )
