"""Position reports: last known position per load and tracking flags.

The last position follows the reporting client's rule: reports are read in
``seq`` order; a report without latitude is skipped whole, so the longitude
comes from the last report carrying both coordinates, while the latitude comes
from the last report carrying a latitude.  A later 0 replaces an earlier real
value.  A load counts as tracked when both coordinates are present and
non-zero.  Both picks are ``max_by`` aggregates, so they combine map-side and
need no sort of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tracked_flag(lat, lon):
    """True when both coordinates are present and non-zero."""
    return F.coalesce(lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0), F.lit(False))


def _position_aggregates() -> list:
    has_lat = F.col("latitude").isNotNull()
    has_both = has_lat & F.col("longitude").isNotNull()
    return [
        F.max_by("latitude", F.when(has_lat, F.col("seq"))).alias("latitude"),
        F.max_by("longitude", F.when(has_both, F.col("seq"))).alias("longitude"),
    ]


def last_positions(callins: DataFrame) -> DataFrame:
    """One row per load: reports, latitude, longitude, tracked.

    ``callins`` may hold repeated copies of a report.  Copies do not change
    the ``max_by`` picks, so only the count of distinct report numbers needs
    the copies removed; that is a first aggregate on (load, seq) whose output
    is then combined per load.
    """
    per_report = callins.groupBy("movement_id", "seq").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude")
    )
    agg = per_report.groupBy("movement_id").agg(
        F.count(F.lit(1)).alias("reports"), *_position_aggregates()
    )
    return agg.withColumn("tracked", tracked_flag(F.col("latitude"), F.col("longitude")))


def load_positions(callins: DataFrame) -> DataFrame:
    """One row per load: latitude, longitude, tracked (no report count).

    A single map-side-combined aggregate on the load id: a load with a huge
    number of reports is reduced to one row per map task before the shuffle.
    """
    agg = callins.groupBy("movement_id").agg(*_position_aggregates())
    return agg.withColumn("tracked", tracked_flag(F.col("latitude"), F.col("longitude")))


def attach_positions(loads: DataFrame, callins: DataFrame, key: str = "id") -> DataFrame:
    """Left-join each load to its last position; no call-ins means untracked.

    Adds latitude, longitude, tracked and has_callins; never multiplies load
    rows, since positions are one row per load.  Reports of other loads are
    reduced to one row per load and map task before the join drops them.
    """
    positions = load_positions(callins)
    joined = loads.join(positions, loads[key] == positions["movement_id"], "left")
    return joined.select(
        *[loads[c] for c in loads.columns],
        positions["latitude"],
        positions["longitude"],
        F.coalesce(positions["tracked"], F.lit(False)).alias("tracked"),
        positions["movement_id"].isNotNull().alias("has_callins"),
    )


def callin_quality(callins: DataFrame) -> DataFrame:
    """Per load with reports: how many reports carried a usable fix."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        callins.dropDuplicates(["movement_id", "seq"])
        .groupBy("movement_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(tracked_flag(lat, lon)).alias("fixes"),
            F.count_if(F.coalesce((lat == 0) | (lon == 0), F.lit(False))).alias("zero_fixes"),
            F.count_if(lat.isNull() | lon.isNull()).alias("missing"),
        )
    )
