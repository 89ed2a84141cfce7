"""Load documents and position reports as landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_count(stops: str = "stops"):
    """Number of stops, 0 for a NULL or empty array."""
    return F.when(F.col(stops).isNull(), F.lit(0)).otherwise(F.size(stops))


def distinct_movements(raw: DataFrame) -> DataFrame:
    """One row per load id with every stored field and ``stop_count``.

    Rows that share an id are identical copies, so keeping any one is exact.
    The shuffle is hashed on the id, which spreads evenly whatever the
    dispatcher skew.
    """
    return raw.dropDuplicates(["id"]).withColumn("stop_count", stop_count())


def distinct_callins(raw: DataFrame) -> DataFrame:
    """One row per (load, report number) with ``has_fix``.

    A fix is a report whose latitude and longitude are both present and
    non-zero.  Reports of unknown loads are kept.
    """
    return raw.dropDuplicates(["movement_id", "seq"]).withColumn(
        "has_fix",
        F.coalesce(
            F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
            & (F.col("latitude") != 0)
            & (F.col("longitude") != 0),
            F.lit(False),
        ),
    )
