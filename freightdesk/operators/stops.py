"""Stop-level operators: picking the delivery stop and parsing stop times.

These are narrow, per-row array expressions (no shuffle).  The final stop is
the last stop, in stored order, whose sequence number equals the number of
stops; that is how the transport system marks the destination, and it need
not be the stop with the highest number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdesk.functions import times
from freightdesk.sources.movements import stop_count

STOP_FIELDS = ("movement_sequence", "sched_arrive_early", "sched_arrive_late", "actual_arrival")


def final_stop_struct(stops: str = "stops") -> Column:
    """Struct ``(position, stop)`` of the final stop, NULL when there is none.

    The last match in stored order is the first match in the reversed array
    of stop numbers; null stops and null numbers never match.  Built from
    array functions without lambdas, so it compiles into the surrounding
    whole-stage code.
    """
    n = stop_count(stops)
    from_end = F.array_position(F.reverse(F.col(stops)["movement_sequence"]), n)
    position = F.when(from_end > 0, (n - from_end + 1).cast("int"))
    return F.when(
        position.isNotNull(),
        F.struct(position.alias("position"), F.element_at(F.col(stops), position).alias("stop")),
    )


def with_final_stop(movements: DataFrame) -> DataFrame:
    """Adds ``stop_count``, ``final_position`` and the final stop's raw fields."""
    picked = movements.withColumn("stop_count", stop_count()).withColumn(
        "_final", final_stop_struct()
    )
    return picked.select(
        *[c for c in picked.columns if c != "_final"],
        F.col("_final.position").cast("int").alias("final_position"),
        *[F.col(f"_final.stop.{f}").alias(f) for f in STOP_FIELDS],
    )


def final_stops(movements: DataFrame) -> DataFrame:
    """One row per load with its final stop (all NULL when none matches)."""
    return with_final_stop(movements.select("id", "stops")).select(
        "id", "stop_count", "final_position", *STOP_FIELDS
    )


def parsed_stop_times(movements: DataFrame) -> DataFrame:
    """One row per (load, stop position) with parsed instants and states."""
    exploded = movements.select("id", F.posexplode("stops").alias("pos", "stop"))
    cols = [F.col("id"), (F.col("pos") + 1).cast("int").alias("position"),
            F.col("stop.movement_sequence").alias("movement_sequence")]
    for name, field in (("early", "sched_arrive_early"), ("late", "sched_arrive_late"),
                        ("arrival", "actual_arrival")):
        text = F.col(f"stop.{field}")
        instant = times.stop_instant(text)
        cols += [instant.alias(name), times.time_state(text, instant).alias(f"{name}_state")]
    return exploded.select(*cols)


def sequence_anomalies(movements: DataFrame) -> DataFrame:
    """Loads whose stop numbers, in stored order, are not exactly 1..n.

    Uses only lambda-free array functions, so the scan stage stays compiled.
    """
    n = stop_count()
    seqs = F.col("stops")["movement_sequence"]
    numbered = movements.select("id", n.alias("stop_count"), seqs.alias("sequences"))
    expected = F.sequence(F.lit(1), F.col("stop_count"))
    present = F.array_compact("sequences")
    kind = (
        F.when(F.size(F.array_distinct(present)) < F.size(present), F.lit("repeated"))
        .when(~F.coalesce(F.array_sort("sequences") == expected, F.lit(False)), F.lit("gap"))
        .otherwise(F.lit("out_of_order"))
    )
    return (
        numbered.where((F.col("stop_count") > 0)
                       & ~F.coalesce(F.col("sequences") == expected, F.lit(False)))
        .select(
            "id",
            "stop_count",
            "sequences",
            kind.alias("kind"),
            F.coalesce(F.array_contains("sequences", F.col("stop_count")), F.lit(False)).alias("has_final"),
        )
    )
