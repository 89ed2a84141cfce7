"""Sharing pool loads among eligible reps, least recently used first.

Both sides are numbered with consecutive global ranks: loads by id, reps by
the least-recently-used order.  One run gives load ``i`` to rep ``i`` (at
most one load per rep, surplus loads stay pending); the drained form deals
every load in rotation, load ``i`` to rep ``((i - 1) mod u) + 1``.  Either is
an equi-join on the rank, so no row ever meets more than one partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.operators.ranking import with_global_row_number
from freightdesk.operators.roster import lru_candidates, lru_order


def pool_loads(movements: DataFrame, pool_id: str) -> DataFrame:
    """Distinct loads owned by the pool sentinel whose status is not void.

    NULL status is excluded; delivered pool loads are kept.
    """
    return (
        movements.where(
            (F.col("dispatcher_user_id") == F.lit(pool_id))
            & F.col("status").isNotNull()
            & (F.col("status") != F.lit("V"))
        )
        .dropDuplicates(["id"])
    )


def ranked_pool(movements: DataFrame, pool_id: str) -> tuple[DataFrame, int]:
    """Pool loads numbered ``load_rank`` 1.. by id, and how many there are."""
    loads = pool_loads(movements, pool_id).select("id", "status", "order_ref", "equipment")
    return with_global_row_number(loads, [F.col("id").asc()], "load_rank")


def ranked_reps(reps_raw: DataFrame) -> tuple[DataFrame, int]:
    """Eligible reps numbered ``rep_rank`` 1.. least recently used first, and their count."""
    return with_global_row_number(lru_candidates(reps_raw), lru_order(), "rep_rank")


def assign_once(loads: DataFrame, reps: DataFrame) -> DataFrame:
    """Load ``i`` gets rep ``i``; loads beyond the roster stay pending (NULL user)."""
    r = reps.select(F.col("rep_rank").alias("load_rank"), "user_id")
    return loads.select("id", "load_rank").join(r, "load_rank", "left").select("id", "load_rank", "user_id")


def assign_round_robin(loads: DataFrame, reps: DataFrame, rep_count: int) -> DataFrame:
    """Every load dealt in rotation: load ``i`` to rep ``((i - 1) mod u) + 1``."""
    if rep_count == 0:
        return loads.select("id", "load_rank", F.lit(None).cast("string").alias("user_id"))
    slot = ((F.col("load_rank") - 1) % F.lit(rep_count) + 1).alias("rep_rank")
    r = reps.select("rep_rank", "user_id")
    return (
        loads.select("id", "load_rank", slot)
        .join(r, "rep_rank", "left")
        .select("id", "load_rank", "user_id")
    )


def rounds_of(assignments: DataFrame, rep_count: int) -> DataFrame:
    """The run that places each load when runs repeat until the pool is empty.

    Each run hands one load to every eligible rep in rotation order, so load
    ``i`` is placed by run ``ceil(i / u)``.
    """
    if rep_count == 0:
        rnd = F.lit(None).cast("bigint")
    else:
        rnd = F.call_function("div", F.col("load_rank") - 1, F.lit(rep_count)) + 1
    return assignments.select(
        "id", "load_rank", F.when(F.col("user_id").isNotNull(), rnd).alias("round"), "user_id"
    )


def last_used_stamps(assignments: DataFrame, as_of) -> DataFrame:
    """New ``last_used`` per assigned rep: ``as_of`` plus its last load_rank in microseconds.

    The offsets keep the stamps in assignment order and later than any stored
    stamp, so the next run continues the rotation.
    """
    return (
        assignments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("load_rank").alias("m"))
        .select("user_id", F.timestamp_add("MICROSECOND", F.col("m"), F.lit(as_of)).alias("last_used"))
    )


def reassigned_documents(movements_distinct: DataFrame, assignments: DataFrame) -> DataFrame:
    """Full stored documents of the assigned loads with only the dispatcher replaced."""
    assigned = assignments.where(F.col("user_id").isNotNull()).select("id", F.col("user_id").alias("_new"))
    return movements_distinct.join(assigned, "id", "inner").select(
        "id",
        F.col("_new").alias("dispatcher_user_id"),
        "status",
        "stops",
        "order_ref",
        "equipment",
        "remarks",
    )
