"""Consecutive global row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the ordering key, and
that layout is checkpointed so it cannot change between the two passes that
follow: one counts the rows of each partition (a result with one row per
partition, so its size is bounded by the partition count and it is safe to
bring to the driver), the other numbers rows inside each partition from
``monotonically_increasing_id`` (documented as partition id in the upper 31
bits, row index in the lower 33).  Adding the partition's offset gives the
global number.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdesk.session import reliable_checkpoint

_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order: list[Column], name: str, num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """``df`` with a 1-based consecutive ``name`` column in ``order``, and the row count.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [c for c in order]
    laid_out = reliable_checkpoint(
        df.repartitionByRange(parts, *sort_keys).sortWithinPartitions(*sort_keys)
    )
    tagged = laid_out.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    )
    counts = {r["_part"]: r["n"] for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    span = max([parts] + [p + 1 for p in counts])
    sizes = [counts.get(p, 0) for p in range(span)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    total = sum(sizes)
    offset_col = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1) if offsets else F.lit(0)
    local_index = F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    numbered = tagged.withColumn(name, offset_col + local_index + 1).drop("_part", "_local")
    return numbered, total
