"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, and all queues are
served at once, each at a rate in proportion to its target.  A document's virtual
finish time is then the words of its queue up to its end, divided by the
target.  Sorting by it interleaves the sources evenly from the first word to the
last.  A source whose target exceeds its size is queued again, in the same
order, so that repeats of a document lie as far apart as they can.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightdesk.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
#: How often a document may be repeated, its first use included.
PASSES = 3


def word_count(text: str = "text") -> Column:
    """Number of runs of characters that are no white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """Per source of ``sized`` (source, size): source_size and target.

    Sources by code point, null last, take the ``weights`` in turn and share the
    words of all.  No target exceeds ``passes`` times the source; what is over goes
    to the others by weight.  They all end at one level of words per weight, the
    highest that arises when sources are capped one after another, the soonest
    exhausted first.  One row per source meets in one task.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * passes)
    everything = Window.partitionBy()
    sooner = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(sooner), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(sooner), F.lit(0.0))
    levels = weighed.withColumn("level", left / sharing)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def queued(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with its source's columns, ``turn`` (unique in the source) and ``start``, the words queued before.

    The shuffled order is that of a hash.  Ranges of the hash are summed first, so
    a source that holds most of the documents is spread over as many tasks.
    """
    slices = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = sized.withColumn("_slice", F.pmod(F.shiftright("shuffle", 32), F.lit(slices)))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    slice_starts = sliced.groupBy("source", "_slice").agg(F.sum("size").alias("_held")).select(
        "source", "_slice", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before")
    )
    # Few rows, but as many as there are sources, so Spark decides how to join them.
    known = slice_starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
    order = Window.partitionBy("source", "_slice").orderBy("shuffle", "doc_id", "size")
    within = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = sliced.withColumns({"_within": within, "_nth": F.row_number().over(order)})
    return placed.alias("d").join(known.alias("k"), F.expr("d.source <=> k.source and d._slice = k._slice")).select(
        "doc_id", "d.source", "size", "source_size", "target",
        (F.shiftleft("d._slice", 40) + F.col("_nth")).alias("turn"), (F.col("_before") + F.col("_within")).alias("start"),
    )


def with_running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` sorted by ``order`` over all partitions, with ``name``, the sum of ``value`` over the rows before."""
    laid_out = reliable_checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order))
    held = {r[0]: r[1] for r in laid_out.groupBy(F.spark_partition_id()).agg(F.sum(value)).collect()}  # one row per partition
    before = [0, *accumulate(held.get(p, 0) for p in range(max(held, default=0) + 1))]

    def run(batches):
        total = before[TaskContext.get().partitionId()] if held else 0
        for rows in batches:
            sums = total + np.cumsum(rows.column(rows.schema.get_field_index(value)).to_numpy())
            own = np.concatenate([[total], sums[:-1]])[: rows.num_rows]
            total = int(sums[-1]) if rows.num_rows else total
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(own, pa.int64())], [*rows.schema.names, name])

    return laid_out.mapInArrow(run, StructType([*laid_out.schema.fields, StructField(name, LongType())]))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source) as spans, in order.

    A row is one use of a document: doc_id, source, size, source_size, target,
    turn, repeat (from 0), ``words`` taken from its start, and ``position``, the
    words of the mix before it.  The mix has as many words as ``docs``; the last
    document of each source is cut where the source reaches its target.  Documents
    the mix leaves out have one row with 0 words.  A null text is empty, null is a
    source of its own, and rows that repeat a doc_id are documents of their own.
    """
    sized = reliable_checkpoint(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("shuffle")
    ))
    queue = queued(sized, source_targets(sized, weights, passes))
    # Cumulated over all passes, a document stands where its queue comes round to it again.
    uses = queue.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    began = F.col("repeat") * F.col("source_size") + F.col("start")
    words = F.greatest(F.least("size", F.round("target").cast("long") - began), F.lit(0))
    served = uses.withColumn("words", words).where("words > 0 or repeat = 0")
    finish = (began + F.col("words")) / F.greatest("target", F.lit(1.0))
    return with_running_total(served.withColumn("finish", finish), ["finish", "source", "turn", "repeat"], "words", "position")


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of ``mix`` in its order (position, doc_id, source, text), each cut after its ``words``; needs unique ids."""
    used = mix.where("words > 0").join(docs.select("doc_id", "text"), "doc_id")
    first = F.expr(r"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+){', words, '}'), 0)")
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(first)
    return used.select("position", "doc_id", "source", text.alias("text")).repartitionByRange("position").sortWithinPartitions("position")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix of all documents takes from each."""
    mix = mix_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mix.groupBy("source", "turn", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
