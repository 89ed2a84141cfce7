"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightdesk.session import reliable_checkpoint


#: Keys with more than this share of all rows, and so many rows, are handled apart.
FREQUENT, CROWD = 0.001, 1000


def with_lowest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the lowest ``value`` among the rows of the same ``key``.

    Rows of a frequent key never meet in one task: its lowest value comes from a
    partial aggregate and is sent to all of them.  There are at most 1 / FREQUENT
    such keys.  ``rows`` is read several times.
    """
    spark, kind = rows.sparkSession, rows.schema[key].dataType.simpleString()
    candidates = spark.createDataFrame([(k,) for k in rows.freqItems([key], FREQUENT).first()[0]], f"`{key}` {kind}")
    crowds = rows.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(F.min(value), F.count(F.lit(1)).alias("n"))
    known = [(r[0], r[1]) for r in crowds.where(F.col("n") > CROWD).collect()]
    own = F.min(value).over(Window.partitionBy(key))
    if not known:
        return rows.withColumn(name, own)
    lowest = F.broadcast(spark.createDataFrame(known, f"`{key}` {kind}, `{name}` {rows.schema[value].dataType.simpleString()}"))
    apart = rows.join(lowest, key).select(*rows.columns, name)
    return apart.unionByName(rows.join(lowest, key, "left_anti").select(*rows.columns, own.alias(name)))


def _hang_on_lowest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Re-hang each node's neighbours on the lowest of them (``edges`` run from the higher to the lower node).

    With ``both_ways`` a node passes on only its higher neighbours, else itself
    and its lower ones.  The components stay the same.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = with_lowest(edges, "high", "low", "lowest").select("high", "low", F.least("high", "lowest").alias("to"))
    if both_ways:
        moved = near.where("low > high").select(F.col("low").alias("high"), F.col("to").alias("low"))
    else:
        own = F.array(F.struct("high", F.col("to").alias("low")), F.struct(F.col("low").alias("high"), F.col("to").alias("low")))
        moved = near.select(F.inline(own)).where("high <> low")
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its lowest node.

    Each round at least halves the height of what is left to contract, so a
    chain of n nodes takes about log n rounds.  Only edges are shuffled, and
    every round is cut off by a checkpoint.  Null ends and self-links are
    ignored.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    current, seen = reliable_checkpoint(pairs), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
        current = reliable_checkpoint(_hang_on_lowest(reliable_checkpoint(_hang_on_lowest(current, True)), False))
