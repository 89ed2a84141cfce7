"""Approximate nearest neighbours by multiprobe p-stable hashing, with exact reranking.

Each table cuts space into cells along a few random directions (Gaussian, hence
stable under the Euclidean norm).  A query does not stop at its own cell: it
visits cells in the order of their estimated chance of success, nearest first,
until it has seen a set share of the vectors in every table.  Inner products are
worked out for the candidates found that way, and for no other vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES, DIRECTIONS = 4, 8
#: Width of a cell in standard deviations of the projections.
WIDTH = 2.0
#: Share of the vectors that a query visits in each table.
VISITED = 0.23
#: Vectors in one shard of the index, and queries that one task searches it for.
SHARD_VECTORS, BLOCK_QUERIES = 8192, 16_384


class ShardIndex:
    """The hash tables of one shard; ``radius`` is the largest norm in the whole table.

    An extra coordinate lifts every vector to that norm, so that the largest inner
    product becomes the smallest distance.
    """

    def __init__(self, vectors: np.ndarray, radius: float, seed: int = 5) -> None:
        self.vectors = vectors
        lift = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))
        lifted = np.column_stack([vectors, lift]) / radius
        rng = np.random.default_rng(seed)
        self.tables = []
        for _ in range(TABLES):
            # Directions at right angles tell more than others.
            directions = np.linalg.qr(rng.standard_normal((lifted.shape[1], min(DIRECTIONS, lifted.shape[1]))))[0]
            places = lifted @ directions
            width = max(WIDTH * float(places.std()), 1e-9)
            shift = rng.random(directions.shape[1]) * width
            cells, member, sizes = np.unique(
                np.floor((places + shift) / width).astype(np.int64), axis=0, return_inverse=True, return_counts=True
            )
            self.tables.append((directions, shift, width, cells, member.ravel(), sizes))

    def search(self, queries: np.ndarray, visited: float) -> np.ndarray:
        """The candidates of each query, as a mask over the shard's vectors."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        lifted = np.column_stack([queries / norms, np.zeros(len(queries))])
        found = np.zeros((len(queries), len(self.vectors)), bool)
        for directions, shift, width, cells, member, sizes in self.tables:
            places = (lifted @ directions + shift) / width
            middle = (cells + 0.5).astype(np.float32)
            places = places.astype(np.float32)
            # Squared distance to the middle of each cell, less what is the same for all cells.
            distance = (middle**2).sum(axis=1) - 2 * places @ middle.T
            order = np.argsort(distance, axis=1)
            seen = np.cumsum(sizes[order], axis=1) - sizes[order]
            reached = np.zeros(distance.shape, bool)
            np.put_along_axis(reached, order, seen < visited * len(self.vectors), axis=1)
            found |= reached[:, member]
        return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 20, visited: float = VISITED,
    shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """query_id, rank, vec_id, score: for each row of ``queries`` its nearest rows of ``vectors`` (both vec_id, embedding).

    The nearest have the largest inner product in double precision, ties go to the
    smaller vec_id, and a row with the query's own vec_id is no candidate.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part; nor do those whose length is not the table's commonest.  Rows without a
    vec_id are left out, and repeated rows are candidates once.

    Every shard is a random part of the table with an index of its own, so no
    shard grows with the table or with a crowd of similar vectors.  Queries are dealt
    into blocks, and a task searches one shard for one block.  ``visited = 1`` searches
    exhaustively.
    """
    wide = F.col("embedding").cast("array<double>")
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(wide, lambda x: x != 0)
    clean = lambda rows: rows.select("vec_id", wide.alias("embedding")).where(F.col("vec_id").isNotNull() & usable)
    indexed = clean(vectors).dropDuplicates(["vec_id", "embedding"])
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = indexed.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("radius"))
    largest = sizes.orderBy(F.desc("n"), "size").first()
    size, rows, radius = largest or (0, 0, 1.0)
    asked = clean(queries).dropDuplicates(["vec_id"]).where(F.size("embedding") == size)
    shards, blocks = max(-(-rows // shard_vectors), 1), max(-(-asked.count() // block_queries), 1)

    def search(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(own) and len(asked):
            own = own.sort_values("vec_id", kind="stable")
            ids, table = own["vec_id"].to_numpy(), np.stack(own["embedding"].to_numpy())
            index, rough = ShardIndex(table, radius), (table / radius).astype(np.float32)
            for start in range(0, len(asked), 512):
                block = asked.iloc[start : start + 512]
                points = np.stack(block["embedding"].to_numpy())
                for query, point, mask in zip(block["vec_id"], points, index.search(points, visited)):
                    at = np.flatnonzero(mask & (ids != query))
                    if len(at) > neighbours:  # keep all that may tie with the last in single precision
                        near = rough[at] @ (point / np.linalg.norm(point)).astype(np.float32)
                        at = at[near >= np.partition(near, -neighbours)[-neighbours] - 1e-5]
                    exact = (table[at] * point).sum(axis=1)  # the same for equal vectors, whatever their place in the block
                    best = np.argsort(-exact, kind="stable")[:neighbours]
                    parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": exact[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def dealt(parts: int, name: str):
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)

    def to_all(parts: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    found = (
        indexed.where(F.size("embedding") == size).select("vec_id", "embedding", dealt(shards, "shard"), to_all(blocks, "block"))
        .groupBy("shard", "block")
        .cogroup(asked.select("vec_id", "embedding", to_all(shards, "shard"), dealt(blocks, "block")).groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
