"""Exact top-k search by inner product with a KD-tree in each shard.

The vectors are dealt over shards by the hash of their id. In a shard, median splits make
a tree whose leaves have tight bounding boxes. The largest inner product that a box can
give bounds every vector in it, so leaves are visited from the best bound down, and a
query stops at the first leaf that can't reach its k-th best score so far. That score
first comes from one shard for each query and then goes along to all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF_ROWS = 256
SHARD_ROWS = 8192
QUERY_BLOCK = 1024
FOUND = "query_id long, vec_id long, score long"


def quantize(vectors: DataFrame, column: str = "embedding", scale: int = 64) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows whose id or vector is null, or whose vector holds a null, NaN or infinity, are
    left out.
    """
    x = F.col(column)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & sound).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def _leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: halves at the median of the widest dimension, down to LEAF_ROWS."""
    leaves, open_nodes = [], [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        own = vectors[rows]
        widest = int(np.argmax(own.max(0) - own.min(0)))
        order = np.argpartition(own[:, widest], len(rows) // 2)
        open_nodes += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of one shard for each query; rows below a query's floor are left out."""
    leaves = _leaves(vectors)
    low = np.stack([vectors[rows].min(0) for rows in leaves])
    high = np.stack([vectors[rows].max(0) for rows in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    floors = floors.copy()
    waiting = np.arange(len(queries))
    for step in range(len(leaves)):
        # Ties at the k-th score go to smaller ids, so a bound equal to it still counts.
        waiting = waiting[bounds[waiting, order[waiting, step]] >= floors[waiting]]
        if not len(waiting):
            break
        at = order[waiting, step]
        for leaf in np.unique(at):
            q, rows = waiting[at == leaf], leaves[leaf]
            new = queries[q] @ vectors[rows].T
            new[(new < floors[q, None]) | (ids[rows] == query_ids[q, None])] = -np.inf
            both = np.concatenate([scores[q], new], axis=1)
            names = np.concatenate([found[q], np.broadcast_to(ids[rows], new.shape)], axis=1)
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[q], found[q] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            floors[q] = np.maximum(floors[q], scores[q, -1])
    real = np.isfinite(scores)
    return pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(1)), "vec_id": found[real], "score": scores[real].astype(np.int64)})


def top_k(vectors: DataFrame, is_query, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product.

    `vectors` holds (vec_id, vector) with whole-number components, whose products must
    stay below 2^53. Queries are the rows where `is_query` holds; each is searched in all
    rows but its own. Ties go to the smaller vec_id; rows that share an id are one
    vector. A query with fewer than k other rows gets them all. Queries go to the shards
    in blocks, so a task holds one shard and QUERY_BLOCK queries at most, about. Vectors of
    another length than most have no product with them and take no part (of equally frequent
    lengths the longest counts).
    """
    vectors = vectors.dropDuplicates(["vec_id"])
    length, rows = vectors.groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)")).first() or (0, 0)
    vectors = vectors.where(F.size("vector") == length)
    shards = max(1, -(-rows // shard_rows))
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    rows = vectors.withColumn("shard", dealt(shards, 1))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), dealt(blocks, 2).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        as_matrix = lambda x: np.stack(x.to_numpy()).astype(np.float64)
        return _search(left["vec_id"].to_numpy(), as_matrix(left["vector"]), right["query_id"].to_numpy(), as_matrix(right["query"]), right["floor"].to_numpy(float), k)

    def run(pairs: DataFrame, rows: DataFrame) -> DataFrame:
        return rows.groupBy("shard", "block").cogroup(pairs.groupBy("shard", "block")).applyInPandas(search, FOUND)

    nothing = F.lit(float("-inf"))
    every_block = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    at_home = run(asked.select("query_id", "query", "block", (F.col("block") % shards).alias("shard"), nothing.alias("floor")), every_block.where(F.col("block") % shards == F.col("shard")))
    floors = at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    floors = floors.select("query_id", F.when(F.col("n") >= k, F.col("least").cast("double")).otherwise(nothing).alias("floor"))
    everywhere = asked.join(floors, "query_id", "left").select(
        "query_id", "query", "block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.coalesce("floor", nothing).alias("floor"))
    found = run(everywhere, every_block)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
