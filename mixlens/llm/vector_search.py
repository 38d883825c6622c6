"""Exact top-k inner-product search with ball trees.

The vectors are dealt over shards of bounded size, the queries over groups of
bounded size, and each pair of the two is searched in one task. A shard's ball
tree bounds the inner product of a query with everything inside a node; leaves
are opened from the highest bound down, and none that lies under the query's
current k-th score. A first search of one shard gives every query a score that
its k-th result must reach, which all shards share from the start, so most of
them return few or no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.llm.work import saved
from mixlens.sources.tables import read_table

SCALE = 1024
SHARD_ROWS = 8_192
GROUP_QUERIES = 20_000
LEAF_ROWS = 64
NONE = np.iinfo(np.int64).min


def quantised(vector: str, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def ball_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]], np.ndarray, np.ndarray, list[list[int]]]:
    """Row order, each leaf's rows in it, node centres and radii, and each leaf's nodes from the root down."""
    order = np.arange(len(vectors))
    centres, radii, leaves, paths = [], [], [], []

    def split(start: int, end: int, above: list[int]) -> None:
        own = vectors[order[start:end]]
        centre = own.mean(axis=0)
        distance = np.linalg.norm(own - centre, axis=1)
        path = [*above, len(centres)]
        centres.append(centre)
        radii.append(distance.max())
        if end - start <= LEAF_ROWS or distance.max() == 0:
            leaves.extend((k, min(k + LEAF_ROWS, end)) for k in range(start, end, LEAF_ROWS))
            paths.extend(path for _ in range(start, end, LEAF_ROWS))
            return
        # Divide along the line between two far points, half of the rows on either side.
        one = own[distance.argmax()]
        other = own[np.linalg.norm(own - one, axis=1).argmax()]
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own @ (one - other), middle)]
        split(start, start + middle, path)
        split(start + middle, end, path)

    split(0, len(vectors), [])
    return order, leaves, np.array(centres), np.array(radii), paths


def search(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray,
           vector_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of each query's k best vectors scoring ``least`` or more.

    Components are whole numbers. Ties go to the smaller id; a vector with the query's own id is passed over.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1.0, queries.shape[1])
    exact = np.float64 if largest < 2**53 else np.int64  # doubles hold the sums exactly and multiply faster
    order, leaves, centres, radii, paths = ball_tree(vectors.astype(np.float64))
    vectors, vector_ids = vectors[order].astype(exact), vector_ids[order]
    real = queries.astype(np.float64)
    bound = real @ centres.T + np.linalg.norm(real, axis=1)[:, None] * radii
    bound += 1e-9 * largest + 1e-6  # rounding must not hide a result
    bound = np.stack([bound[:, path].min(axis=1) for path in paths], axis=1)
    queries = queries.astype(exact)
    by_bound = np.argsort(-bound, axis=1)
    scores = np.full((len(queries), k), NONE)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(leaves)):
        leaf = by_bound[:, turn]
        open_queries = np.flatnonzero(bound[np.arange(len(queries)), leaf] >= np.maximum(scores[:, -1], least))
        if not len(open_queries):
            break  # later leaves have lower bounds still
        open_queries = open_queries[np.argsort(leaf[open_queries], kind="stable")]
        for rows in np.split(open_queries, np.flatnonzero(np.diff(leaf[open_queries])) + 1):
            start, end = leaves[leaf[rows[0]]]
            found = (queries[rows] @ vectors[start:end].T).astype(np.int64)
            found_ids = np.broadcast_to(vector_ids[start:end], found.shape)
            found[(found_ids == query_ids[rows, None]) | (found < least[rows, None])] = NONE
            both, both_ids = np.hstack([scores[rows], found]), np.hstack([ids[rows], found_ids])
            best = np.lexsort((both_ids, -np.maximum(both, NONE + 1)), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(both_ids, best, 1)
    row, place = np.nonzero(scores > NONE)
    return row, ids[row, place], scores[row, place]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _shard_results(queries: DataFrame, vectors: DataFrame, shards: int, groups: int, k: int) -> DataFrame:
    """Search every shard for every query group; vectors only meet queries of their own length."""

    def searched(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        width, rows = key[2].as_py(), (np.zeros(0, np.int64),) * 3
        if left.num_rows and right.num_rows and width:
            query_ids = left.column("query_id").to_numpy()
            row, ids, scores = search(_matrix(left.column("vector"), width), query_ids, left.column("least").to_numpy(),
                                      _matrix(right.column("other"), width), right.column("vec_id").to_numpy(), k)
            rows = query_ids[row], ids, scores
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, rows))))

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["shard", "group", "width"]
    left = queries.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn("shard", spread(shards))
    right = vectors.filter(F.col("shard") < shards).withColumn("group", spread(groups)).select(
        *(F.col(c).alias(c) for c in [*keys, "vec_id"]), F.col("vector").alias("other"))  # apart from the queries' columns
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(searched, "query_id long, vec_id long, score long"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k vectors of highest inner product: query_id, rank, vec_id, score.

    Both frames have ``vec_id`` and ``vector``, an array of whole numbers whose
    inner products fit 64 bits; rows with a null in either take no part.
    Fewer than k rows come back only if there are fewer vectors.
    """
    vectors = vectors.select("vec_id", "vector").dropna()
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("width")).dropna()
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    groups = -(-queries.count() // GROUP_QUERIES) or 1
    vectors = (vectors.withColumn("width", F.size("vector"))
               .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    if shards > 1:
        first = _shard_results(queries.withColumn("least", F.lit(NONE + 1)), vectors, 1, groups, k)
        reached = saved(first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
                        .filter(F.col("n") >= k).drop("n"), "reached")
        queries = queries.join(reached, "query_id", "left")
    else:
        queries = queries.withColumn("least", F.lit(None).cast("long"))
    queries = queries.withColumn("least", F.coalesce("least", F.lit(NONE + 1)))
    return (_shard_results(queries, vectors, shards, groups, k).withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth stored embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised("embedding").alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)
