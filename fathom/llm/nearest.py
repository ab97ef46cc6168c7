"""Exact nearest neighbours by a block matrix join with int8 products.

Queries and candidates are dealt into blocks; every pair of blocks is one tile. In a
tile, vectors are rounded to int8 with a scale of their own, and one matrix product
gives all approximate distances. The length of what rounding cut off bounds the error
(triangle inequality), so a candidate whose smallest possible distance is above the
k-th largest possible one is out. The others are measured in double precision. The
tiles' short lists are merged by heaps.

Defined cases: a vector that is NULL, zero, empty or holds a NULL or non-finite
component takes no part, nor does a row without an id. Vectors of different length
are never compared. Ties go to the smaller id; a row is no candidate for its own id.
Repeated candidate rows are listed once. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.tables import read_table

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
#: Queries whose distances to a candidate block are held at a time.
STRIP = 256


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each vector, and the length of its rounding error."""
    scales = np.abs(vectors).max(axis=1) / 127
    scales[scales == 0] = 1.0
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1)


def int8_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a·bᵀ of int8 codes; sums of 1024 products stay below 2²⁴ and so are exact in float32."""
    out = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1024):
        out += a[:, at:at + 1024].astype(np.float32) @ b[:, at:at + 1024].astype(np.float32).T
    return out


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Yield (query id, ids, distances) of the k nearest rows of a tile, nearest first."""
    codes, scales, errors = quantise(rows)
    lengths = ((codes * scales[:, None]) ** 2).sum(axis=1)
    for at in range(0, len(queries), STRIP):
        strip, strip_ids = queries[at:at + STRIP], query_ids[at:at + STRIP]
        q_codes, q_scales, q_errors = quantise(strip)
        q_lengths = ((q_codes * q_scales[:, None]) ** 2).sum(axis=1)
        squares = q_lengths[:, None] + lengths - 2 * q_scales[:, None] * scales * int8_product(q_codes, codes)
        about = np.sqrt(np.maximum(squares, 0))
        margin = q_errors[:, None] + errors + 1e-7 * (np.sqrt(q_lengths)[:, None] + np.sqrt(lengths))
        own = strip_ids[:, None] == ids
        most = np.where(own, np.inf, about + margin)
        bound = np.partition(most, min(k, most.shape[1]) - 1, axis=1)[:, min(k, most.shape[1]) - 1]
        for i, left in enumerate((about - margin <= bound[:, None]) & ~own):
            near = np.flatnonzero(left)
            distances = np.sqrt(((rows[near] - strip[i]) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], distances))[:k]
            yield strip_ids[i], ids[near][order], distances[order]


def _matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(-1, dim), table.column("id").to_numpy()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance) of each query's k nearest rows.

    Both frames have ``vec_id`` and ``embedding``.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
            F.size("embedding").alias("dim"))

    rows = clean(vectors).dropDuplicates(["id", "vector"])
    asked = clean(queries).dropDuplicates(["id"])
    n_row_blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    n_query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("row_block", block(n_row_blocks)).withColumn("query_block", every(n_query_blocks))
    asked = asked.withColumn("query_block", block(n_query_blocks)).withColumn("row_block", every(n_row_blocks))

    def tile(key, left, right):
        found = []
        if left.num_rows and right.num_rows:
            dim = key[0].as_py()
            (rows, ids), (strip, strip_ids) = _matrix(left, dim), _matrix(right, dim)
            found = [(q, i.tolist(), d.tolist()) for q, i, d in nearest_in_tile(strip, strip_ids, rows, ids, k)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "ids": pa.array(columns[1], pa.list_(pa.int64())),
                         "distances": pa.array(columns[2], pa.list_(pa.float64()))})

    def merge(key, lists):
        lists = [zip(d, i) for d, i in zip(lists.column("distances").to_pylist(), lists.column("ids").to_pylist())]
        best = list(islice(heapq.merge(*lists), k))
        return pa.table({"query_id": pa.array([key[0].as_py()] * len(best), pa.int64()),
                         "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "vec_id": pa.array([i for _, i in best], pa.int64()),
                         "score": pa.array([d for d, _ in best], pa.float64())})

    tiles = ["dim", "query_block", "row_block"]
    short = rows.groupBy(*tiles).cogroup(asked.groupBy(*tiles)).applyInArrow(
        tile, "query_id long, ids array<long>, distances array<double>")
    return short.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.pmod("vec_id", F.lit(100)) == 0))
