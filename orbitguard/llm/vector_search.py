"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Each vector is turned by one random rotation and keeps one bit per dimension,
its length and how well the bits point its way.  From these, inner products are
estimated with a known error bound.  A block of queries meets a block of codes:
the best estimates are computed exactly first, and then every vector whose
estimate could still reach the list within the bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192  # vectors of a block of codes
QUERY_BLOCK = 1024
BOUND = 1.9  # standard errors of an estimate that the bound covers


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, the vectors' lengths, and the cosine between each vector and its bits."""
    turned = vectors.astype(np.float64) @ rotation(vectors.shape[1])
    largest = np.abs(turned).max(axis=1)  # squares of very large or small values would be lost
    relative = np.linalg.norm(turned / largest[:, None], axis=1)
    cosines = np.abs(turned / largest[:, None]).sum(axis=1) / (relative * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), largest * relative, cosines


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows whose vector can take part: finite and not zero."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query with the rows of ``vectors`` of other ids.

    Columns: query_id, rank (from 1), vec_id, score (in double precision, on
    the original vectors).  Ties go to the smaller id; with fewer candidates,
    all are returned.  Null, zero or non-finite vectors take no part, nor do
    those, in either table, of another size than most of ``vectors``.
    """
    candidates, asking = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    sizes = candidates.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").head()
    common = F.size("v") == (sizes.n if sizes else 0)
    codes = _blocks(candidates.where(common), BLOCK, coded=True)
    asked = _blocks(asking.where(common), QUERY_BLOCK, coded=False)
    pairs = codes.crossJoin(asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")))  # of blocks, not of rows
    found = pairs.repartition("ids", "query_ids").mapInArrow(_searcher(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, size: int, coded: bool) -> DataFrame:
    """Rows packed into blocks of up to ``size``: one row of flat arrays each."""
    spread = rows.repartition(1 + rows.count() // size)
    return spread.mapInArrow(_packer(size, coded), "ids binary, vectors binary, bits binary, lengths binary, cosines binary")


def _packer(size: int, coded: bool) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, waiting = [], [], 0

        def block() -> pa.RecordBatch:
            own = np.concatenate(vectors)
            extra = encode(own) if coded else (np.empty(0),) * 3
            values = (np.concatenate(ids), own, *extra)
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in values], ["ids", "vectors", "bits", "lengths", "cosines"])

        for batch in batches:
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                ids.append(some["id"].to_numpy())
                vectors.append(some["v"].flatten().to_numpy().reshape(some.num_rows, -1))
                waiting += some.num_rows
                if waiting >= size:
                    yield block()
                    ids, vectors, waiting = [], [], 0
        if waiting:
            yield block()

    return pack


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, code: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions whose inner product may be among the ``k`` largest."""
    bits, lengths, cosines = code
    size = vectors.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=size) * 2.0 - 1) / np.sqrt(size)
    estimates = ((queries @ rotation(size)) @ signs.T) * (lengths / cosines)
    errors = lengths * np.sqrt(np.maximum(0, 1 - cosines**2)) / cosines * BOUND / np.sqrt(max(1, size - 1))
    own = query_ids[:, None] == ids[None, :]
    near = ~own
    if len(ids) > 2 * k:
        first = np.argpartition(np.where(own, np.inf, -estimates), 2 * k, axis=1)[:, : 2 * k]
        exact = np.einsum("qd,qcd->qc", queries, vectors[first])
        exact[np.take_along_axis(own, first, axis=1)] = -np.inf
        reached = np.partition(exact, -k, axis=1)[:, -k] - 1e-9  # k candidates are at least this near
        near = estimates + errors * np.linalg.norm(queries, axis=1)[:, None] >= reached[:, None]
        np.put_along_axis(near, first, True, axis=1)
        near &= ~own
    return np.nonzero(near)


def _searcher(k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["query_vectors"]).reshape(len(query_ids), -1)
                code = np.frombuffer(row["bits"], np.uint8).reshape(len(ids), -1), np.frombuffer(row["lengths"]), np.frombuffer(row["cosines"])
                for at in range(0, len(query_ids), 128):
                    q, v = search_block(queries[at : at + 128], query_ids[at : at + 128], vectors, ids, code, k)
                    q += at
                    scores = np.concatenate([np.empty(0), *((queries[q[i : i + 50_000]] * vectors[v[i : i + 50_000]]).sum(axis=1) for i in range(0, len(q), 50_000))])
                    order = np.lexsort((ids[v], -scores, q))
                    q, v, scores = q[order], v[order], scores[order]
                    starts = np.flatnonzero(np.diff(q, prepend=-1))
                    place = np.arange(len(q)) - np.repeat(starts, np.diff(starts, append=len(q)))
                    top = place < k
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[q[top]]), pa.array(ids[v[top]]), pa.array(scores[top])], ["query_id", "vec_id", "score"])

    return search
