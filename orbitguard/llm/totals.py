"""Sums of large arrays that every task computes over its own rows."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = 32  # parts of an array that are added up apart from each other


def array_total(rows: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of the ``size`` whole numbers that ``compute`` makes of a task's batches.

    Whole numbers add up to the same total in any order.
    """
    edges = np.linspace(0, size, BLOCKS + 1).astype(np.int64)
    names, schema = ["block", "part"], "block int, part binary"

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = compute(batches).astype(np.int64, copy=False)
        packed = {k: zlib.compress(own[a:b].tobytes(), 1) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if own[a:b].any()}
        yield pa.RecordBatch.from_arrays([pa.array(packed.keys(), pa.int32()), pa.array(packed.values(), pa.binary())], names)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["part"], strict=True):
                own = np.frombuffer(zlib.decompress(part.as_py()), np.int64)
                sums[block] = sums[block] + own if block in sums else own
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names)

    total = np.zeros(size, np.int64)
    found = rows.mapInArrow(parts, schema).repartition(BLOCKS, "block").mapInArrow(added, schema).toArrow()
    for block, part in zip(found["block"].to_pylist(), found["part"].to_pylist(), strict=True):
        total[edges[block] : edges[block + 1]] = np.frombuffer(part, np.int64)
    return total
