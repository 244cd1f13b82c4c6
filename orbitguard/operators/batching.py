"""Count batches: whole frames, closed once a batch holds at least N readings.

Each cut depends on where the previous batch closed, so no window expresses
it.  The frames of a file are cut in chunks of consecutive frames instead:

1. per chunk, a transfer table gives, for every fill the chunk could start
   with (0 to N-1), the fill it ends with and the batches it closes;
2. per file, the transfer tables are chained in chunk order, which gives each
   chunk its starting fill and the batches closed before it;
3. per chunk again, the frames are labelled from that start.

Steps 1 and 3 run in parallel over all chunks of all files; step 2 holds one
small row per chunk of a file, so no task ever holds all frames of a big file.
Every step sees only two integers per frame, never the readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.operators.joins import lookup_join

DEFAULT_BATCH_SIZE = 1000
# Frames per chunk of a file for the parallel cut.
CHUNK_FRAMES = 1 << 16

BATCH_SCHEMA = "source_file string, frame_no bigint, batch_no bigint"


def greedy_batches(sizes: np.ndarray, n: int, start_fill: int = 0) -> np.ndarray:
    """Batch number (from 1) of each frame, given frame sizes in order.

    A batch closes right after the first frame that brings it to at least
    ``n`` readings; ``n`` = 0 closes every frame.  ``start_fill`` is what the
    open batch already holds before the first frame.
    """
    out = np.empty(len(sizes), dtype=np.int64)
    batch, fill = 1, start_fill
    for i, size in enumerate(sizes.tolist()):
        out[i] = batch
        fill += size
        if fill >= n:
            batch += 1
            fill = 0
    return out


def transfer_table(sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start fill 0..max(n, 1)-1: the end fill and the batches closed over ``sizes``."""
    fill = np.arange(max(n, 1), dtype=np.int64)
    closed = np.zeros(len(fill), dtype=np.int64)
    for size in sizes.tolist():
        fill += size
        done = fill >= n
        closed += done
        fill[done] = 0
    return fill, closed


def count_batches(frame_sizes: DataFrame, n: int = DEFAULT_BATCH_SIZE, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Label each frame of each file with its count batch.

    ``frame_sizes`` has source_file, frame_no (1, 2, ... per file) and
    n_readings, one row per frame.
    """
    sizes = frame_sizes.select(
        "source_file", "frame_no", "n_readings",
        F.floor((F.col("frame_no") - 1) / chunk_frames).cast("long").alias("_chunk"),
    )

    def transfer(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("frame_no")
        end_fill, closed = transfer_table(pdf["n_readings"].to_numpy(dtype=np.int64), n)
        return pd.DataFrame({
            "source_file": [pdf["source_file"].iloc[0]], "_chunk": [int(pdf["_chunk"].iloc[0])],
            "end_fill": [end_fill.tolist()], "closed": [closed.tolist()],
        })

    summaries = sizes.groupBy("source_file", "_chunk").applyInPandas(
        transfer, "source_file string, _chunk long, end_fill array<long>, closed array<long>"
    )

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        start, before, starts, befores = 0, 0, [], []
        for end_fill, closed in zip(pdf["end_fill"], pdf["closed"]):
            starts.append(start)
            befores.append(before)
            before += int(closed[start])
            start = int(end_fill[start])
        return pd.DataFrame({"source_file": pdf["source_file"].to_numpy(), "_chunk": pdf["_chunk"].to_numpy(),
                             "_start": starts, "_before": befores})

    starts = summaries.groupBy("source_file").applyInPandas(
        chain, "source_file string, _chunk long, _start long, _before long"
    )

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("frame_no")
        start, before = int(pdf["_start"].iloc[0]), int(pdf["_before"].iloc[0])
        batches = greedy_batches(pdf["n_readings"].to_numpy(dtype=np.int64), n, start) + before
        return pd.DataFrame({"source_file": pdf["source_file"].to_numpy(),
                             "frame_no": pdf["frame_no"].to_numpy(dtype=np.int64), "batch_no": batches})

    return lookup_join(sizes, starts, ["source_file", "_chunk"]).groupBy("source_file", "_chunk").applyInPandas(
        label, BATCH_SCHEMA
    )
