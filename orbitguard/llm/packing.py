"""Packing documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters for choosing what goes
together, and there are at most as many lengths as a sequence has places.  The
driver therefore plans with this small histogram: a subset-sum table over the
available lengths (a bitset) finds the combination that fills a sequence best,
the plan takes it as often as the counts allow, and goes on with the rest.
Pieces get their places from the plan by their rank within their length: the
task that cuts them counts its own, and prefix sums of the tasks' counts give
where each task starts.  So the pieces need no shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.llm.store import saved
from orbitguard.llm.subwords import encoder_of
from orbitguard.operators.joins import lookup_join


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, with how often each, whose sum is largest within ``room``.

    ``counts`` must be in descending order of length; longer pieces are preferred.
    """
    sums, steps = 1, []  # bit s: some choice has the sum s
    within = (1 << (room + 1)) - 1
    for length, count in counts.items():
        if length > room:
            continue
        left, copies = min(count, room // length), 1
        while left:  # 1, 2, 4 ... copies at once reach every number of copies
            copies = min(copies, left)
            steps.append((sums, length, copies))
            sums |= (sums << (length * copies)) & within
            left -= copies
            copies *= 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(how many sequences, their pieces by length) until no piece is left.

    Each combination holds the longest piece left and the fullest choice beside it.
    """
    counts = dict(sorted(((n, c) for n, c in histogram.items() if c), reverse=True))
    plan = []
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        chosen = fullest({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // c for n, c in chosen.items())
        plan.append((times, chosen))
        for n, c in chosen.items():
            counts[n] -= c * times
            if not counts[n]:
                del counts[n]
    return plan


def pack_documents(docs: DataFrame, folder: str, tokenizer: str, end_id: int, capacity: int = 2048, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece with its sequence and its place in it.

    A document is its text's ids and ``end_id``; a null text has only the end
    id.  Only documents longer than ``capacity`` are cut: their first piece
    takes the remainder, the others are full.  Columns: doc_id, piece, start
    (ids of the document before the piece), length, ids_crc32 (of the packed ids
    as little-endian unsigned 32-bit integers), the ids if asked for,
    sequence_id and offset.  Rows that share a document id are packed each on its own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"
    pieces = saved(rows.mapInArrow(_cutter(tokenizer, end_id, capacity), schema), folder, "pieces")
    counts = saved(pieces.groupBy("length", "part").count(), folder, "counts")
    histogram = {r.length: r.pieces for r in counts.groupBy("length").agg(F.sum("count").alias("pieces")).collect()}  # at most `capacity` rows
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    ranked = lookup_join(pieces, bases, ["length", "part"])
    out = ranked.select("doc_id", "piece", "start", "length", "ids", (F.col("base") + F.col("nth")).alias("rank"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, " + "ids array<int>, " * with_ids + "sequence_id long, offset long"
    return out.mapInArrow(_placer(plan_sequences(histogram, capacity), with_ids), schema)


def _cutter(tokenizer: str, end_id: int, capacity: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        kind = np.promote_types(encoder.dtype, np.min_scalar_type(end_id))
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                out = []
                some = batch.slice(at, 1000)
                for doc, text in zip(some["doc_id"].to_pylist(), some["text"], strict=True):
                    ids = np.append(encoder.encode(text.as_py()), kind.type(end_id)).astype(kind)
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        out.append((doc, k, a, b - a, ids[a:b].tobytes(), part, seen[b - a]))
                        seen[b - a] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids", "part", "nth")
                columns = list(zip(*out, strict=True)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return cut


def _placer(plan: list[tuple[int, dict[int, int]]], with_ids: bool) -> Callable:
    """Finds each piece's sequence: the plan hands out the ranks of a length in order."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}  # by length: first rank, copies a sequence, first sequence, offset
    used: dict[int, int] = {}
    sequence = 0
    for times, chosen in plan:
        offset = 0
        for length, copies in chosen.items():
            runs.setdefault(length, []).append((used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + copies * times
            offset += length * copies
        sequence += times
    tables = {length: np.array(r, np.int64).T for length, r in runs.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
            order = np.argsort(lengths, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                first, copies, sequence, offset = tables[int(lengths[own[0]])]
                k = np.searchsorted(first, ranks[own], "right") - 1
                into = ranks[own] - first[k]
                sequences[own] = sequence[k] + into // copies[k]
                offsets[own] = offset[k] + into % copies[k] * lengths[own]
            ids = [np.frombuffer(own.as_py(), f"<u{len(own.as_py()) // n}").astype("<u4") for own, n in zip(batch["ids"], lengths.tolist(), strict=True)]
            out = {name: batch[name] for name in ("doc_id", "piece", "start", "length")}
            out["ids_crc32"] = pa.array([zlib.crc32(own) for own in ids], pa.int64())
            if with_ids:
                edges = np.append(0, np.cumsum(lengths)).astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids).view(np.int32)))
            yield pa.RecordBatch.from_pydict(out | {"sequence_id": pa.array(sequences), "offset": pa.array(offsets)})

    return place
