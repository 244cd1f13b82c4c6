"""Finding benchmark passages in documents: a set join with prefix filtering.

An item is looked for as windows of successive words.  A window occurs in a
document only if all its shingles do, so it is enough to look up one of them:
the rarest.  Each document looks up its own shingles among these prefix
shingles; a match fixes where the window would have to start, which must lie
within the document, and then all words of the window are compared.

The windows are kept as files of bounded size in the run folder.  A task holds
one of them at a time, so the benchmark may be of any size.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.llm.store import new_file, read_file
from orbitguard.llm.words import WordHashes, alphanumeric_words, shingles

WINDOW = 13  # words
SHINGLE = 3  # words of a prefix shingle, fewer for shorter windows
FILE_WINDOWS = 500_000  # windows held at once


def benchmark_windows(items: DataFrame, folder: str, id_col: str = "item_id", text_col: str = "text") -> list[str]:
    """Write every item's distinct windows to files of the run folder; returns their names.

    An item with fewer words than a window is one window of its own; one
    without words has none.
    """
    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    files = rows.where("text is not null").mapInArrow(_window_files(folder), "name string").collect()
    return sorted(r.name for r in files)


def _window_files(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, names, items, windows = WordHashes(), [], [], []

        def flush() -> None:
            if windows:
                name = f"windows-{TaskContext.get().partitionId()}-{len(names)}.npz"
                size = np.array([len(w) for w in windows])
                words = np.zeros((len(windows), WINDOW), np.uint64)
                for k, w in enumerate(windows):
                    words[k, : len(w)] = w
                packed = io.BytesIO()
                np.savez(packed, words=words, size=size, items=np.array(items, np.str_))
                with new_file(folder, name) as out:
                    out.write(packed.getvalue())
                names.append(name)
                items.clear()
                windows.clear()

        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = hashes.of(alphanumeric_words(text))
                for at in range(max(1, len(words) - WINDOW + 1) if len(words) else 0):
                    items.append(item or "")
                    windows.append(words[at : at + WINDOW])
                    if len(windows) >= FILE_WINDOWS:
                        flush()
        flush()
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    return write


class WindowIndex:
    """The windows of one file, found by their rarest shingle."""

    def __init__(self, folder: str, name: str):
        with read_file(folder, name) as f:
            data = np.load(io.BytesIO(f.read()))
        _, first, which = np.unique(np.column_stack([data["words"], data["size"].astype(np.uint64)]), axis=0, return_index=True, return_inverse=True)
        self.words, self.size = data["words"][first], data["size"][first]
        self.items = defaultdict(list)
        for window, item in zip(which.ravel().tolist(), data["items"].tolist(), strict=True):
            self.items[window].append(item)
        own = {w: [shingles(self.words[k, :n], w) for k, n in enumerate(self.size) if min(n, SHINGLE) == w] for w in range(1, SHINGLE + 1)}
        self.by_width = {}
        for width, lists in own.items():
            if not lists:
                continue
            windows = np.flatnonzero(np.minimum(self.size, SHINGLE) == width)
            values, counts = np.unique(np.concatenate(lists), return_counts=True)
            keys, offsets = np.empty(len(windows), np.uint64), np.empty(len(windows), np.int64)
            for k, shingle in enumerate(lists):  # rarest first, ties by value: one order for all windows
                rarity = counts[np.searchsorted(values, shingle)]
                offsets[k] = np.lexsort((shingle, rarity))[0]
                keys[k] = shingle[offsets[k]]
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[keys >> np.uint64(44)] = True
            self.by_width[width] = (seen, keys[order], offsets[order], windows[order])

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in a document's word hashes which windows start."""
        starts, found = [], []
        for width, (seen, keys, offsets, windows) in self.by_width.items():
            shingle = shingles(words, width)
            at = np.flatnonzero(seen[shingle >> np.uint64(44)])
            low, high = (np.searchsorted(keys, shingle[at], side) for side in ("left", "right"))
            matches = high - low
            at, low, matches = (x[matches > 0] for x in (at, low, matches))
            if not len(at):
                continue
            first = np.repeat(low - np.cumsum(matches) + matches, matches) + np.arange(matches.sum())
            start, window = np.repeat(at, matches) - offsets[first], windows[first]
            fits = (start >= 0) & (start + self.size[window] <= len(words))
            start, window = start[fits], window[fits]
            equal = np.ones(len(start), bool)
            for k in range(WINDOW):
                inside = k < self.size[window]
                equal &= ~inside | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
            starts.append(start[equal])
            found.append(window[equal])
        none = np.empty(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *found])


def benchmark_overlap(docs: DataFrame, items: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, how many of its words lie in benchmark windows, and of which items.

    Columns: doc_id, n_words, n_hit, n_items, item_ids (sorted as strings),
    items_sha256 (of the comma-joined item ids) and contaminated: whether at
    least a twentieth of the words, and one at least, is hit.  A null or empty
    text has no words.  Without items nothing is hit.  Repeated rows are each
    judged; a null item id counts as an empty one.
    """
    names = benchmark_windows(items, folder)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_hit long, item_ids array<string>"
    hits = rows.mapInArrow(_matcher(folder, names), schema)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "item_ids",
    )


def _matcher(folder: str, names: list[str], only_clean: bool = False) -> Callable:
    """Judges each row; with ``only_clean`` the rows that are not contaminated pass as they are."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        only = WindowIndex(folder, names[0]) if len(names) == 1 else None
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                docs = [hashes.of(alphanumeric_words(text.as_py())) for text in some["text"].cast(pa.binary())]
                hit = [np.zeros(len(words) + 1, np.int64) for words in docs]  # +1 where a window starts, -1 behind its end
                items: list[set[str]] = [set() for _ in docs]
                for name in names:
                    index = only or WindowIndex(folder, name)
                    for words, edges, own in zip(docs, hit, items, strict=True):
                        starts, windows = index.occurrences(words)
                        if len(starts):
                            np.add.at(edges, starts, 1)
                            np.add.at(edges, starts + index.size[windows], -1)
                            own.update(item for w in set(windows.tolist()) for item in index.items[w])
                counts = [int((np.cumsum(edges) > 0).sum()) for edges in hit]
                if only_clean:
                    clean = [not n or 20 * n < len(words) for n, words in zip(counts, docs, strict=True)]
                    yield some.filter(pa.array(clean, pa.bool_()))
                    continue
                columns = [
                    some["doc_id"],
                    pa.array([len(words) for words in docs], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([sorted(own) for own in items], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "item_ids"])

    return match


def without_benchmark(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Each row is judged by its own text where it is read, whatever its id.
    """
    return docs.mapInArrow(_matcher(folder, benchmark_windows(items, folder), only_clean=True), docs.schema)
