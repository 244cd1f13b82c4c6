"""Fill-in-middle training texts, put together by a secondary sort.

A document is cut at two random places into prefix, middle and suffix, and its
parts are written in another order behind marks, so that a model learns to fill
a gap.  Texts are cut where they are read, into pieces of some thousand units
(a word with the white space before it).  One shuffle brings each document's
pieces together, sorted by their place in the output, and from then on they are
streamed: a task holds one piece at a time, however long the document is.

A null text counts as empty.  Documents are told apart by id and text, so
repeated or null ids do no harm, and each repeated row gets its own result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MARKS = (b"<P>", b"<M>", b"<S>")  # prefix, middle, suffix, in the order of the original text
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PIECE_UNITS = 1024
BATCH_BYTES = 8 << 20
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])

KEY = ["doc_id", "text_hash"]
FACTS = ["n", "form", "prefix_chars", "middle_chars"]
_FACT_TYPES = "n long, form string, prefix_chars long, middle_chars long"


def unit_edges(text: bytes) -> np.ndarray:
    """Where units begin and end: white space with the word after it, or white space at the end."""
    if not text:
        return np.zeros(1, np.int64)
    blank = BLANK[np.frombuffer(text, np.uint8)]
    return np.concatenate([[0], np.flatnonzero(~blank[:-1] & blank[1:]) + 1, [len(text)]])


def characters(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def draws(doc_id, seed: int) -> list[int]:
    """Four random numbers that depend on nothing but the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]


def arranged(doc_id, text: bytes, seed: int, moved_percent: int, suffix_first_percent: int, piece_units: int = PIECE_UNITS) -> tuple[tuple, list[bytes]]:
    """A document's facts (units, form, characters of prefix and middle) and its output as pieces."""
    edges = unit_edges(text)
    n = len(edges) - 1
    first, second, moved, suffix_first = draws(doc_id, seed)
    cut = lambda a, b: [text[edges[k] : edges[min(k + piece_units, b)]] for k in range(a, b, piece_units)] or [b""]
    if not text or moved % 100 >= moved_percent or any(mark in text for mark in MARKS):
        return (n, "plain", None, None), cut(0, n)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    form = "spm" if suffix_first % 100 < suffix_first_percent else "psm"
    parts = [cut(0, low), cut(low, high), cut(high, n)]
    pieces = []
    for part in ORDERS[form]:
        pieces += [MARKS[part] + parts[part][0], *parts[part][1:]]
    return (n, form, characters(text[: edges[low]]), characters(text[edges[low] : edges[high]])), pieces


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += size(row) + 64
        if held_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _stream(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, size: Callable[[tuple], int] = lambda row: 0) -> DataFrame:
    """Send each partition's rows through ``step``, one at a time."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _batches(step(_rows(batches)), arrow, size), schema)


def output_pieces(docs: DataFrame, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's output text in pieces, sorted by ``position`` within its partition.

    ``moved_percent`` of the documents are rearranged, ``suffix_first_percent``
    of those with the suffix first.  The others stay plain, as do empty texts
    and texts that hold one of the marks.  Joined in order, a document's pieces
    are its output.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))

    def cut(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in found:
            facts, pieces = arranged(doc_id, text, seed, moved_percent, suffix_first_percent)
            for position, piece in enumerate(pieces):
                yield doc_id, text_hash, position, *facts, piece

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash long, position int, {_FACT_TYPES}, piece binary"
    pieces = _stream(rows, cut, schema, size=lambda row: len(row[-1]))
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "position")


def _one_of_each(found: Iterator[tuple], place: slice) -> Iterator[tuple[tuple, int]]:
    """Each piece once, with the number of equal rows; equal documents' pieces lie side by side."""
    for _, same in groupby(found, key=lambda row: (row[0], row[1], row[place])):
        row = next(same)
        yield row, 1 + sum(1 for _ in same)


def output_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole output text: doc_id, n, form, prefix_chars, middle_chars, output."""

    def joined(found: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, _), own in groupby(_one_of_each(found, slice(2, 3)), key=lambda item: item[0][:2]):
            text, copies, facts = bytearray(), 1, ()
            for row, copies in own:
                facts = row[3:7]
                text += row[7]
            for _ in range(copies):
                yield doc_id, *facts, bytes(text)

    texts = _stream(pieces, joined, f"doc_id {dict(pieces.dtypes)['doc_id']}, {_FACT_TYPES}, output binary", size=lambda row: len(row[-1]))
    return texts.withColumn("output", F.col("output").cast("string"))


def output_digests(pieces: DataFrame) -> DataFrame:
    """One row per document: its facts, the SHA-256 of its output and that of the text restored from it.

    The output is digested as it streams by.  Its marks say which part of the
    original each piece belongs to; sorted again by that, inside the same
    partition and without another shuffle, the pieces are the original text.
    """
    doc_id = f"doc_id {dict(pieces.dtypes)['doc_id']}"

    def digested(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, own in groupby(_one_of_each(found, slice(2, 3)), key=lambda item: item[0][:2]):
            digest, part, copies, row = hashlib.sha256(), 0, 1, ()
            for row, copies in own:
                piece = row[7]
                digest.update(piece)
                if row[4] != "plain" and piece[:3] in MARKS:
                    part, piece = MARKS.index(piece[:3]), piece[3:]
                yield *key, part, row[2], None, None, None, None, piece, None, 1
            yield *key, len(MARKS), 0, *row[3:7], None, digest.hexdigest(), copies

    def restored(found: Iterator[tuple]) -> Iterator[tuple]:
        for (own_id, _), own in groupby(found, key=lambda row: row[:2]):
            digest = hashlib.sha256()
            for row in own:
                if row[2] < len(MARKS):
                    digest.update(row[8])
                else:
                    yield from [(own_id, *row[4:8], row[9], digest.hexdigest())] * row[10]

    parts = _stream(pieces, digested, f"{doc_id}, text_hash long, part int, position int, {_FACT_TYPES}, piece binary, output_sha256 string, copies long", size=lambda row: len(row[8] or b""))
    again = parts.sortWithinPartitions(*KEY, "part", "position")
    return _stream(again, restored, f"{doc_id}, {_FACT_TYPES}, output_sha256 string, restored_sha256 string")


def restore(output: str, form: str) -> str:
    """The original text of one output."""
    if form == "plain":
        return output
    marks = [mark.decode() for mark in MARKS]
    starts = sorted((output.index(mark), part) for part, mark in enumerate(marks))
    ends = [at for at, _ in starts[1:]] + [len(output)]
    found = {part: output[at + 3 : end] for (at, part), end in zip(starts, ends, strict=True)}
    return "".join(found[part] for part in range(len(marks)))
