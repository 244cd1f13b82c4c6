"""Token-id files: flat unsigned integers with 64-bit document offsets.

A folder of token files holds, for each part ``k``:

* ``k.ids``: the ids of its documents one after the other, as little-endian
  unsigned integers of the narrowest type that holds the vocabulary;
* ``k.offsets``: 64-bit integers, where each document ends within the part;
* ``k.docs``: the documents' 64-bit ids;

and ``manifest.json``, written last, with the integer type and each part's
number of documents, number of ids and base: the number of ids in all parts
before it.  Parts are in document order.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.llm.store import mapped, new_file, read_file
from orbitguard.llm.subwords import encoder_of

NO_ID = np.iinfo(np.int64).min  # stands for a null document id in .docs files


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Encode every text, append ``end_id`` and write the ids in ascending document order.

    Returns the manifest.  A null text has only the end id.  Rows that share a
    document id are all kept, ordered by their text; null ids come first.  An
    empty table gives a manifest without parts.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    written = ordered.mapInArrow(_writer(folder, tokenizer, end_id), "part int, docs long, ids long, type string").collect()
    parts, base = [], 0
    for row in sorted(written):
        parts.append({"part": row.part, "docs": row.docs, "ids": row.ids, "base": base})
        base += row.ids
    manifest = {"type": written[0].type if written else "<u4", "end_id": end_id, "parts": parts}
    with new_file(folder, "manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def _writer(folder: str, tokenizer: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        ends, ids = [], []
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = encoder_of(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        with new_file(folder, f"{part}.ids") as out:
            while first is not None:
                for text in first["text"]:
                    coded = encoder.encode(text.as_py())
                    out.write(coded.tobytes() + end)
                    total += len(coded) + 1
                    ends.append(total)
                ids.append(first["id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
                first = next(batches, None)
        with new_file(folder, f"{part}.offsets") as out:
            out.write(np.array(ends, "<i8").tobytes())
        with new_file(folder, f"{part}.docs") as out:
            out.write(np.concatenate(ids).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "docs": len(ends), "ids": total, "type": encoder.dtype.str}],
            pa.schema([("part", pa.int32()), ("docs", pa.int64()), ("ids", pa.int64()), ("type", pa.string())]),
        )

    return write


def read_manifest(folder: str) -> dict:
    with read_file(folder, "manifest.json") as f:
        return json.loads(f.read())


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers
    the ids as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(folder)
    parts = manifest["parts"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    slots = spark.range(0, len(parts), 1, max(1, len(parts)))
    return slots.mapInArrow(_reader(folder, manifest["type"], parts, with_ids), schema)


def _reader(folder: str, kind: str, parts: list[dict], with_ids: bool) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["id"].to_pylist():
                name, base = parts[k]["part"], parts[k]["base"]
                ids, ends, docs = (mapped(folder, f"{name}.{x}", t) for x, t in (("ids", kind), ("offsets", "<i8"), ("docs", "<i8")))
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(docs), 2000):
                    span = slice(at, at + 2000)
                    own = [ids[a:b].astype("<u4") for a, b in zip(starts[span], ends[span], strict=True)]
                    columns = {
                        "doc_id": pa.array(docs[span], mask=docs[span] == NO_ID),
                        "start": pa.array(starts[span] + base),
                        "n_tokens": pa.array(ends[span] - starts[span]),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64()),
                    }
                    if with_ids:
                        columns["ids"] = pa.array([x.astype("i4") for x in own], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)

    return read
