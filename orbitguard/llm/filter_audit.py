"""How filters interact: what each one removes at every step of every order.

Filters that run one after another hide each other's work: what one removes, the
next never sees.  This report replays all orders at once.  A document's failures
are a row of a mask matrix, and the places of the filters in each order are an
inverse permutation.  Combined by minimum (a filter that the document passes
counts as never), they give the step that removes the document in each order.
From those steps follow what every step removes and keeps, which removals were
redundant, what only one filter catches, and each filter's Shapley value.

Documents that fail the same filters fare alike, so Spark first counts them by
part and set of failures.  A part then has at most 2^k rows for k filters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEVER = np.iinfo(np.int64).max


def filter_places(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the place (from 0) of every filter in each order."""
    orders = np.array(list(permutations(range(filters))), np.int64).reshape(-1, filters)
    return orders, np.argsort(orders, axis=1)


def removal_steps(failed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place of the first failed filter, for each set of failures and each order; NEVER if all pass."""
    return np.where(failed[:, None, :], places[None, :, :], NEVER).min(axis=2, initial=NEVER)


def part_report(masks: np.ndarray, weights: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """The counts of one part, each an array of orders by steps.

    ``masks`` holds sets of failures as bits; ``weights`` has a row for each:
    documents, good ones and toxic ones.
    """
    orders, places = filter_places(filters)
    failed = (masks[:, None] >> np.arange(filters)) & 1 == 1
    step = removal_steps(failed, places)
    shape = orders.shape
    removed = np.zeros((3, *shape), np.int64)
    gone, order = np.nonzero(step < NEVER)
    for k in range(3):
        np.add.at(removed[k], (order, step[gone, order]), weights[gone, k])
    # An order's filter at each step fails these documents; those removed before that step are redundant.
    fails = np.einsum("mf,m->f", failed.astype(np.int64), weights[:, 0])[orders]
    alone = np.einsum("mf,m->f", (failed & (failed.sum(axis=1) == 1)[:, None]).astype(np.int64), weights[:, 0])[orders]
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, removed[0])
    return {
        "kept": weights[:, 0].sum() - removed[0].cumsum(axis=1),
        "removed": removed[0],
        "redundant": fails - removed[0],
        "unique_fails": alone,
        "good_lost": removed[1],
        "toxic_lost": removed[2],
        "shapley": shapley[orders],
    }


def filter_interactions(flagged: DataFrame, filters: str, part: Column, good: Column, toxic: Column, count: Column | None = None) -> DataFrame:
    """One row per part, order of ``filters`` and step, steps that remove nothing included.

    ``flagged`` has an integer column ``failures`` whose bit k is set where the
    k-th filter of ``filters`` (one letter each) rejects the document; a null
    counts as no failure.  ``count`` is for rows that stand for several
    documents.  A null part is the empty string and a null label is neither
    good nor toxic.  An empty table gives an empty report.

    Columns: part, filter_order, step (from 1), kept (after the step), removed,
    redundant (the step's filter rejects them, but an earlier one was faster),
    unique_fails (no other filter rejects them), good_lost, toxic_lost, shapley
    (the filter's removals summed over all orders).
    """
    one = F.lit(1) if count is None else count
    counts = flagged.groupBy(F.coalesce(part, F.lit("")).alias("part"), F.coalesce("failures", F.lit(0)).cast("long").alias("failures")).agg(
        F.sum(one).cast("long").alias("documents"),
        F.sum(F.when(good, one).otherwise(0)).cast("long").alias("good"),
        F.sum(F.when(toxic, one).otherwise(0)).cast("long").alias("toxic"),
    )
    orders, _ = filter_places(len(filters))
    names = ["".join(filters[k] for k in order) for order in orders]
    steps = len(orders) * len(filters)

    def report(rows: pa.Table) -> pa.Table:
        weights = np.stack([rows[c].to_numpy() for c in ("documents", "good", "toxic")], axis=1)
        found = part_report(rows["failures"].to_numpy(), weights, len(filters))
        head = {
            "part": pa.array([rows["part"][0].as_py()] * steps, pa.string()),
            "filter_order": pa.array(np.repeat(names, len(filters)), pa.string()),
            "step": pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))),
        }
        return pa.table(head | {name: values.ravel() for name, values in found.items()})

    longs = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInArrow(report, f"part string, filter_order string, step int, {longs}")


# The filters of the production report, by letter.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))


def text_failures(text: bytes) -> int:
    """Filters that judge a text by itself, as bits.

    A: under 100 words; B: under 80 % of the words distinct; C: over 10 % capital
    letters; D: any of the symbols ``#$%&*|``.
    """
    words = text.split()  # at ASCII white space
    length = np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * length, len(text.translate(None, SYMBOLS)) < len(text)
    return sum(bit << k for k, bit in enumerate(failed))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of the filters A to E reject the documents, as counts of like documents.

    E rejects a text that a document with a smaller id has too.  Equal texts fail
    the other filters alike, so they are counted by text, language and labels
    first, however many there are; then the count that holds the smallest id has
    one document that passes E.  A null text is empty, and of rows that repeat
    an id, all but one count as copies.

    Columns: lang, quality, toxic, failures (bits in the order of ``FILTERS``), documents.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch["text"]]
            hashes = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            failed = pa.array(map(text_failures, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], hashes, failed], ["doc_id", "lang", "text_hash", "failures"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"))
    judged = rows.mapInArrow(judge, f"doc_id {dict(rows.dtypes)['doc_id']}, lang string, text_hash binary, failures long")
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    like = ["text_hash", "lang", "quality", "toxic", "failures"]
    counts = judged.join(known, "doc_id", "left").groupBy(*like).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    # A text has one row here for each language and label it occurs with.
    first = F.row_number().over(Window.partitionBy("text_hash").orderBy(F.asc_nulls_last("first_id"))) == 1
    copy, originals = 1 << FILTERS.index("E"), F.when(first, 1).otherwise(0)
    split = F.array(
        F.struct(F.col("failures").alias("failures"), originals.alias("documents")),
        F.struct(F.col("failures").bitwiseOR(F.lit(copy)).alias("failures"), (F.col("documents") - originals).alias("documents")),
    )
    return counts.withColumn("split", split).select("lang", "quality", "toxic", F.inline("split")).where("documents > 0")
