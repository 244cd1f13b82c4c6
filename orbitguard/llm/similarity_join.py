"""Joining documents whose word n-grams have a high Jaccard similarity.

Two sets that are similar enough share one of their rarest n-grams, so only a
rare-first prefix of each set is joined.  Size, the place of the shared n-gram
in both sets, and a bound on how much the sets differ (the suffix filter) drop
most candidates; each pair that is left is verified once on the whole sets.

Groups of many near copies would make every pair of their members a candidate.
Equal sets are therefore one class from the start.  Then one member of each
n-gram's documents, the pivot, is compared with the others; and only documents
that this leaves in different components are compared with each other.  No link
between components can be missed, since every candidate pair is either tested
or already connected.  Near copies share many n-grams: each one knows the few
before it in its documents, and leaves a pair that shares one of those to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.llm.components import connected
from orbitguard.llm.store import saved
from orbitguard.llm.words import WordHashes, mix, shingle_set, spaced_words
from orbitguard.operators.joins import lookup_join

SKETCH_BITS = 22  # log2 of the counters that estimate how common an n-gram is
SKETCH_BLOCKS = 64
PARITIES = 8  # 64-bit words of a set's parity signature
LOOK_BACK = 6  # n-grams before a shared one that are searched for another shared one


def _parity(ngrams: np.ndarray) -> np.ndarray:
    """For each of 512 classes of n-grams, whether the set holds an odd number of them."""
    odd = np.bincount((ngrams & np.uint64(64 * PARITIES - 1)).astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def _survey(words: int) -> Callable:
    """Per document its set's size, key and signature; per task the blocks of its n-gram counts."""
    columns = ["id", "size", "key", *(f"p{k}" for k in range(PARITIES))]

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            sizes, keys, parities = [], [], []
            for text in batch["text"]:
                ngrams = shingle_set(hashes.of(spaced_words(text.as_py())), words)
                np.add.at(counts, (ngrams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
                sizes.append(len(ngrams))
                keys.append(int(np.bitwise_xor.reduce(mix(ngrams + np.uint64(len(ngrams))), initial=0)))
                parities.append(_parity(ngrams))
            signature = np.array(parities, np.int64).reshape(-1, PARITIES).T
            values = [batch["id"], pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), *map(pa.array, signature)]
            none = pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([*values, *none], [*columns, "block", "counts"])
        packed = [zlib.compress(block.tobytes(), 1) for block in np.split(counts, SKETCH_BLOCKS)] if counts.any() else []
        empty = [pa.nulls(len(packed), pa.int64()) for _ in columns]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], [*columns, "block", "counts"])

    return survey


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
            own = np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
            totals[block] = totals[block] + own if block in totals else own
    yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "counts"])


def _prefixes(words: int, percent: int, sketch) -> Callable:
    """The rarest n-grams of each set, as many as any similar set must share one of."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, common = WordHashes(), sketch.value
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for text in batch["text"]:
                ngrams = shingle_set(hashes.of(spaced_words(text.as_py())), words)
                if not len(ngrams):
                    continue
                key = np.bitwise_xor.reduce(mix(ngrams + np.uint64(len(ngrams))), initial=0)
                size = len(ngrams)
                length = size - -(-percent * size // 100) + 1
                rarity = common[(ngrams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                if length < len(ngrams):  # the sort below needs only the n-grams up to the last rarity taken
                    near = rarity <= np.partition(rarity, length - 1)[length - 1]
                    ngrams, rarity = ngrams[near], rarity[near]
                prefix = ngrams[np.lexsort((ngrams, rarity))[:length]]
                out[0].append(prefix)
                out[1].append(np.full(len(prefix), key, np.uint64))
                out[2].append(np.arange(len(prefix), dtype=np.int64))
                out[3].append(np.full(len(prefix), size, np.int64))
            if out[0]:
                columns = [pa.array(np.concatenate(c).view(np.int64)) for c in out]
                yield pa.RecordBatch.from_arrays(columns, ["ngram", "key", "place", "size"])

    return postings


def _needed(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """How many n-grams similar sets of these sizes share."""
    return F.ceil(percent * (a("size") + b("size")) / F.lit(100 + percent) - 1e-9)


def _places_allow(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """Size and positional filters on two documents that share an n-gram of their prefixes."""
    sizes = F.least(a("size"), b("size")) * 100 >= F.greatest(a("size"), b("size")) * percent
    # Before the shared n-gram and behind it, no more can be shared than the smaller part holds.
    reach = F.least(a("place"), b("place")) + F.least(a("size") - a("place"), b("size") - b("place"))
    return sizes & (reach >= _needed(a, b, percent))


def _signatures_allow(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """Suffix filter: the sets differ in at least as many n-grams as their signatures differ in bits."""
    differing = sum((F.bit_count(a(f"p{k}").bitwiseXOR(b(f"p{k}"))) for k in range(PARITIES)), F.lit(0))
    return differing <= a("size") + b("size") - 2 * _needed(a, b, percent)


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int, folder: str, step: str) -> DataFrame:
    """The pairs of keys whose whole sets are similar, each compared once."""
    pairs = saved(pairs.distinct(), folder, f"{step}-pairs")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = keys.join(classes, "key").select("id")
    sets = saved(lookup_join(docs, wanted, ["id"], "left_semi").mapInArrow(_sets(words), "key long, ngrams binary").dropDuplicates(["key"]), folder, f"{step}-sets")
    left, right = (sets.select(F.col("key").alias(k), F.col("ngrams").alias(f"{k}_ngrams")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").mapInArrow(_compared(percent), "a long, b long")


def _sets(words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            own = [shingle_set(hashes.of(spaced_words(text.as_py())), words) for text in batch["text"]]
            keys = np.array([np.bitwise_xor.reduce(mix(s + np.uint64(len(s))), initial=0) for s in own], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([s.tobytes() for s in own], pa.binary())], ["key", "ngrams"])

    return sets


def _compared(percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch["a_ngrams"], batch["b_ngrams"], strict=True):
                one, other = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                shared = len(one) + len(other) - len(np.union1d(one, other))
                similar.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return compare


def similar_groups(docs: DataFrame, folder: str, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when the sets of their ``words``-word n-grams have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest document id that links lead to.  A text of fewer words is one
    n-gram; a null or empty one has none and stays alone.  Words lie between
    white space, A-Z lower-cased.  Repeated rows are repeated in the result.
    n-grams and sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signature = [f"p{k}" for k in range(PARITIES)]
    schema = "id long, size long, key long, " + ", ".join(f"{p} long" for p in signature) + ", block int, counts binary"
    surveyed = saved(texts.mapInArrow(_survey(words), schema), folder, "survey")
    members = surveyed.where("block is null").select("id", "size", "key")
    classes = surveyed.where("size > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("size").alias("size"), *(F.first(p).alias(p) for p in signature))
    blocks = surveyed.where("block is not null").select("block", "counts").repartition(16, "block").mapInArrow(_summed, "block int, counts binary")
    common = np.zeros(1 << SKETCH_BITS, np.uint32)  # of one size for any input
    for row in blocks.collect():
        common[row.block * (len(common) // SKETCH_BLOCKS) :][: len(common) // SKETCH_BLOCKS] = np.frombuffer(row.counts, np.uint32)
    sketch = spark.sparkContext.broadcast(common)

    postings = saved(texts.mapInArrow(_prefixes(words, percent, sketch), "ngram long, key long, place long, size long"), folder, "postings")
    # n-grams that the prefixes of several classes share; of those with the same classes, one is enough.
    # Copies of a document weigh alike in all its n-grams, so they need not be removed first.
    who = F.sum(F.shiftrightunsigned(F.xxhash64("key"), 30)).alias("who")
    lists = postings.groupBy("ngram").agg(F.min("key").alias("pivot"), F.max("key").alias("last"), who).where("pivot < last")
    lists = saved(lists.groupBy("pivot", "last", "who").agg(F.min("ngram").alias("ngram")).select("ngram", "pivot"), folder, "lists")
    shared = saved(lookup_join(postings, lists, ["ngram"]).distinct(), folder, "shared")

    a, b = shared.where("key = pivot").alias("a"), shared.where("key > pivot").alias("b")
    of_a, of_b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    both = F.col("a.key").alias("a"), F.col("b.key").alias("b")
    # At most one pair for each shared n-gram of a document, so signatures can wait until the pairs are distinct.
    pairs = a.join(b, (of_a("ngram") == of_b("ngram")) & _places_allow(of_a, of_b, percent)).select(*both).distinct()
    signed = classes.select("key", "size", *signature)
    tested = pairs.join(signed.alias("x"), F.col("a") == F.col("x.key")).join(signed.alias("y"), F.col("b") == F.col("y.key"))
    tested = tested.where(_signatures_allow(lambda c: F.col(f"x.{c}"), lambda c: F.col(f"y.{c}"), percent)).select("a", "b")
    links = saved(_verified(tested, texts, classes, words, percent, folder, "pivot"), folder, "pivot-links")
    labels = connected(links, f"{folder}/pivot-components")

    labelled = shared.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    open_ngrams = labelled.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("ngram")
    earlier = Window.partitionBy("key").orderBy("place").rowsBetween(-LOOK_BACK, -1)
    rest = lookup_join(labelled, open_ngrams, ["ngram"]).withColumn("earlier", F.collect_list("ngram").over(earlier))
    rest = saved(rest.join(signed.drop("size"), "key"), folder, "open")
    a, b = rest.where("key > pivot").alias("a"), rest.where("key > pivot").alias("b")
    apart = (of_a("ngram") == of_b("ngram")) & (of_a("key") < of_b("key")) & (of_a("component") != of_b("component"))
    similar = _places_allow(of_a, of_b, percent) & _signatures_allow(of_a, of_b, percent)
    repeated = F.arrays_overlap(of_a("earlier"), of_b("earlier"))
    tested = a.join(b, apart & similar & ~repeated).select(*both)
    more = _verified(tested, texts, classes, words, percent, folder, "member")
    labels = connected(links.union(more), f"{folder}/components")

    found = members.join(labels.withColumnRenamed("node", "key"), "key", "left")
    # Empty sets have equal keys but no links: each is a component of its own.
    found = found.withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "key")))
    smallest = found.where("size > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    out = found.join(smallest, "component", "left")
    return out.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    It is the one of the smallest id; those without an id come last.  Rows are
    told apart by a key of their own, so ids may repeat or be null.
    """
    keyed = saved(docs.withColumn("_row", F.monotonically_increasing_id()), folder, "rows")
    groups = similar_groups(keyed, folder, words, percent, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return keyed.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)
