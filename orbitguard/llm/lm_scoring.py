"""Scoring texts by their probability under language models of the corpus.

Every text is its words, A-Z lower-cased, and one end.  The base model is the
smoothed frequency of words in the training texts.  The other is a causal
self-attention model over subwords (:mod:`.attention`).  Its subword pairs are
counted over all training texts, and its attention layer is trained on each of
them.  It is mixed with the frequencies of common words.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.llm.attention import AttentionModel, windows
from orbitguard.llm.store import saved
from orbitguard.llm.subwords import word_encoder_of
from orbitguard.llm.totals import array_total
from orbitguard.llm.words import spaced_words

END = b" "  # counted like a word; no word is white space
OWN_OUTPUTS = 255  # the most common subwords have an output each, and so has the end
OUTPUTS = 320  # with those that the other subwords share
COMMON_WEIGHT = 0.3  # of the common words' frequencies in the model
FIRST_TEXTS = 600  # texts that give the attention layer its first weights, about; all texts train it further
ROUNDS = 4  # of training on all texts
RATE = 0.004  # of the first round's steps
FRACTION = 1 << 20  # changes of weights are added up in these fractions
TOGETHER = 250_000  # subwords held at a time, about
COMMON_SHARE = 1_000_000  # words that make up more than 1/COMMON_SHARE of all tokens are common; there are fewer than that


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch["text"]:
            counts.update(spaced_words(text.as_py()))
            counts[END] += 1
            if len(counts) > 400_000:
                yield flush()
    yield flush()


@dataclass
class CorpusModel:
    """What the scoring tasks need; its size does not depend on the corpus.

    ``common``: log10(count + 1) of the common words.
    """

    tokens: int
    distinct: int
    common: dict[bytes, float]
    tokenizer: str
    attention: AttentionModel

    @property
    def end(self) -> int:
        return len(self.attention.outputs) - 1


def _encoded(tokenizer: str) -> Callable:
    """The subword ids of each text, the round of training that it belongs to, and a random number to draw texts by."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = word_encoder_of(tokenizer), 0
        kind, rng = np.min_scalar_type(encoder.size), np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                texts = batch["text"].slice(at, 1000)
                ids = [encoder.encode(spaced_words(text.as_py()))[0].astype(kind).tobytes() for text in texts]
                rounds = np.arange(seen, seen + len(ids), dtype=np.int32) % ROUNDS
                seen += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(rounds), pa.array(rng.random(len(ids))), pa.array(ids, pa.binary())], ["round", "draw", "ids"])

    return encode


def _some_texts(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[list[np.ndarray]]:
    """The ids of encoded texts, about ``TOGETHER`` subwords at a time."""
    texts, waiting = [], 0
    for batch in batches:
        for ids in batch["ids"]:
            texts.append(np.frombuffer(ids.as_py(), np.min_scalar_type(size - 1)))
            waiting += len(texts[-1]) + 1
            if waiting > TOGETHER:
                yield texts
                texts, waiting = [], 0
    if texts:
        yield texts


def _uses(size: int) -> Callable:
    """How often each subword occurs; the last one is the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(size, np.int64)
        for texts in _some_texts(batches, size):
            found += np.bincount(np.concatenate(texts), minlength=size)
            found[-1] += len(texts)
        return found

    return count


def _pairs(outputs: np.ndarray) -> Callable:
    """How often each output follows each other one, within words and from word to word; a text begins behind an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found, end = np.zeros(OUTPUTS * OUTPUTS, np.int64), outputs[-1:]
        for texts in _some_texts(batches, len(outputs)):
            row = np.concatenate([end, *(x for ids in texts for x in (outputs[ids], end))])
            found += np.bincount(row[:-1] * OUTPUTS + row[1:], minlength=len(found))
        return found

    return count


def _follows(pairs: np.ndarray) -> np.ndarray:
    """Log probability of each output after each other one, from their counts."""
    overall = pairs.sum(axis=0) + 1
    joint = pairs + 5 * overall / overall.sum()
    return np.log(joint / joint.sum(axis=1, keepdims=True))


def shared_outputs(uses: np.ndarray) -> np.ndarray:
    """Each subword's output, given their frequencies; the end, the last subword, has the last output.

    The rarer subwords are, the more of them share an output, so that few
    have to be told apart where many are looked for.
    """
    order, rest = np.argsort(-uses[:-1], kind="stable"), OUTPUTS - 1 - OWN_OUTPUTS
    ranks = np.arange(len(order))
    roots = np.sqrt(np.maximum(ranks, OWN_OUTPUTS))
    first, last = math.sqrt(OWN_OUTPUTS), math.sqrt(len(order))
    outputs = np.full(len(uses), OUTPUTS - 1, np.int64)
    outputs[order] = np.where(ranks < OWN_OUTPUTS, ranks, OWN_OUTPUTS + ((roots - first) * rest / (last - first)).astype(np.int64))
    return outputs


def _weights_of(model: AttentionModel, uses: np.ndarray) -> dict[str, np.ndarray]:
    """What each weight counts in the mean of several models, given the numbers of subwords they have seen."""
    own = {"embedding": uses, "member": uses[np.argsort(model.rank)]}
    return {name: own[name][:, None] if name in own else uses.sum() for name in model.weights}


def _learned(shared, rate: float) -> Callable:
    """How a task's texts change the weights, times the numbers of subwords that count for them, and these numbers."""

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model = copy.deepcopy(shared.value)
        size = len(model.outputs)
        uses = np.zeros(size, np.int64)
        for texts in _some_texts(batches, size):
            model.train_once(texts, size - 1, rate)
            uses += np.bincount(np.concatenate(texts), minlength=size)
            uses[-1] += len(texts)
        counts = _weights_of(model, uses)
        change = [np.rint((w - shared.value.weights[name]).astype(np.float64) * counts[name] * FRACTION).ravel() for name, w in model.weights.items()]
        return np.concatenate([*change, uses])

    return learn


def train_on_all(model: AttentionModel, encoded: DataFrame) -> None:
    """Train ``model`` on every text once.

    In each round all tasks start from the same weights and train on their own
    texts; the round ends with the mean of their weights by numbers of
    subwords.  What belongs to one subword counts by how often a task has seen it.
    """
    size = len(model.outputs)
    length = sum(w.size for w in model.weights.values()) + size
    for k in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)
        total = array_total(encoded.where(F.col("round") == k), _learned(shared, RATE * (1 - k / ROUNDS)), length)
        counts, at = _weights_of(model, total[-size:]), 0
        for name, w in model.weights.items():
            w += (total[at : at + w.size].reshape(w.shape) / (FRACTION * np.maximum(1, counts[name]))).astype(np.float32)
            at += w.size


def fit_corpus(training: DataFrame, folder: str, tokenizer: str) -> tuple[CorpusModel, DataFrame]:
    """The models of the training texts (columns ``id`` and binary ``text``), and their word counts."""
    words = saved(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), folder, "words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).head()
    common = words.where(F.col("n") * COMMON_SHARE > totals.tokens).toArrow()
    logs = dict(zip(common["word"].to_pylist(), np.log10(common["n"].to_numpy() + 1.0).tolist(), strict=True))

    size = word_encoder_of(tokenizer).size + 1  # the last id is the end
    encoded = saved(training.mapInArrow(_encoded(tokenizer), "round int, draw double, ids binary"), folder, "subwords")
    uses = array_total(encoded, _uses(size), size)
    outputs = shared_outputs(uses)
    pairs = array_total(encoded, _pairs(outputs), OUTPUTS * OUTPUTS).reshape(OUTPUTS, OUTPUTS)
    model = AttentionModel(_follows(pairs), outputs=outputs, uses=uses)
    first = encoded.where(F.col("draw") * int(uses[-1]) < FIRST_TEXTS).select("ids").toArrow().to_batches()
    model.train([ids for texts in _some_texts(first, size) for ids in texts], size - 1)
    train_on_all(model, encoded)
    return CorpusModel(int(totals.tokens), int(totals.distinct), logs, tokenizer, model), words


def score_texts(docs: DataFrame, training: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document of ``docs`` with its log10 probabilities under both models.

    Columns: doc_id, n_tokens (words and the end), n_known (those that training
    texts hold), train_tokens, base_score, score.  A null or empty text is only
    its end.  Repeated rows are each scored; without training texts every token
    is unknown.
    """
    plain = lambda df: df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    model, words = fit_corpus(plain(training), folder, tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[id_col]
    scored = plain(docs).mapInArrow(_scorer(shared), f"id {kind}, text_key long, n_tokens long, n_common long, common_log double, rare long, score double")
    rare = plain(docs).mapInArrow(_rare_words(shared), f"id {kind}, text_key long, word binary, times int")
    # Copies of a document have the same keys and rare words; `found` counts them all.
    known = rare.join(words, "word", "left").groupBy("id", "text_key").agg(
        F.count("*").alias("found"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_log"),
    )
    same = scored["id"].eqNullSafe(known["id"]) & (scored["text_key"] == known["text_key"])
    joined = scored.join(known, same, "left")
    copies = F.col("found") / F.col("rare")
    return joined.select(
        scored["id"].alias("doc_id"),
        "n_tokens",
        (F.col("n_common") + F.coalesce(F.round(F.col("n_rare") / copies), F.lit(0))).cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce(F.col("rare_log") / copies, F.lit(0.0)) - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)).alias("base_score"),
        "score",
    )


def _rare_words(shared) -> Callable:
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value.common
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = [text.as_py() or b"" for text in some["text"]]
                own = [Counter(w for w in (*spaced_words(t), END) if w not in common) for t in texts]
                rows = np.repeat(np.arange(len(own)), [len(c) for c in own])
                keys = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64).view(np.int64)
                words = pa.array([w for c in own for w in c], pa.binary())
                times = pa.array([n for c in own for n in c.values()], pa.int32())
                yield pa.RecordBatch.from_arrays([some["id"].take(pa.array(rows)), pa.array(keys[rows]), words, times], ["id", "text_key", "word", "times"])

    return rare


def _scorer(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        encoder, common = word_encoder_of(model.tokenizer), model.common
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                texts = [text.as_py() or b"" for text in some["text"]]
                tokens = [[*spaced_words(t), END] for t in texts]
                logs = [np.fromiter(map(common.get, own, repeat(-math.inf)), np.float64, len(own)) for own in tokens]
                found = [np.isfinite(own) for own in logs]
                rare = [len(set(compress(own, ~f))) for own, f in zip(tokens, found, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "id": some["id"],
                    "text_key": pa.array(np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64).view(np.int64)),
                    "n_tokens": pa.array([len(own) for own in tokens], pa.int64()),
                    "n_common": pa.array([int(own.sum()) for own in found], pa.int64()),
                    "common_log": pa.array([math.fsum(own[f]) for own, f in zip(logs, found, strict=True)], pa.float64()),
                    "rare": pa.array(rare, pa.int64()),
                    "score": pa.array(text_scores(model, [encoder.encode(own[:-1]) for own in tokens], logs)),
                })

    return score


def text_scores(model: CorpusModel, texts: list[tuple[np.ndarray, np.ndarray]], common_logs: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each text, given its subword ids, the sizes of its words, and its common words' logs.

    A word's probability under the attention model is that of its subwords.
    The rest of the weight goes to the common words by their frequency, which
    subwords do not remember.
    """
    inputs, targets, valid, first, _ = windows([ids for ids, _ in texts], model.end)
    each = model.attention.log_probabilities(inputs, targets, first)[valid] / math.log(10)
    sizes = np.concatenate([x for _, own in texts for x in (own, (1,))])
    ends = np.cumsum(sizes)
    sums = np.concatenate([[0], np.cumsum(each)])
    words = sums[ends] - sums[ends - sizes]
    frequency = np.concatenate(common_logs) - math.log10(model.tokens + model.distinct + 1)
    mixed = np.logaddexp(words * math.log(10) + math.log(1 - COMMON_WEIGHT), frequency * math.log(10) + math.log(COMMON_WEIGHT)) / math.log(10)
    counts = np.array([len(own) for own in common_logs])
    return np.add.reduceat(mixed, np.cumsum(counts) - counts)
