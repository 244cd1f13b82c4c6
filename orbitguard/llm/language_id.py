"""Naming the language of texts: averaged subword embeddings and a linear softmax.

A text is its lower-cased letters in words; its subwords are all runs of two to
four UTF-8 bytes within and across word edges, hashed into a fixed number of
buckets.  The model averages their embeddings and maps the average to one score
per language.  It is trained by stochastic gradient descent on a bounded sample
of labelled texts, then calibrated on texts held back from that sample: a
temperature makes the scores probabilities, and texts that score lower than
nearly all correctly named ones are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 12
SAMPLE_TEXTS = 4000  # labelled texts that the model is fitted on, about, shared equally among the languages
UNKNOWN = "und"
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur in the whole text."""
    words = text.lower().encode().translate(LETTERS).split()
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    counts, run = np.zeros(1 << BUCKET_BITS, np.int64), codes
    for size in (2, 3, 4):
        run = run[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        counts += np.bincount((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)
        if len(run) < 2:
            break
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``weights`` are the embeddings already multiplied with the softmax layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        logits = (shares @ self.weights + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def name(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; a text without letters is unknown."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        counts = subword_counts(text)
        odds = self.probabilities(counts / max(1, counts.sum()))
        return self.languages[int(odds.argmax())], float(odds.max())


def train(shares: np.ndarray, labels: np.ndarray, languages: list[str], width: int = 16, epochs: int = 30, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the rows and calibrate on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held = order[: len(order) // 5]
    order = order[len(held) :]
    embeddings = rng.normal(size=(shares.shape[1], width)).astype(np.float32)
    layer, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            x = shares[rows]
            mean = x @ embeddings
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = x.T @ (error @ layer.T)
            layer -= step * (mean.T @ error)
            bias -= 0.01 * step * error.sum(axis=0)
            embeddings -= step * back
        rng.shuffle(order)
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float64), bias.astype(np.float64))
    return calibrated(model, shares[held], labels[held]) if len(held) else model


def calibrated(model: LanguageModel, shares: np.ndarray, labels: np.ndarray, lost: float = 0.001) -> LanguageModel:
    """Choose the temperature of the least log loss, and a score that all but ``lost`` of the right answers reach."""

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(shares)[np.arange(len(labels)), labels] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.25, 8, 26), key=loss)
    odds = model.probabilities(shares)
    right = odds.max(axis=1)[odds.argmax(axis=1) == labels]
    # A text that is wrong with a smaller probability than ``lost`` is never rejected.
    model.least_score = min(1 - lost, float(np.quantile(right, lost))) if len(right) else 0.0
    return model


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn every language of ``lang_col`` from a sample of about ``sample_texts`` texts.

    Rows with a null language or a text without letters teach nothing.  The
    sample depends only on ids and languages.  Without labelled rows the model
    knows no language and calls every text unknown.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    languages = sorted(counts)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_texts / len(languages) / counts[lang]))))
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    found = chosen.mapInArrow(_sparse_counts, "lang string, buckets array<int>, counts array<int>").toArrow()
    shares = np.zeros((found.num_rows, 1 << BUCKET_BITS), np.float32)
    for row, buckets, amounts in zip(shares, found["buckets"], found["counts"], strict=True):
        row[buckets.values.to_numpy()] = amounts.values.to_numpy()
    shares /= np.maximum(1, shares.sum(axis=1, keepdims=True))
    return train(shares, np.searchsorted(languages, found["lang"].to_pylist()), languages)


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, buckets, counts = [], [], []
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            if has_letter(text.as_py()):
                own = subword_counts(text.as_py())
                langs.append(lang)
                buckets.append(np.flatnonzero(own).astype("i4"))
                counts.append(own[buckets[-1]].astype("i4"))
        lists = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(buckets, lists), pa.array(counts, lists)], ["lang", "buckets", "counts"])


def name_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score and whether the answer is accepted.

    A null text or one without any letter is ``und`` with score 0 and rejected.
    Repeated rows are each named; an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_namer(model), f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double, accepted boolean")


def _namer(model: LanguageModel) -> Callable:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [model.name(text.as_py()) for text in batch["text"]]
            langs = pa.array([lang for lang, _ in named], pa.string())
            scores = np.array([score for _, score in named], np.float64)
            known = np.array([lang != UNKNOWN for lang, _ in named], bool)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], langs, pa.array(scores), pa.array(known & (scores >= model.least_score))], ["doc_id", "lang_pred", "score", "accepted"])

    return name


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model accepts, with all their columns.

    The text is judged where it is read, so no document is moved for it.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [model.name(text.as_py()) for text in batch["text"]]
            yield batch.filter(pa.array([lang != UNKNOWN and score >= model.least_score for lang, score in named], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
