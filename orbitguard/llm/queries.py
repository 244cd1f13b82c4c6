"""The operators applied to the tables of one folder, with the parameters used in production.

Each function takes ``(spark, folder)``; the folder holds the tables
``documents``, ``pages``, ``benchmark``, ``conversations`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.llm import decontaminate, fill_in_middle, filter_audit, language_id, lm_scoring, packing, personal_data, similarity_join, token_files, url_filter, vector_search, warc
from orbitguard.llm.subwords import tokenizer_file
from orbitguard.session import run_dir
from orbitguard.sources.tables import load

HOST_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
CRAWL_DATE = "2026-03-02T00:00:00Z"  # pages carry no date of their own


def in_fold(parts: int, fold: int, id_col: str = "doc_id"):
    """Whether a document belongs to a fold: the CRC of its id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = load(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(~in_fold(3, 1)))
    named = language_id.name_languages(docs, model)
    return named.select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score", "accepted")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token-id files, read back: place, length and checksum of each."""
    files = run_dir(spark, "token-files")
    token_files.write_token_files(load(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, files)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as WARC archives, read back: payload size and digest, and which page a copy refers to."""
    archives = run_dir(spark, "warc")
    warc.write_warc(load(spark, folder, "pages"), archives, CRAWL_DATE)
    return warc.read_warc(spark, archives).drop("url")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs, items = load(spark, folder, "documents"), load(spark, folder, "benchmark")
    return decontaminate.benchmark_overlap(docs, items, run_dir(spark, "benchmark")).drop("item_ids")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses to keep, by host rules and vocabulary."""
    return url_filter.judge_urls(load(spark, folder, "pages"), HOST_RULES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similarity_join.similar_groups(load(spark, folder, "documents"), run_dir(spark, "similar"), words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    docs = load(spark, folder, "documents")
    return packing.pack_documents(docs, run_dir(spark, "packing"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = load(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under language models of six sevenths of them."""
    docs = load(spark, folder, "documents")
    scored = lm_scoring.score_texts(docs, docs.where(~in_fold(7, 2)), run_dir(spark, "scoring"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return scored.select("doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle training text: where it is cut, its output's digest and that of the text restored from it."""
    return fill_in_middle.output_digests(fill_in_middle.output_pieces(load(spark, folder, "documents")))


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove, keep and duplicate of each other's work, in every order and language."""
    flagged = filter_audit.document_failures(load(spark, folder, "documents"), load(spark, folder, "labels"))
    good, toxic = F.col("quality") == 1, F.col("toxic") == 1
    return filter_audit.filter_interactions(flagged, filter_audit.FILTERS, F.col("lang"), good, toxic, F.col("documents"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the patterns find, and all spans."""
    found = personal_data.personal_data(load(spark, folder, "documents"), personal_data.train())
    by_pattern = F.filter("spans", lambda s: ~s["added"])
    counts = [F.size(F.filter(by_pattern, _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.span_list(by_pattern).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.span_list(F.col("spans")).alias("spans"))
