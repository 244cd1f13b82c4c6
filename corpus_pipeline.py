"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what is left of the
documents; the last one returns packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitguard.llm import decontaminate, language_id, packing, similarity_join
from orbitguard.llm.store import saved
from orbitguard.llm.subwords import tokenizer_file
from orbitguard.session import run_dir
from orbitguard.sources.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.with_known_language(docs, language_id.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group with near-equal five-word n-grams."""
    return similarity_join.one_of_each_group(docs, run_dir(spark, "near-copies"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.without_benchmark(docs, load(spark, folder, "benchmark"), run_dir(spark, "decontaminate"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences with what is left."""
    return packing.pack_documents(docs, run_dir(spark, "packed"), tokenizer_file("byte_bpe_50k.json"), end_id=0, with_ids=True)


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each reads what the one before has written."""
    docs, results = load(spark, folder, "documents"), run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), results, name)
    return docs
