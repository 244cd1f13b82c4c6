"""The filter report against running every order of the filters one after another."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from orbitguard.llm import filter_audit as fa

WORDS = [f"word{k}" for k in range(120)]
TEXTS = [None, "", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS) + " #", "SHOUT " * 120, "a b c", "a b c", " ".join(WORDS).upper(), "é " * 200, " ".join(WORDS[:99]), " ".join(WORDS[:80] + WORDS[:20]), " ".join(WORDS[:79] + WORDS[:21])]


def plain_report(rows: list[tuple], labels: dict) -> dict:
    flags, seen = [], set()
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        flags.append((lang or "", {c for c in fails if fails[c]}, *labels.get(doc_id, (None, None))))
    report = {}
    for part in {lang for lang, *_ in flags}:
        own = [f for f in flags if f[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed, kept = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                fails = sum(name in f[1] for f in own)
                shapley[name] += len(removed)
                report[part, order, step] = [len(kept), len(removed), fails - len(removed), sum(f[1] == {name} for f in own), sum(f[2] == 1 for f in removed), sum(f[3] == 1 for f in removed)]
                left = kept
        for (p, order, step), counts in report.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return report


def test_report_equals_running_every_order(spark):
    rows = [(k, t, ("en", "de", None)[k % 3]) for k, t in enumerate(TEXTS)]
    labels = {k: (k % 2, int(k % 4 == 1)) for k in range(0, len(rows), 2)} | {3: (1, None)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("failures", F.lit("x"))
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    flagged = fa.document_failures(docs, table)
    report = fa.filter_interactions(flagged, fa.FILTERS, F.col("lang"), F.col("quality") == 1, F.col("toxic") == 1, F.col("documents"))
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in report.collect()} == plain_report(rows, labels)
    assert fa.filter_interactions(fa.document_failures(docs.limit(0), table), fa.FILTERS, F.col("lang"), F.lit(True), F.lit(True), F.col("documents")).count() == 0


def test_other_filters_and_null_failures(spark):
    flagged = spark.createDataFrame([("x", 1), ("x", 3), ("x", None), (None, 2)], "source string, failures int")
    rows = fa.filter_interactions(flagged, "PQ", F.col("source"), F.lit(None).cast("boolean"), F.lit(False)).collect()
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in rows}
    assert found["x", "PQ", 1] == (1, 2, 0, 1, 0, 3) and found["x", "PQ", 2] == (1, 0, 1, 0, 0, 1)
    assert found["x", "QP", 1] == (2, 1, 0, 0, 0, 1) and found["", "QP", 2] == (0, 0, 0, 0, 0, 0)
