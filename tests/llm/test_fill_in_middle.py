"""Fill-in-middle texts against a plain version on whole strings."""

from __future__ import annotations

import hashlib
import re

from orbitguard.llm import fill_in_middle as fim

TEXTS = [None, "", " ", "one", "  two  words ", "über x\n\ny", "a <P> b", "long text " * 4000, "x" * 50_000] + [f"some {k} words in a  row\n" * (k % 7) for k in range(60)]


def plain_output(doc_id, text: str) -> tuple:
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, moved, first = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or moved % 100 >= 50:
        return len(units), "plain", None, None, text
    if first % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_outputs_equal_a_plain_version_and_restore_the_text(spark):
    rows = [(k, t, 1) for k, t in enumerate(TEXTS)] + [(7, TEXTS[7], 2), (None, "null ids are fine", 3), (None, "null ids are fine too", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position int").repartition(5)
    pieces = fim.output_pieces(docs)
    want = sorted((str(k), *plain_output(k, t or ""), t or "") for k, t, _ in rows)
    outputs = [tuple(r) for r in fim.output_texts(pieces).collect()]
    assert sorted((str(k), *rest, fim.restore(rest[-1], rest[1])) for k, *rest in outputs) == want
    digests = sorted((str(k), *rest) for k, *rest in fim.output_digests(pieces).collect())
    assert digests == sorted((*w[:5], sha(w[5]), sha(w[6])) for w in want)
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert fim.output_digests(fim.output_pieces(docs.limit(0))).count() == 0


def test_restoring_needs_no_second_shuffle(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    plan = fim.output_digests(fim.output_pieces(docs))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
