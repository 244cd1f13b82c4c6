"""Personal data: patterns against plain regular expressions, and mentions that only the model finds.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from orbitguard.llm import personal_data as pd

CARD = "4316522678525456"
TEXTS = [None, "", " \n", "no numbers", "é +1 (743) 555-3824 or 743-555-3824", "order 7435553824", f"on 12 {CARD} and", "x " * 50_000 + "a.b@c.example 10.0.0.1", "version 2.0. of 2024-05-17"]


@pytest.fixture(scope="module")
def model():
    return pd.train()


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            double = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
            if least <= len(digits) <= most and (kind == "phone" or (sum(digits[::-2]) + sum(double)) % 10 == 0):
                found.append((kind, *m.span()))
    return found


def test_pattern_spans_equal_plain_regular_expressions():
    rng = random.Random(3)
    for _ in range(30_000):
        text = "".join(rng.choice("a1.@@-+ _(9 1") for _ in range(rng.randrange(40)))
        assert [(pd.KINDS[k], a, b) for k, a, b in pd.pattern_spans(text.encode())] == plain_spans(text), text


def test_spans_of_whole_texts_and_odd_rows(spark, model):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = pd.personal_data(docs, model).collect()
    assert len(found) == len(rows)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert [(s.kind, s.start, s.end) for s in row.spans if not s.added] == plain_spans(text)
        added = [text[s.start : s.end] for s in row.spans if s.added]
        assert added == {4: ["743-555-3824"], 6: [CARD]}.get(row.doc_id, []), text[:80]
    assert pd.masked(TEXTS[4], next(r.spans for r in found if r.doc_id == 4)) == "é [phone] or [phone]"
    assert pd.personal_data(docs.limit(0), model).count() == 0


def added(model, text: str) -> list[str]:
    graph, own = pd.Graph(), text.encode()
    graph.add(own, pd.pattern_spans(own), 0)
    return [own[a:b].decode() for _, _, a, b in model.mentions(graph)]


def test_a_clear_mention_decides_about_distant_unclear_ones(model):
    far = " word" * 500
    assert added(model, f"call 7435553824{far}") == []
    assert added(model, f"call 7435553824{far} +1 (743) 555-3824") == ["7435553824"]


def test_held_out_invented_texts(model):
    rng, counts = np.random.default_rng(99), Counter()
    for _ in range(500):
        text, spans = "", []
        for part, label in pd.invented_text(rng):
            text += " " * bool(text)
            spans.append((label, len(text)))
            text += part
        own, graph = text.encode(), pd.Graph()
        graph.add(own, pd.pattern_spans(own), 0)
        found = {(k, a) for k, a, _ in pd.pattern_spans(own)} | {(k, a) for _, k, a, _ in model.mentions(graph)}
        want = {s for s in spans if s[0] != pd.PLAIN}
        counts.update(found=len(found & want), missed=len(want - found), wrong=len(found - want))
    assert counts["missed"] + counts["wrong"] < 0.06 * counts["found"], counts
