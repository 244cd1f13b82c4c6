"""Each corpus operator against a plain version of it, on small rows made up for the test."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from orbitguard.llm import attention, chat_format, components, decontaminate, language_id, lm_scoring, packing, similarity_join, token_files, url_filter, vector_search, warc
from orbitguard.llm.subwords import SubwordEncoder, WordEncoder, tokenizer_file

WORDS = "the moon rises over quiet hills while seven grey owls count falling stars beside an old stone mill".split()
LONG = " ".join(WORDS * 40)
TEXTS = [" ".join(WORDS), " ".join(WORDS).upper(), " ".join(WORDS[:-1] + ["barn"]), None, "", "  \n\t ", "one", "two words", LONG, LONG + " again", "!!! 123 ...", "Ünïcödé — “words”  x y\x1cz", " ".join(WORDS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long and repeated texts, with a column that no operator may trip over."""
    rows = [(i, t, "en", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key long, word string").repartition(3)


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}/run"


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_equals_encoding_whole_texts(name):
    encoder = SubwordEncoder(tokenizer_file(name), limit=20)
    odd = ["a  b\n\n c", "it's  we'll", "tail  ", "    x", "é ́e", "a <|endoftext|> b<|endoftext|>", "\x85x  y"]
    for text in [t for t in TEXTS if t is not None] + odd:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_encoding_equals_encoding_each_word():
    words = ["it's", "é", "naïve", "x" * 300, "\x85y\u00a0", "\u00a0z", "<|endoftext|>", "!?"]
    ids, sizes = WordEncoder(tokenizer_file("byte_bpe_50k.tiktoken")).encode([w.encode() for w in words])
    assert len(sizes) == len(words) and sizes.sum() == len(ids) and sizes.min() > 0
    same = SubwordEncoder(tokenizer_file("byte_bpe_50k.json"))
    for k in (1, 2, 7):
        assert ids[sizes[:k].sum() : sizes[: k + 1].sum()].tolist() == same.encode(" " + words[k]).tolist()


def test_token_files_round_trip(spark, docs, folder):
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, folder, path, end_id=1)
    found, start, encoder = by_id(token_files.read_token_files(spark, folder, with_ids=True)), 0, SubwordEncoder(path)
    for i, text in enumerate(TEXTS):
        ids = [*encoder.encode(text).tolist(), 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(docs.limit(0), folder + "-empty", path, end_id=1)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_archives_round_trip_and_copies_refer_to_the_first(spark, folder):
    pages = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "http://c", ""), (4, "http://d", "x" * 100_000), (3, "http://a/ b", "<p>é</p>")]
    names = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2026-01-01T00:00:00Z", archive_bytes=300)
    assert len(names) > 1
    rows = warc.read_warc(spark, folder, with_payload=True).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [(1, "response", None), (2, "response", None), (3, "revisit", 1), (3, "revisit", 1), (4, "response", None), (5, "revisit", 2)]
    assert {r.page_id: bytes(r.payload).decode() for r in rows if r.payload is not None} == {1: "<p>é</p>", 2: "", 4: "x" * 100_000}


def test_benchmark_overlap_equals_comparing_all_windows(spark, docs, folder):
    items = ["moon rises over", " ".join(WORDS[2:17]), "", None, "one", "words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = by_id(decontaminate.benchmark_overlap(docs, benchmark, folder))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(TEXTS):
        words, hit, ids = split(text), set(), set()
        for item, own in ((k, split(t)) for k, t in enumerate(items)):
            for window in [own[a : a + 13] for a in range(max(1, len(own) - 12))] if own else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(ids)), text
    assert decontaminate.benchmark_overlap(docs, benchmark.limit(0), folder + "-none").where("n_hit > 0").count() == 0


def test_url_rules_and_terms(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    urls = {None: (None, "allow"), "": (None, "allow"), "http://A.Example.NET/en/x": ("example.net/en/", "allow"), "http://a.net/y": ("net/", "block"), "http://planet/": (None, "allow"),
            "http://best-casino.org/": (None, "block"), "http://essex.org/": (None, "allow"), "http://free.org/free": (None, "allow"), "http://free.org/bets": (None, "block")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_filter.judge_urls(pages, rules), "page_id")
    assert [(found[i].rule, found[i].verdict) for i in range(len(urls))] == list(urls.values())


def test_chat_texts_that_look_like_control_strings_survive(spark):
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|x|> \\", "", None, "plain\n"]  # made up to test the escaping
    rows = [(1, k, ("user", "assistant")[k % 2], t, 0) for k, t in enumerate(said)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))
    row = formatted.head()
    assert chat_format.read_marked_turns(row.formatted) == [(r, t or "") for _, _, r, t, _ in rows]
    assert [chat_format.unescape(row.formatted[s.start : s.end]) for s in row.loss_spans] == ["<\\|x|> \\", ""]
    assert chat_format.turn_spans([("user", "a"), ("assistant", "b")], lambda turns: f"{len(turns)}" + str(turns))[1] is None


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_comparing_all_pairs(spark, folder, words, percent):
    rng = np.random.default_rng(4)
    texts = list(TEXTS)
    for _ in range(60):  # near copies of a few texts, so that links form chains
        own = (WORDS * 3)[int(rng.integers(3)) :]
        for at in rng.integers(len(own), size=int(rng.integers(4))):
            own[at] = f"w{rng.integers(5)}"
        texts.append(" ".join(own))
    found = by_id(similarity_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder, words, percent))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_rows_are_dropped_by_their_own_text_whatever_their_ids(spark, folder):
    text, other = " ".join(WORDS), "rivers bend slowly toward some distant unseen shore"
    rows = [(7, text), (7, text), (None, text), (7, other), (3, LONG), (None, other), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = similarity_join.one_of_each_group(docs, folder).collect()
    assert Counter(map(tuple, left)) == Counter([(7, text), (7, other), (3, LONG), (None, None)])
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    clean = decontaminate.without_benchmark(docs, items, folder + "-items").collect()
    assert Counter(map(tuple, clean)) == Counter([(7, other), (None, other), (None, None)])


def test_components_of_a_long_chain(spark, folder):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90)], "a long, b long")
    found = {r.node: r.component for r in components.connected(links, folder).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_packing_fills_sequences_without_gaps(spark, docs, folder):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, folder, path, end_id=0, capacity=64, with_ids=True).collect()
    encoder, pieces = SubwordEncoder(path), {i: [] for i in range(len(TEXTS))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(pieces[r.doc_id])
        pieces[r.doc_id] += r.ids
    assert pieces == {i: [*encoder.encode(t).tolist(), 0] for i, t in enumerate(TEXTS)}
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and len(filled) == math.ceil(sum(map(len, pieces.values())) / 64)
    assert packing.fullest({7: 2, 5: 1, 4: 3}, 13) == {5: 1, 4: 2}


def test_packed_training_sequences_hold_their_token_ids(spark, docs):
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    encoder = SubwordEncoder(tokenizer_file("byte_bpe_50k.json"))
    assert {r.doc_id: r.ids for r in rows} == {i: [*encoder.encode(t).tolist(), 0] for i, t in enumerate(TEXTS)}
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in rows)


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(30)] + [(400, None), (401, [0.0] * 16), (402, [math.nan] * 16), (403, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()
    usable, right, total = vectors[:330], 0, 0
    for i, v in usable[::20]:
        scores = sorted((-float((np.array(v) * np.array(u)).sum()), j) for j, u in usable if j != i)[:5]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == i)
        right, total = right + len({j for _, j in scores} & {j for _, j in own}), total + 5
        assert [k for k, _ in own] == [1, 2, 3, 4, 5]
    assert right >= 0.9 * total
    assert vector_search.nearest(df.limit(0), df, k=5).count() == 0


def test_very_large_vectors_are_found_and_sizes_may_differ(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    vectors[77] = (77, [1e39] * 16)
    vectors[78] = (78, [1e160] * 16)
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(1000, [2.0] * 16), (1001, [1.0, 2.0]), (1002, [1.0, 3.0])], "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, queries, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found][:2] == [(1000, 78), (1000, 77)] and len(found) == 3
    assert found[1].score == pytest.approx(3.2e40)


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    vocabulary = {"aa": "kala suomi talvi järvi metsä yö".split(), "bb": "stone river winter forest night".split()}
    rows = [(i, " ".join(rng.choice(vocabulary[lang], 12)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(900, None, "aa"), (901, "123 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_id.name_languages(table, language_id.fit_languages(table.where("doc_id % 3 != 1"))))
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang in rows[:-2])
    assert [(found[i].lang_pred, found[i].score, found[i].accepted) for i in (900, 901)] == [("und", 0.0, False)] * 2
    nothing = language_id.name_languages(table, language_id.fit_languages(table.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_texts_of_an_unlearned_language_are_rejected(spark):
    rng = np.random.default_rng(1)
    vocabulary = {"aa": "kala suomi talvi järvi metsä yö".split(), "bb": "stone river winter forest night".split(), "cc": "žluťoučký kůň úpěl ďábelské ódy příliš".split()}
    rows = [(i, " ".join(rng.choice(vocabulary[lang], 12)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("lang != 'cc' and doc_id % 4 != 1"))
    found = language_id.name_languages(table.where("doc_id % 4 = 1"), model).collect()
    accepted = Counter(rows[r.doc_id][2] for r in found if r.accepted)
    assert accepted["aa"] + accepted["bb"] >= 0.98 * 200 and accepted["cc"] <= 5


def test_word_frequencies_and_scores(spark, docs, folder):
    training = docs.where("doc_id % 2 = 0")
    found = by_id(lm_scoring.score_texts(docs.union(docs.where("doc_id = 9")), training, folder, tokenizer_file("byte_bpe_50k.tiktoken")))
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in TEXTS]
    counts = Counter(w for own in split[::2] for w in own)
    total = sum(counts.values())
    for i, own in enumerate(split):
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert found[i].score < 0


def test_order_of_words_is_learned_from_all_texts(spark, folder, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FIRST_TEXTS", 0)
    pairs = [("red", "fox"), ("old", "owl")]
    texts = [" ".join(w for k in np.random.default_rng(i).integers(2, size=30) for w in pairs[k]) for i in range(200)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = spark.createDataFrame([(0, "red fox old owl " * 5), (1, "red owl old fox " * 5)], "doc_id long, text string")
    found = by_id(lm_scoring.score_texts(docs, training, folder, tokenizer_file("byte_bpe_50k.tiktoken")))
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 5


def test_rare_subwords_are_seen_and_predicted_in_context():
    outputs = np.array([0, 1, 1, 1, 1, 2])  # 1 to 4 share an output, 5 is the end
    model = attention.AttentionModel(np.log(np.full((3, 3), 1 / 3)), outputs=outputs, uses=np.full(6, 10))
    text = np.array([1, 2, 3, 4] * 50)
    model.train([text] * 4, 5, steps=300)
    inputs, targets, valid, first, _ = attention.windows([text], 5)
    assert np.exp(model.log_probabilities(inputs, targets, first)[valid][1:-1]).mean() > 0.7
    every = np.repeat(np.arange(6)[:, None], attention.BLOCK, axis=1)
    same = np.repeat(inputs[1:2], 6, axis=0)
    assert np.exp(model.log_probabilities(same, every, np.zeros(6, bool))).sum(axis=0) == pytest.approx(np.ones(attention.BLOCK), rel=1e-3)


def test_a_step_changes_the_subwords_that_have_a_gradient():
    rng = np.random.default_rng(1)
    outputs = np.array([0, 1, 1, 2, 2, 3])
    model = attention.AttentionModel(np.log(np.full((4, 4), 1 / 4)), outputs=outputs, uses=np.full(6, 10))
    model.weights["out"] += rng.normal(size=model.weights["out"].shape).astype(np.float32)
    model.weights["member"] += rng.normal(size=model.weights["member"].shape).astype(np.float32)
    inputs, targets, valid, first, _ = attention.windows([np.array([0, 1, 2, 1] * 300)], 5)
    _, found = model.gradients(inputs, targets, valid, first)
    before = {name: w.copy() for name, w in model.weights.items()}
    model.step(inputs, targets, valid, first, 0.01)
    for name in attention.TABLES:
        changed = (model.weights[name] != before[name]).any(axis=1)
        assert 0 < changed.sum() < 6 and changed.tolist() == found[name].any(axis=1).tolist()


def test_every_subword_has_an_output():
    outputs = lm_scoring.shared_outputs(np.arange(50_258))
    assert set(outputs) == set(range(lm_scoring.OUTPUTS)) and (outputs == outputs[-1]).sum() == 1
    assert np.bincount(outputs).max() < 2000


def test_attention_gradients_and_training():
    rng = np.random.default_rng(0)
    model = attention.AttentionModel(np.full((6, 6), -math.log(6)))
    model.weights["out"] += rng.normal(size=model.weights["out"].shape).astype(np.float32)
    texts = [rng.integers(5, size=n) for n in (0, 3, 40)]
    inputs, targets, valid, first, _ = attention.windows(texts, 5)
    assert valid.sum() == 46
    loss, found = model.gradients(inputs, targets, valid, first)
    assert loss == pytest.approx(-model.log_probabilities(inputs, targets, first)[valid].mean(), rel=1e-4)
    for name in ("query", "embedding", "place"):
        weights = model.weights[name]
        weights[1, 2] += 0.01
        above = model.gradients(inputs, targets, valid, first)[0]
        weights[1, 2] -= 0.02
        below = model.gradients(inputs, targets, valid, first)[0]
        weights[1, 2] += 0.01
        assert found[name][1, 2] == pytest.approx((above - below) / 0.02, abs=2e-4)
    losses = attention.AttentionModel(np.full((6, 6), -math.log(6))).train([np.arange(200) % 5] * 4, 5, steps=150)
    assert np.mean(losses[-10:]) < 0.3 * losses[0]


def test_each_conversation_is_rendered_once(spark):
    rows = spark.createDataFrame([(None, 0, "user", "hi"), (None, 1, "assistant", "ok")], "conv_id long, turn int, role string, text string")  # made up
    calls = spark.sparkContext.accumulator(0)

    def counting(turns):
        calls.add(not turns)  # each rendering starts from no turns
        return chat_format.marked_turns(turns)

    row = chat_format.format_conversations(rows, counting).select("conv_id", "formatted", "loss_spans", "rewrites_history").collect()[0]
    assert calls.value == 1 and row.conv_id is None and not row.rewrites_history
    assert [row.formatted[s.start : s.end] for s in row.loss_spans] == ["ok"]
    assert chat_format.format_conversations(rows.limit(0)).count() == 0
