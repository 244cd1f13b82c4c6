"""Personal data in whole texts: exact patterns, and a skip-chain random field for what they miss.

Patterns find well-formed e-mail and IP addresses, card and phone numbers.  The
same data also occurs in other spellings: a number without its country code,
an address with "(at)", a card number glued to another number.  These are
found by a conditional random field over the text's number-like tokens.  Each
token has features of its own; neighbours share a potential, and so do distant
tokens that repeat or resemble each other, so that one clear mention decides
about the unclear ones.  Loopy message passing makes the labels of a document
agree.  What the patterns found is fixed evidence in that graph.

Every other word is known to be plain.  It therefore cuts the chain, and only
number-like tokens need messages; a text without any costs one search.

No table says which texts hold personal data, so the field is trained on
invented mentions in many spellings among dates, prices, versions and the like.
Training takes a few seconds, and the model is the same for every input.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PLAIN = len(KINDS)  # the label of a token that is no personal data
LABELS = PLAIN + 1

DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
ADDRESS = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
CUE = re.compile(rb"[0-9@]|[(\[]at[)\]]")
TOKEN = re.compile(rb"[^\x20\x09-\x0D]++")

OTHERS = bytes(c for c in range(256) if not 48 <= c <= 57)
EDGE = bytes(c for c in range(256) if not chr(c).isalnum() or c >= 128)
SHAPE = bytes(57 if 48 <= c <= 57 else 97 if c >= 128 or chr(c).isalpha() else c for c in range(256))

ROUNDS = 20  # of message passing: how many links an influence can travel
LEAST_DIGITS = (0, 4, 12, 7)  # of an added mention, by kind
COMPLETE_DIGITS = (0, 0, 16, 10)  # digits after which the next token begins another mention
GRAPH_TOKENS = 50_000


def luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number is right."""
    values = [c - 48 for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """What the patterns find, as (kind, start, end) in bytes; each kind from left to right without overlap."""
    found, free = [], 0
    for match in DOMAIN.finditer(text):
        # An address begins after the one before and holds one @ only.
        free = max(free, text.rfind(b"@", free, match.start()) + 1)
        head = text[free : match.start()]
        start = free + len(head.rstrip(LOCAL))
        if start < match.start():
            found.append((0, start, match.end()))
            free = match.end()
    found += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(len(part.lstrip(b"0")) < 4 and int(part) < 256 for part in m[0].split(b"."))]
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = match[0].translate(None, OTHERS)
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, *match.span()))
    return found


def features(token: bytes) -> list[str]:
    """What a token looks like."""
    digits = token.translate(None, OTHERS)
    n, shape = len(digits), re.sub(rb"a+", b"a", token.translate(SHAPE))
    marks = {chr(c) for c in shape if c not in b"a9"}
    out = [f"digits {min(n, 20)}", "".join(sorted(marks)) or "no marks", "letters" if b"a" in shape else "no letters"]
    out.append(shape.decode() if len(shape) <= 24 else "long")
    if 16 <= n <= 19 and b"a" not in shape:
        out.append("right check digit" if luhn(digits) else "wrong check digit")
    if shape.count(b".") == 3 and b"a" not in shape:
        out.append("small parts" if all(part.isdigit() and len(part) < 4 and int(part) < 256 for part in token.split(b".")) else "large parts")
    if re.fullmatch(rb"[^@]+(?:@|[(\[]at[)\]])[^@]+", token):
        out.append("address")
    return out


def likeness(token: bytes) -> list[bytes]:
    """Keys that tokens share when one repeats or resembles the other."""
    digits, own = token.translate(None, OTHERS), token.lower()
    keys = [digits[-7:]] if len(digits) >= 7 else []
    name = re.split(rb"@|[(\[]at[)\]]", own)[0]
    return keys + ([b"@" + name] if len(name) >= 5 and re.search(rb"[a-z]", name) else [])


@dataclass
class Graph:
    """Tokens of several documents; ``label`` is -1 where it is to be found."""

    start: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    token: list[bytes] = field(default_factory=list)
    document: list[int] = field(default_factory=list)
    neighbours: list[tuple[int, int]] = field(default_factory=list)
    alike: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: bytes, spans: Iterable[tuple[int, int, int]], document: int) -> None:
        """Add a text's pattern spans and its other number-like tokens, with their links."""
        nodes, at = [(start, end, kind) for kind, start, end in spans], 0
        taken = sorted((start, end) for start, end, _ in nodes)
        last = -1
        for cue in CUE.finditer(text):
            if cue.start() < last:
                continue
            # The token around the cue; the search never looks back beyond the token before.
            start = max(last, 0)
            blank = max((text.rfind(c, start, cue.start()) for c in BLANKS), default=-1)
            start = max(start, blank + 1)
            last = TOKEN.match(text, cue.start()).end()
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at < len(taken) and taken[at][0] < last:
                continue
            core = text[start:last]
            left = len(core) - len(core.lstrip(EDGE))
            left -= left > 0 and core[left - 1] in b"+("
            right = len(core.rstrip(EDGE))
            right += right < len(core) and core[right] in b")"
            if right > left:
                nodes.append((start + left, start + right, -1))
        if all(label >= 0 for _, _, label in nodes):
            return
        nodes.sort()
        base, groups = len(self.start), defaultdict(list)
        for k, (start, end, label) in enumerate(nodes, base):
            if k > base and 0 <= start - self.end[-1] <= 2:
                self.neighbours.append((k - 1, k))
            self.start.append(start)
            self.end.append(end)
            self.label.append(label)
            self.token.append(text[start:end])
            self.document.append(document)
            for key in likeness(self.token[-1]):
                groups[key].append(k)
        for own in groups.values():
            # All are linked with one of them, a sure one if there is any.
            hub = next((k for k in own if self.label[k] >= 0), own[0])
            self.alike += [(hub, k) for k in own if k != hub and self.label[k] < 0]


BLANKS = [bytes([c]) for c in (32, *range(9, 14))]


@dataclass
class MentionModel:
    """Weights of token features, and potentials of neighbours and of tokens alike."""

    names: dict[str, int]
    weights: np.ndarray
    next_to: np.ndarray
    like: np.ndarray

    def evidence(self, graph: Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log potentials of the tokens themselves, and which features they have."""
        rows, columns = [], []
        for k, (token, label) in enumerate(zip(graph.token, graph.label, strict=True)):
            if label < 0:
                own = [self.names[name] for name in features(token) if name in self.names]
                rows += [k] * len(own)
                columns += own
        rows, columns = np.array(rows, np.int64), np.array(columns, np.int64)
        return self.potentials(graph, rows, columns), rows, columns

    def potentials(self, graph: Graph, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        label = np.array(graph.label)
        found = np.zeros((len(label), LABELS))
        np.add.at(found, rows, self.weights[columns])
        links = np.array(graph.neighbours, np.int64).reshape(-1, 2)
        # Where no number-like token is next to one, a plain word or the text's edge is.
        found += np.where(np.isin(np.arange(len(label)), links[:, 1])[:, None], 0, self.next_to[PLAIN])
        found += np.where(np.isin(np.arange(len(label)), links[:, 0])[:, None], 0, self.next_to[:, PLAIN])
        sure = np.flatnonzero(label >= 0)
        found[sure] = -50
        found[sure, label[sure]] = 0
        return found

    def beliefs(self, graph: Graph, own: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probability of each label for each token, and of each pair of labels for both kinds of links."""
        kinds = [(np.array(links, np.int64).reshape(-1, 2), table) for links, table in ((graph.neighbours, self.next_to), (graph.alike, self.like))]
        sent = [[np.zeros((len(links), LABELS)) for _ in range(2)] for links, _ in kinds]  # to the second, to the first

        def received() -> np.ndarray:
            total = own.copy()
            for (links, _), (there, back) in zip(kinds, sent, strict=True):
                np.add.at(total, links[:, 1], there)
                np.add.at(total, links[:, 0], back)
            return total

        for _ in range(rounds):
            total = received()
            for (links, table), messages in zip(kinds, sent, strict=True):
                there, back = messages
                new = [_normal(np.log(np.exp(_normal(total[links[:, 0]] - back)) @ np.exp(table))), _normal(np.log(np.exp(_normal(total[links[:, 1]] - there)) @ np.exp(table.T)))]
                messages[:] = [(a + b) / 2 for a, b in zip(messages, new, strict=True)]
        total = received()
        pairs = []
        for (links, table), (there, back) in zip(kinds, sent, strict=True):
            joint = (total[links[:, 0]] - back)[:, :, None] + (total[links[:, 1]] - there)[:, None, :] + table
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs.append((joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0))
        return np.exp(_normal(total)), pairs

    def mentions(self, graph: Graph) -> Iterator[tuple[int, int, int, int]]:
        """Mentions that the patterns missed: (document, kind, start, end) in bytes."""
        if not graph.start:
            return
        odds, _ = self.beliefs(graph, self.evidence(graph)[0])
        labels = np.where(np.array(graph.label) < 0, odds.argmax(axis=1), PLAIN).tolist()
        linked = {b for _, b in graph.neighbours}
        open_label, first, digits = PLAIN, 0, 0
        for k, label in enumerate([*labels, PLAIN]):
            own = len(graph.token[k].translate(None, OTHERS)) if k < len(labels) else 0
            goes_on = label == open_label and k in linked and 1 < label < PLAIN and digits < COMPLETE_DIGITS[label] and graph.token[k][:1] != b"+"
            if goes_on:
                digits += own
                continue
            if open_label != PLAIN and digits >= LEAST_DIGITS[open_label]:
                yield graph.document[first], open_label, graph.start[first], graph.end[k - 1]
            open_label, first, digits = label, k, own


def _normal(logs: np.ndarray) -> np.ndarray:
    """Log values shifted so that each row's probabilities add up to one."""
    top = logs - logs.max(axis=1, keepdims=True)
    return top - np.log(np.exp(top).sum(axis=1, keepdims=True))


def invented_text(rng: np.random.Generator) -> list[tuple[str, int]]:
    """Parts of an invented text with their labels: a mention in one or two spellings among harmless numbers."""
    n = lambda size: "".join(map(str, rng.integers(10, size=size)))
    pick = lambda options: options[rng.integers(len(options))]
    area, middle, last, code = pick("23456789") + n(2), n(3), n(4), pick(["1", "44", "49", "351"])
    head = pick("3456") + n(14)
    card = next(head + c for c in "0123456789" if luhn((head + c).encode()))
    wrong = head + str((int(card[-1]) + 1 + int(rng.integers(9))) % 10)
    groups = [card[k : k + 4] for k in range(0, 16, 4)]
    name = "".join(pick("abcdefghiklmnoprstuvz") for _ in range(rng.integers(4, 9))) + pick(["", "."]) + n(2)
    host = pick(["mail", "post", "web"]) + pick(["", n(1)]) + ".example." + pick(["com", "org", "net"])
    parts = [str(k) for k in rng.integers(1, 256, size=4)]
    plain = {
        0: [f"{name}@{host}"],
        1: [".".join(parts)],
        2: [card, " ".join(groups), "-".join(groups)],
        3: [f"+{code} ({area}) {middle}-{last}", f"+{code} {area} {middle} {last}", f"+{code}-{area}-{middle}-{last}"],
    }
    clear = {0: [f"{name}(at){host}", f"{name}[at]{host}"], 1: plain[1], 2: [card, " ".join(groups), ".".join(groups)], 3: [f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}", *plain[3]]}
    unclear = {0: [name, f"{name}@{host.split('.')[0]}"], 1: ["-".join(parts)], 2: [card], 3: [f"{area}{middle}{last}", f"{middle}-{last}", f"{code}{area}{middle}{last}"]}
    year, month, day = str(rng.integers(1900, 2100)), f"{rng.integers(1, 13):02}", f"{rng.integers(1, 29):02}"
    harmless = lambda: pick([
        year, f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{day}:{month}", f"{n(1)}.{n(1)}", f"{n(1)}.{n(2)}.{n(1)}", f"{n(1)}.", f"{n(2)}%", f"${n(3)}.{n(2)}", f"1,{n(3)},{n(3)}",
        n(2), n(3), n(5), n(7), n(8), n(10), n(12), n(20), f"{year}-{rng.integers(1900, 2100)}", f"978-3-{n(2)}-{n(6)}-{n(1)}", f"300.{n(3)}.{n(2)}.{n(1)}", f"INV-{n(6)}", f"{name}x", f"a{n(3)}", f"@{name}", "@",
        rng.bytes(20).hex(), rng.bytes(16).hex(), wrong, "-".join(wrong[k : k + 4] for k in range(0, 16, 4)), f"{n(3)}-{n(4)}", f"{n(3)}/{n(4)}", f"{n(4)}T{n(4)}", f"v{n(1)}.{n(1)}",
    ])
    kind = int(rng.integers(len(KINDS)))
    layout = rng.integers(4)
    chosen = [(pick(clear[kind]), kind)] if layout == 0 else [(pick(plain[kind]), kind), (pick(unclear[kind] + clear[kind]), kind)] if layout == 1 else [(pick(plain[kind]), kind)] if layout == 2 else []
    if layout == 2:  # next to another number, which hides it from the patterns
        chosen.insert(int(rng.integers(2)), (harmless(), PLAIN))
        return [("so", PLAIN), *chosen, ("then", PLAIN)]
    out = []
    for part in [*chosen, *((harmless(), PLAIN) for _ in range(rng.integers(1, 5)))]:
        out += [("word", PLAIN), part]
    return out


def train(texts: int = 1000, steps: int = 100, rate: float = 0.15, seed: int = 11) -> MentionModel:
    """Fit the field to invented texts: potentials grow until expected and true labels agree."""
    rng, graph, truth = np.random.default_rng(seed), Graph(), []
    for document in range(texts):
        text, spans = b"", []
        for part, label in invented_text(rng):
            text += b" " * bool(text)
            spans.append((len(text), len(text) + len(part), label))
            text += part.encode()
        before = len(graph.start)
        graph.add(text, pattern_spans(text), document)
        truth += [next(label for start, end, label in spans if start <= at < end) for at in graph.start[before:]]
    names: dict[str, int] = {}
    for token, label in zip(graph.token, graph.label, strict=True):
        if label < 0:
            for name in features(token):
                names.setdefault(name, len(names))
    model = MentionModel(names, np.zeros((len(names), LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
    _, rows, columns = model.evidence(graph)
    right = np.where(np.array(graph.label) < 0, truth, graph.label)
    goal = np.eye(LABELS)[right]
    links = [np.array(own, np.int64).reshape(-1, 2) for own in (graph.neighbours, graph.alike)]
    ends = [~np.isin(np.arange(len(right)), links[0][:, side]) & (np.array(graph.label) < 0) for side in (1, 0)]
    tables = [model.weights, model.next_to, model.like]
    speed = [np.zeros_like(t) for t in tables]
    scale = [np.zeros_like(t) for t in tables]
    for step in range(1, steps + 1):
        odds, pairs = model.beliefs(graph, model.potentials(graph, rows, columns), rounds=8)
        error = goal - odds
        slopes = [np.zeros_like(t) for t in tables]
        np.add.at(slopes[0], columns, error[rows])
        for k, own in enumerate(links, 1):
            np.add.at(slopes[k], (right[own[:, 0]], right[own[:, 1]]), 1)
            slopes[k] -= pairs[k - 1]
        slopes[1][PLAIN] += error[ends[0]].sum(axis=0)
        slopes[1][:, PLAIN] += error[ends[1]].sum(axis=0)
        slopes[2] = (slopes[2] + slopes[2].T) / 2
        for table, slope, v, s in zip(tables, slopes, speed, scale, strict=True):
            slope -= 0.5 * table
            v += 0.1 * (slope - v)
            s += 0.01 * (slope**2 - s)
            table += rate * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def personal_data(docs: DataFrame, model: MentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ``spans`` of personal data in its whole text.

    A span has a kind, a start and an end (code points, end exclusive) and
    ``added``, true where the model found it and no pattern did.  Spans are
    sorted by kind, then start.  A null or empty text has none, repeated rows are
    each judged, and an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            graph = Graph()

            def conclude() -> None:
                for document, kind, start, end in model.mentions(graph):
                    found.setdefault(document, []).append((kind, start, end, True))

            for k, scalar in enumerate(batch["text"]):
                text = scalar.as_py()
                if text and CUE.search(text):
                    own = pattern_spans(text)
                    if own:
                        found[k] = [(*s, False) for s in own]
                    graph.add(text, own, k)
                    if len(graph.start) > GRAPH_TOKENS:
                        conclude()
                        graph = Graph()
            conclude()
            spans = [_in_characters(batch["text"][k].as_py(), found[k]) if k in found else [] for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return rows.mapInArrow(find, f"doc_id {dict(rows.dtypes)['doc_id']}, spans array<struct<kind string, start long, end long, added boolean>>")


def _in_characters(text: bytes, spans: list[tuple]) -> list[dict]:
    """Spans with their kinds' names and places counted in code points."""
    before = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [{"kind": KINDS[kind], "start": int(before[start]), "end": int(before[end]), "added": added} for kind, start, end, added in sorted(spans)]


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str, spans: Iterable) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])
