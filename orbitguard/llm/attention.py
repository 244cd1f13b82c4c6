"""A small causal self-attention model in numpy.

Every subword has an embedding.  The most common ones have an output each, the
others share outputs: the model first predicts the output and then which of its
subwords it is, both from the context.  An output's score is its log
probability after the output before, as counted over the corpus, plus what one
attention layer over the context adds; a subword's is that of its share of the
output, plus what the same layer adds.  Texts are cut into blocks; a window is a block with the one
before it, and scores the subwords of its second half, so every subword is
scored once with at least a block of context where the text has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 16  # subwords scored by a window; it sees twice as many
WIDTH = 16
TABLES = ("embedding", "member")  # weights with a row for each subword
MASK = np.triu(np.full((2 * BLOCK, 2 * BLOCK), -np.inf, np.float32), 1)[BLOCK:]


def windows(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, ...]:
    """Windows over texts of subwords, each text followed by ``end``.

    Returns the inputs (window, place), the targets and their validity (window,
    scored place), whether a window is its text's first, and each text's first
    window.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    blocks = -(-sizes // BLOCK)
    starts = (np.cumsum(blocks) - blocks) * BLOCK
    total = int(blocks.sum()) * BLOCK
    targets, inputs, valid = np.full(total, end, np.int64), np.full(total, end, np.int64), np.zeros(total, bool)
    for start, size, text in zip(starts.tolist(), sizes.tolist(), texts, strict=True):
        targets[start : start + size - 1] = text
        inputs[start + 1 : start + size] = text
        valid[start : start + size] = True
    first = np.zeros(total // BLOCK, bool)
    first[starts // BLOCK] = True
    own = inputs.reshape(-1, BLOCK)
    return np.hstack([np.roll(own, 1, axis=0), own]), targets.reshape(-1, BLOCK), valid.reshape(-1, BLOCK), first, starts // BLOCK


class AttentionModel:
    """One head of self-attention with a residual, in front of the output scores."""

    def __init__(self, follows: np.ndarray, seed: int = 3, outputs: np.ndarray | None = None, uses: np.ndarray | None = None):
        """``follows``: natural log probability of each output (column) after each other one (row).

        ``outputs`` and ``uses``: each subword's output and frequency; without them every subword is an output.
        """
        rng, size = np.random.default_rng(seed), follows.shape[0]
        self.outputs = np.arange(size) if outputs is None else outputs
        order = np.argsort(self.outputs, kind="stable")  # the subwords of an output lie together in `member`
        self.rank = np.argsort(order)
        self.edges = np.searchsorted(self.outputs[order], np.arange(size + 1))
        self.shared = np.diff(self.edges) > 1
        amounts = np.ones(len(order)) if uses is None else uses[order] + 1.0
        self.shares = np.log(amounts / np.bincount(self.outputs, amounts, size)[self.outputs[order]]).astype(np.float32)
        self.follows = follows.astype(np.float32)
        self.odds = np.exp(self.follows)
        shapes = {"embedding": (size, WIDTH), "place": (2 * BLOCK, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, size)}
        self.weights = {name: rng.normal(scale=0.3, size=shape).astype(np.float32) for name, shape in shapes.items()}
        self.weights["out"] *= 0
        self.weights["embedding"] = self.weights["embedding"][self.outputs]  # alike within an output until training tells them apart
        self.weights["member"] = np.zeros((len(order), WIDTH), np.float32)
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items() if name not in TABLES}
        self.squares = {name: np.ones((len(order), WIDTH), np.float32) for name in TABLES}
        self.steps = 0

    def _attend(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["embedding"][inputs] + w["place"]
        query, key, value = x[:, BLOCK:] @ w["query"], x @ w["key"], x @ w["value"]
        scores = query @ key.transpose(0, 2, 1) / np.float32(np.sqrt(WIDTH)) + MASK
        scores[first, :, :BLOCK] = -np.inf  # the block before a text's first is another text's
        shares = np.exp(scores - scores.max(axis=2, keepdims=True))
        shares /= shares.sum(axis=2, keepdims=True)
        return x, query, key, value, shares, x[:, BLOCK:] + shares @ value

    def _members(self, hidden: np.ndarray, aims: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
        """For places whose subword shares its output: the places, the output's rows of ``member``, the
        probabilities of its subwords there, and which of them is right."""
        outputs = self.outputs[aims]
        places = np.flatnonzero(self.shared[outputs])
        places = places[np.argsort(outputs[places], kind="stable")]
        for same in np.split(places, np.flatnonzero(np.diff(outputs[places])) + 1) if len(places) else []:
            a, b = self.edges[outputs[same[0]] :][:2]
            for at in range(0, len(same), step := max(1, (1 << 20) // int(b - a))):
                some = same[at : at + step]
                odds = hidden[some] @ self.weights["member"][a:b].T + self.shares[a:b]
                np.exp(odds, out=odds)
                odds /= odds.sum(axis=1, keepdims=True)
                yield some, slice(a, b), odds, self.rank[aims[some]] - a

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log probability of each target.

        The same function as in training, with products of weights taken once,
        and in place where that saves a pass over memory.
        """
        found, hidden = np.empty(targets.shape, np.float64), np.empty((targets.size, WIDTH), np.float32)
        for at in range(0, len(inputs), 64):
            span = slice(at, at + 64)
            found[span], hidden[at * BLOCK : (at + 64) * BLOCK] = self._output_logs(inputs[span], self.outputs[targets[span]], first[span])
        for places, _, odds, right in self._members(hidden, targets.ravel()):
            found.ravel()[places] += np.log(odds[np.arange(len(places)), right] + 1e-30)
        return found

    def _output_logs(self, inputs: np.ndarray, targets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each target's output, and what the layer makes of the context."""
        w, n = self.weights, len(inputs)
        x = w["embedding"][inputs] + w["place"]
        own = x[:, BLOCK:].reshape(-1, WIDTH)
        asked = own @ (w["query"] @ w["key"].T / np.float32(np.sqrt(WIDTH)))
        shares = asked.reshape(n, BLOCK, WIDTH) @ x.transpose(0, 2, 1)
        np.clip(shares, -60, 60, out=shares)  # no share or sum of them leaves the range of floats then
        shares += MASK
        shares[first, :, :BLOCK] = -np.inf
        np.exp(shares, out=shares)
        context = (shares @ x).reshape(-1, WIDTH) / (shares.reshape(-1, 2 * BLOCK) @ np.ones((2 * BLOCK, 1), np.float32))
        hidden = own + context @ w["value"]
        added = hidden @ w["out"]
        last, rows = self.outputs[inputs[:, BLOCK:].ravel()], np.arange(len(added))
        chosen = added[rows, targets.ravel()] + self.follows[last, targets.ravel()]
        np.exp(added, out=added)
        return (chosen - np.log(np.einsum("ij,ij->i", added, self.odds[last]))).reshape(targets.shape), hidden

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, valid: np.ndarray, first: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss in nats and its derivatives."""
        w, n = self.weights, len(inputs)
        x, query, key, value, shares, hidden = self._attend(inputs, first)
        flat = hidden.reshape(-1, WIDTH)
        last, rows, aims = self.outputs[inputs[:, BLOCK:].ravel()], np.arange(len(flat)), self.outputs[targets.ravel()]
        odds = flat @ w["out"]
        np.exp(odds, out=odds)
        odds *= self.odds[last]
        weight = valid.ravel().astype(np.float32) / np.float32(max(1, valid.sum()))
        totals = odds.sum(axis=1)
        loss = float(-(np.log(odds[rows, aims] / totals + 1e-20) * weight).sum())
        odds *= (weight / totals)[:, None]
        odds[rows, aims] -= weight
        found = {"out": flat.T @ odds}
        back = odds @ w["out"].T
        found["member"] = np.zeros_like(w["member"])
        for places, span, odds, right in self._members(flat, targets.ravel()):
            own = np.arange(len(places))
            loss -= float((np.log(odds[own, right] + 1e-30) * weight[places]).sum())
            odds *= weight[places, None]
            odds[own, right] -= weight[places]
            found["member"][span] += odds.T @ flat[places]
            back[places] += odds @ w["member"][span]
        back = back.reshape(n, BLOCK, WIDTH)
        to_shares = back @ value.transpose(0, 2, 1)
        to_scores = shares * (to_shares - (to_shares * shares).sum(axis=2, keepdims=True)) / np.float32(np.sqrt(WIDTH))
        to_query, to_key, to_value = to_scores @ key, to_scores.transpose(0, 2, 1) @ query, shares.transpose(0, 2, 1) @ back
        to_x = to_key @ w["key"].T + to_value @ w["value"].T
        to_x[:, BLOCK:] += to_query @ w["query"].T + back
        flat_x = x.reshape(-1, WIDTH)
        found["query"] = x[:, BLOCK:].reshape(-1, WIDTH).T @ to_query.reshape(-1, WIDTH)
        found["key"], found["value"] = flat_x.T @ to_key.reshape(-1, WIDTH), flat_x.T @ to_value.reshape(-1, WIDTH)
        found["place"] = to_x.sum(axis=0)
        found["embedding"] = np.zeros_like(w["embedding"])
        order = np.argsort(inputs, axis=None, kind="stable")
        ids = inputs.ravel()[order]
        starts = np.flatnonzero(np.diff(ids, prepend=-1))
        found["embedding"][ids[starts]] = np.add.reduceat(to_x.reshape(-1, WIDTH)[order], starts)
        return loss, found

    def step(self, inputs: np.ndarray, targets: np.ndarray, valid: np.ndarray, first: np.ndarray, rate: float) -> float:
        """One gradient step with momentum and scaled rates; returns the loss before it."""
        loss, found = self.gradients(inputs, targets, valid, first)
        self.steps += 1
        aimed = np.bincount(self.outputs[targets.ravel()], minlength=len(self.shared)) > 0
        touched = np.bincount(inputs.ravel(), minlength=len(self.outputs)) > 0, np.repeat(aimed & self.shared, np.diff(self.edges))
        for name, own in zip(TABLES, touched, strict=True):  # most subwords are in few steps: their rates fall with what they have learned
            rows = np.flatnonzero(own)
            g = found.pop(name)[rows] * np.float32(valid.sum())
            self.squares[name][rows] += g * g
            self.weights[name][rows] -= np.float32(10 * rate) * g / np.sqrt(self.squares[name][rows])
        for name, g in found.items():
            mean, square = self.moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.weights[name] -= np.float32(rate) * (mean / np.float32(1 - 0.9**self.steps)) / (np.sqrt(square / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))
        return loss

    def train(self, texts: list[np.ndarray], end: int, steps: int = 400, batch: int = 128, rate: float = 0.01, seed: int = 5) -> list[float]:
        """Steps over windows drawn at random, with a rate that falls to zero; returns the losses."""
        inputs, targets, valid, first, _ = windows(texts, end)
        rng, losses = np.random.default_rng(seed), []
        for step in range(1, steps + 1 if len(inputs) else 1):
            rows = rng.integers(len(inputs), size=batch)
            losses.append(self.step(inputs[rows], targets[rows], valid[rows], first[rows], rate * min(1, 2 * (1 - step / (steps + 1)))))
        return losses

    def train_once(self, texts: list[np.ndarray], end: int, rate: float, batch: int = 256, seed: int = 5) -> None:
        """Steps over every window of the texts once, in random order."""
        inputs, targets, valid, first, _ = windows(texts, end)
        order = np.random.default_rng(seed).permutation(len(inputs))
        for rows in np.array_split(order, -(-len(order) // batch)) if len(order) else []:
            self.step(inputs[rows], targets[rows], valid[rows], first[rows], rate)
