"""Subword ids of whole texts, with vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from itertools import islice

import numpy as np

# A run of white space with the run of other characters behind it.  Both kinds of vocabulary used
# here start a new token where white space follows another character, so the ids of a text are
# those of its pieces in order.  The separators U+001C to U+001F are white space to Python only.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# A word of Latin letters, with a space in front or not, and the punctuation behind it.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
LONGEST_KNOWN = 48  # characters of a piece that is worth remembering


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: 256 + k for k, byte in enumerate(hidden)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """Encodes texts and remembers the ids of recent pieces, since most words come again.

    ``dtype`` is the narrowest unsigned type that holds every id.  About
    ``limit`` pieces are remembered, long ones never, so that an encoder which
    stays in its worker between tasks takes some 60 MB at most.
    """

    def __init__(self, path: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor share its cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = limit
        plain = (k for k, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip or t.single_word))
        self.mark = min(plain, default=None)  # a special token: texts on both sides of it are encoded apart
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        split = config["pre_tokenizer"] or {}
        # Such a vocabulary splits plain words from their punctuation and changes neither.
        self.splits_words = config["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.letters = _byte_letters()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text; none for a null or empty text."""
        pieces, known = PIECE.findall(text or ""), self.known
        if len(known) > self.limit:  # the pieces seen first are the most common ones, more or less
            for p in list(islice(reversed(known), self.limit // 4)):
                del known[p]
        new = list(set(pieces).difference(known))
        if self.splits_words:
            known.update(self._plain(new))
            new = [p for p in new if p not in known]
        if new:
            known.update(zip(new, self._coded(new), strict=True))
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), self.dtype)
        for p in new:
            if len(p) > LONGEST_KNOWN:
                del known[p]
        return ids

    def _plain(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of those pieces that are plain words.

        They go straight to the vocabulary's merges, which takes a third of the time.
        """
        tokenize, letters, plain = self.tokenizer.model.tokenize, self.letters, PLAIN.fullmatch
        found, ids, ends = [], [], [0]
        for piece in pieces:
            match = plain(piece) if len(piece) <= LONGEST_KNOWN else None
            if match:
                for part in match.groups():
                    if part:
                        part = part.replace(" ", chr(letters[32])) if part.isascii() else part.encode().decode("latin-1").translate(letters)
                        ids += [token.id for token in tokenize(part)]
                found.append(piece)
                ends.append(len(ids) * self.dtype.itemsize)
        data = np.array(ids, self.dtype).tobytes()
        return {piece: data[a:b] for piece, a, b in zip(found, ends, ends[1:], strict=False)}

    def _coded(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes.  One call for all is cheaper than a batch of short texts."""
        if self.mark is not None:
            joined = self.tokenizer.id_to_token(self.mark).join(texts)
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, self.dtype)
            marks = np.flatnonzero(ids == self.mark) * self.dtype.itemsize
            if len(marks) == len(texts) - 1:  # else a text holds the mark itself
                data = ids.tobytes()
                starts, ends = [0, *(marks + self.dtype.itemsize).tolist()], [*marks.tolist(), len(data)]
                return [data[a:b] for a, b in zip(starts, ends, strict=True)]
        coded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in coded]


@functools.lru_cache(maxsize=2)
def encoder_of(path: str) -> SubwordEncoder:
    """This process's encoder for a vocabulary file; the tasks that a worker runs in turn share it."""
    return SubwordEncoder(path)


class WordEncoder:
    """Encodes words with a rank file of the ``tiktoken`` library, each behind a space.

    That takes a small part of the other library's time, so nothing needs to be
    remembered.  A word of more than 255 characters is encoded in parts.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=" [^ ]{0,255}|[^ ]{1,256}", mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.begins = np.zeros(self.size, bool)  # subwords with a space in front: the first one of each word
        self.begins[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 words without spaces, and how many each word has."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ids = self.encoding.encode_to_numpy((b" " + b" ".join(words)).decode(errors="replace")).astype(np.int64)
        return ids, np.diff(np.flatnonzero(self.begins[ids]), append=len(ids))


@functools.lru_cache(maxsize=2)
def word_encoder_of(path: str) -> WordEncoder:
    """This process's word encoder for a rank file."""
    return WordEncoder(path)
