"""Byte-level BPE token ids of many whole texts at once.

The tokenizer splits a text before it merges bytes, and a split always falls
before a single space that is followed by a word. So a text is cut there,
each distinct cut is encoded once, and the ids are put together again. The
result is the same as encoding the whole text.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

from voxqueue.llm import arrays

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
MOST_KEPT = 1_000_000
"""Distinct cuts whose ids a worker keeps; beyond them it starts anew."""

_encoders: dict[str, Encoder] = {}


def encoder(folder: str | None = None) -> Encoder:
    """The encoder of a tokenizer folder, made once per Python worker."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    if folder not in _encoders:
        _encoders[folder] = Encoder(os.path.join(folder, VOCABULARY))
    return _encoders[folder]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Strings that look like special tokens are ordinary text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self._bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        """Bytes of text that each id stands for."""
        for token, rank in ranks.items():
            self.n_bytes[rank] = len(token)
        self._break = ranks[b"\n"]
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._starts = self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        begins, ends = self._cuts(texts)
        if not len(begins):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        distinct, first, which = np.unique(texts.hashes(begins, ends), return_index=True, return_inverse=True)
        if len(self._known) > MOST_KEPT:
            self._forget()
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            self._learn(distinct[new], texts.data, begins[first[new]], ends[first[new]])
            at = np.searchsorted(self._known, distinct)
        sizes = self._sizes[at][which]
        ids = _gather(self._ids, self._starts[at][which], sizes)
        return ids, arrays.counts_by(texts.owner(begins), len(texts), sizes)

    def _cuts(self, texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the parts that are encoded on their own; they cover the texts."""
        data, n = texts.data, len(texts.data)
        begins, ends = texts.words()
        starts = np.zeros(n + 1, bool)
        starts[texts.bounds] = True
        starts[ends] = True
        starts[begins] = True
        text_begin = np.zeros(n + 1, bool)
        text_begin[texts.bounds] = True
        after = begins[~text_begin[begins]]
        after = after[arrays.IS_SPACE[data[after - 1]]]
        starts[after - 1] = True
        starts[after[data[after - 1] == 32]] = False  # a space goes with the word behind it
        # Other white space than ASCII's splits in ways of its own: such texts are encoded whole.
        for at in np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))):
            if len(data[at:at + 3].tobytes().decode("utf-8", "ignore")[:1].strip()) == 0:
                k = texts.owner(np.array([at]))[0]
                starts[texts.bounds[k] + 1:texts.bounds[k + 1]] = False
        starts[n] = False
        begins = np.flatnonzero(starts)
        return begins, np.append(begins[1:], n)[:len(begins)]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        parts = [data[a:b].tobytes().decode() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
        # Encode all plain words in one call: a line break splits from the word behind it and occurs nowhere else.
        plain = np.array([p.removeprefix(" ").split() == [p.removeprefix(" ")] for p in parts])
        at = np.flatnonzero(plain)
        ids = np.array(self._bpe.encode_ordinary("".join("\n" + parts[k] for k in at)), np.uint32)
        breaks = np.flatnonzero(ids == self._break)
        starts, sizes = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        starts[at] = breaks + 1
        sizes[at] = np.append(breaks[1:], len(ids)) - breaks - 1
        pieces, used = [self._ids, ids], len(ids)
        for k in np.flatnonzero(~plain):
            own = np.array(self._bpe.encode_ordinary(parts[k]), np.uint32)
            starts[k], sizes[k] = used, len(own)
            pieces.append(own)
            used += len(own)
        starts += len(self._ids)
        self._ids = np.concatenate(pieces)
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._starts = np.insert(self._starts, at, starts)
        self._sizes = np.insert(self._sizes, at, sizes)
