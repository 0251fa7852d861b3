"""Byte-pair token ids of many texts, encoding each distinct word once.

The tokenizer never joins what stands before a white-space run with what
follows it, so a text can be cut there and its parts encoded by themselves.
Natural text repeats most of its words; a task encodes each only once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

from reelrank.llm.texts import SPACE, SpanHash, byte_codes, text_chunks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Distinct words remembered by a task.
REMEMBERED = 1 << 20


def _ends_in_wide_space(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the character before ``end`` is white space beyond ASCII."""
    a, b, c = (data[np.maximum(end - k, 0)] for k in (3, 2, 1))
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    return two | general | ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) \
        | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))


class Encoder:
    """Encodes columns of texts with the byte-level vocabulary in a rank file."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        special = {END_OF_TEXT: len(ranks)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._size = np.zeros(len(ranks) + 1, np.int64)
        for token, rank in ranks.items():
            self._size[rank] = len(token)
        self._size[len(ranks)] = len(END_OF_TEXT)
        self._forget()

    def _forget(self):
        self._known = np.zeros(0, np.uint64)
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool, self._pooled = [], 0

    def _encode(self, text: bytes) -> np.ndarray:
        return np.array(self._encoding.encode(text.decode("utf-8", "replace"), allowed_special="all"), np.int64)

    def _learn(self, hashes, raw, start, end):
        """Encode new parts: together if each starts after and ends before a break, else alone."""
        parts = [raw[a:b] for a, b in zip(start, end)]
        data = np.frombuffer(raw, np.uint8)
        alone = ~SPACE[data[start]] | SPACE[data[end - 1]] | _ends_in_wide_space(data, end)
        count = np.zeros(len(parts), np.int64)
        together = np.flatnonzero(~alone)
        tokens = [self._encode(b"".join(parts[k] for k in together))]
        ends = np.searchsorted(np.cumsum(self._size[tokens[0]]), np.cumsum((end - start)[together])) + 1
        count[together] = np.diff(ends, prepend=0)
        for k in np.flatnonzero(alone):
            tokens.append(self._encode(parts[k]))
            count[k] = len(tokens[-1])
        order = np.concatenate([together, np.flatnonzero(alone)])
        first = np.empty(len(parts), np.int64)
        first[order] = self._pooled + np.cumsum(count[order]) - count[order]
        self._pool.append(np.concatenate(tokens))
        self._pooled += int(count.sum())
        known = np.concatenate([self._known, hashes])
        by_hash = np.argsort(known, kind="stable")
        self._known = known[by_hash]
        self._first = np.concatenate([self._first, first])[by_hash]
        self._count = np.concatenate([self._count, count])[by_hash]

    def encode(self, column, end_token: int):
        """Yield ``(first row, end row, tokens, offsets)``; each text ends with ``end_token``."""
        for lo, hi, data, offsets in text_chunks(column):
            space = SPACE[data]
            cut = space.copy()
            cut[1:] &= ~space[:-1]
            at = np.flatnonzero(cut)
            cut[at[_ends_in_wide_space(data, at)]] = False
            cut[offsets[:-1][offsets[:-1] < len(data)]] = True
            start = np.flatnonzero(cut)
            end = np.append(start[1:], len(data))
            hashes = SpanHash(byte_codes(data)).of(start, end) if len(start) else np.zeros(0, np.uint64)
            distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._known) > REMEMBERED:
                self._forget()
            new = ~np.isin(distinct, self._known, assume_unique=True)
            if new.any():
                self._learn(distinct[new], data.tobytes(), start[example[new]], end[example[new]])
            if len(self._pool) > 1:
                self._pool = [np.concatenate(self._pool)]
            slot = np.searchsorted(self._known, distinct)[which]
            count, first = self._count[slot], self._first[slot]
            text = np.searchsorted(start, offsets)
            size = np.append(0, np.cumsum(count))
            # one more place at the end of every text
            shift = np.repeat(np.arange(hi - lo), np.diff(text))
            to = np.repeat(size[:-1] + shift - first, count)
            source = np.repeat(first - size[:-1], count) + np.arange(size[-1])
            bounds = size[text] + np.arange(hi - lo + 1)
            tokens = np.full(int(bounds[-1]), end_token, np.int64)
            if len(source):
                tokens[source + to] = self._pool[0][source]
            yield lo, hi, tokens, bounds


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Encoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    return Encoder(ranks_path)
