"""Removal of word passages that repeat an earlier text, by recompression.

Recompression rewrites a sequence in rounds: runs of one symbol become one
symbol, then neighbouring pairs do.  Which pairs merge depends only on the
two symbols, so equal passages are rewritten alike except near their ends.
A new symbol's name is a hash of what it replaces; every task gives the
same name to the same words, so naming is global without a shuffle.

After a few rounds each symbol stands for several words and carries the
stretch of words it depends on.  Symbols whose stretch lies inside a window
are the window's interior symbols; Spark joins windows by the least of
these and verifies the words (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.repeats import NONE, as_words, covered, repeated_windows, with_runs
from reelrank.llm.texts import U64, Words, mix, owner, sliding_min, text_chunks

ROUNDS = 3
_FAR = 1 << 40
_PLACE = U64((1 << 32) - 1)


def _neighbours(first, last, left, right, text):
    """How far the symbols before ``first`` and after ``last`` depend on words."""
    n = len(text)
    has = (first > 0) & (text[first - 1] == text[first])
    before = np.where(has, left[first - 1], -_FAR)
    after_at = np.minimum(last + 1, n - 1)
    has = (last + 1 < n) & (text[after_at] == text[last])
    return before, np.where(has, right[after_at], _FAR)


def _name_runs(name, left, right, text):
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(name)) - 1
    times = (last - first + 1).astype(U64)
    before, after = _neighbours(first, last, left, right, text)
    return np.where(times > 1, mix(name[first] + times), name[first]), before, after, text[first]


def _name_pairs(name, left, right, text):
    leads = (name & U64(1)) == 0
    joined = np.zeros(len(name), bool)
    joined[1:] = leads[:-1] & ~leads[1:] & (text[1:] == text[:-1])
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(name)) - 1
    pair = last > first
    before, after = _neighbours(first, last, left, right, text)
    # a pair depends on itself alone; a single one on the side it could join
    before = np.where(pair | leads[first], left[first], before)
    after = np.where(pair | ~leads[last], right[last], after)
    merged = mix(name[first] * U64(3) + mix(name[last]))
    return np.where(pair, merged, mix(name[first])), before, after, text[first]


def interior_symbols(units, spans, width):
    """Anchors: in each window, its interior symbol of least name.

    The anchor is named by all words the symbol depends on, which equal
    windows share and unrelated ones rarely do.
    """
    n = len(units.codes)
    state = units.codes, np.arange(n), np.arange(n) + 1, owner(units.first)
    for _ in range(ROUNDS):
        state = _name_pairs(*_name_runs(*state))
    name, left, right, _ = state
    reach = max(1, width // 2)
    near = right - left <= reach
    name, left, right = name[near], left[near], right[near]
    keyed = np.full(n, np.iinfo(np.uint64).max, U64)
    keyed[left] = (name & ~_PLACE) | left.astype(U64)
    names = np.zeros(n, U64)
    names[left] = spans.of(left, right)
    least = sliding_min(keyed, width - reach + 1)[:n - width + 1]
    place = (least & _PLACE).astype(np.int64)
    bare = least == np.iinfo(np.uint64).max
    place[bare] = 0
    return np.where(bare, NONE, place), names[place]


def remove_repeated_passages(texts: DataFrame, width: int = 50) -> DataFrame:
    """Remove words covered by a ``width``-word window that an earlier text has.

    ``texts`` needs doc_id (unique) and text; other columns are ignored.  A
    text is earlier if its doc_id is smaller.  Words are split at ASCII
    white space and compared unchanged; a null text has none; texts of fewer
    words never change.  Windows are judged on the texts as given.  Returns
    doc_id, kept (the text itself if nothing was removed, else the words
    that stay, joined by one space), kept_words (always joined so), n_words
    and n_removed.
    """
    texts = texts.select("doc_id", "text")
    found = repeated_windows(texts, as_words, width, [interior_symbols], earlier_only=True)

    def cut(batches):
        for batch in batches:
            original = batch.column(1)
            for lo, hi, data, offsets in text_chunks(original):
                words = Words(data, offsets)
                gone = covered(batch.column(2).slice(lo, hi - lo), words.first, width)
                removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
                # every kept word with one space after it
                keep = np.zeros(len(data) + 1, np.int64)
                np.add.at(keep, words.start[~gone], 1)
                np.add.at(keep, words.end[~gone], -1)
                inside = np.cumsum(keep[:-1]) > 0
                size = np.where(gone, 0, words.end - words.start + 1)
                joined = np.full(int(size.sum()), 0x20, np.uint8)
                closes = np.cumsum(size)[~gone] - 1
                body = np.ones(len(joined), bool)
                body[closes] = False
                joined[body] = data[inside]
                at = np.append(0, np.cumsum(size))[words.first]
                raw = joined.tobytes()
                kept = [raw[a:max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])]
                texts_in = original.slice(lo, hi - lo).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo),
                    pa.array([k if r else t for k, r, t in zip(kept, removed, texts_in)], pa.string()),
                    pa.array(kept, pa.string()),
                    pa.array(np.diff(words.first)), pa.array(removed)],
                    names=["doc_id", "kept", "kept_words", "n_words", "n_removed"])

    return with_runs(texts, found).mapInArrow(
        cut, "doc_id bigint, kept string, kept_words string, n_words bigint, n_removed bigint")
