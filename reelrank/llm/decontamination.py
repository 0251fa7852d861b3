"""Benchmark items found in training texts, also with other numbers or names.

Texts and items are canonicalised word by word: numbers, units and names
become typed placeholders, every other word is lower-cased without
punctuation.  Windows of canonical words of the texts are hash-joined with
those of the items, so a question still matches after its figures or names
were changed.  Placeholders must then be consistent: one value of the item
always stands for one value in the text.  Texts are read in two ways, as
capitals alone do not tell a name from the start of a sentence.

A window counts only if it holds enough ordinary words; a text holds an
item if the matched windows cover at least a set share of the item.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import PUNCTUATION, SPACE, U64, SpanHash, Words, owner, text_chunks

WINDOW = 8
#: Item windows a task holds at once; more items are taken in further scans.
BLOCK_ITEMS = 100_000

UNITS = ("mm cm m km in ft yd mi g kg mg lb oz t l ml s sec min h hr hours minutes seconds days weeks months years "
         "percent usd eur dollars euros cents miles metres meters kilometers grams kilograms litres liters").split()
NUMBER, NAME, UNIT = (U64(k) for k in (1, 2, 3))
_NUMBER_MARK = np.zeros(256, bool)
_NUMBER_MARK[[ord(c) for c in ",.:/"]] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?:\n"]] = True


def _whole_numbers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bytes, with the marks inside numbers such as 80,000, 2.5 or 3/4 made parts of a word."""
    digit = (data >= 48) & (data <= 57)
    inner = np.zeros(len(data), bool)
    inner[1:-1] = _NUMBER_MARK[data[1:-1]] & digit[:-2] & digit[2:]
    # a number ends with its text
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    inner[edges] = inner[edges - 1] = False
    return np.where(inner, np.uint8(0xFF), data)


def readings(data: np.ndarray, offsets: np.ndarray) -> list[Canonical]:
    """A chunk's texts read in two ways.

    First, a name is a capitalised word inside a sentence.  Second, names may
    open a sentence and have several words: each run of capitalised words is
    one name.
    """
    words = Words(_whole_numbers(data, offsets), offsets, PUNCTUATION)
    return [Canonical(words, runs) for runs in (False, True)]


class Canonical:
    """Canonical codes of a chunk's words; ``slot`` marks placeholders.

    With ``runs``, a run of capitalised words is one placeholder, and
    ``opener`` marks those that are a single word at the start of a sentence.
    """

    def __init__(self, words: Words, runs: bool = False):
        data, n = words.data, len(words)
        self.first = words.first
        self.value = words.codes(lower=True)
        self.opener = self.slot = np.zeros(n, bool)
        self.code = self.value.copy()
        if not n:
            return
        lead = data[words.start]
        number = (lead >= 48) & (lead <= 57)
        capital = (lead >= 65) & (lead <= 90)
        # a capital letter inside a sentence makes a name
        before = np.maximum(words.start - 1, 0)
        gap_start = np.append(0, words.end[:-1])
        ends = np.append(0, np.cumsum(_SENTENCE_END[data]))
        opens = (ends[words.start] > ends[gap_start]) | np.isin(np.arange(n), words.first) | ~SPACE[data[before]]
        name = capital if runs else capital & ~opens
        unit = np.append(False, number[:-1]) & np.isin(self.value, _unit_codes())
        if runs:
            follows = capital & np.append(False, capital[:-1]) & ~opens & (words.start - gap_start == 1)
            begin = np.flatnonzero(~follows)
            end = np.append(begin[1:], n)
            # "When Anna" stands for the same as "Anna"
            self.opener = (capital & opens)[begin] & (end - begin == 1)
            said = begin + ((capital & opens)[begin] & (end - begin > 1))
            self.value = SpanHash(self.value).of(said, end)
            self.first = np.append(0, np.cumsum(~follows))[words.first]
            self.code = self.value.copy()
            number, name, unit = number[begin], name[begin], unit[begin]
        self.slot = number | name | unit
        self.code[number], self.code[name], self.code[unit] = NUMBER, NAME, UNIT

    def fixed(self) -> np.ndarray:
        """Of a single text, the sentence-opening words that it gives no reason to take for names.

        A name is also capitalised inside a sentence, or opens several and is
        never written small.
        """
        values, times = np.unique(self.value[self.opener], return_counts=True)
        names = np.append(self.value[self.slot & ~self.opener],
                          values[(times > 1) & ~np.isin(values, self.value[~self.slot])])
        return self.opener & ~np.isin(self.value, names)

    def windows(self, size: int):
        """Hash, place and text of every window with at least half ordinary words."""
        n = len(self.code) - size + 1
        if n <= 0:
            return np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = owner(self.first)[:n]
        slots = np.append(0, np.cumsum(self.slot))
        at = np.flatnonzero((np.arange(n) + size <= self.first[1:][text])
                            & (slots[size:] - slots[:-size] <= size // 2))
        return SpanHash(self.code).windows(size)[at], at, text[at]


def _unit_codes() -> np.ndarray:
    raw = " ".join(UNITS).encode()
    return Words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)])).codes()


class Item:
    """A benchmark item in one reading."""

    def __init__(self, words: Canonical):
        self.words = words
        self.fixed = np.flatnonzero(words.fixed())
        self.slots = np.flatnonzero(words.slot)

    def _part(self, text: Canonical, shift: int, starts: list[int], size: int):
        """The places covered by the windows at one distance, and what each value there stands for.

        None if a value stands for two.
        """
        held = np.zeros(len(self.words.code), bool)
        other = self.fixed[(self.fixed >= min(starts)) & (self.fixed < max(starts) + size)]
        other = other[self.words.value[other] != text.value[other + shift]]
        for a in starts:
            # a window with another ordinary word is no match
            if not ((other >= a) & (other < a + size)).any():
                held[a:a + size] = True
        stands_for = {}
        for k in self.slots[held[self.slots]]:
            value = text.value[k + shift]
            if stands_for.setdefault(self.words.value[k], value) != value:
                return None
        return held, stands_for

    def covered(self, text: Canonical, matched: list[tuple[int, int]], size: int, share: float) -> float:
        """The largest share of the item that a copy in the text covers, or 0 if less than ``share``.

        Windows of an unchanged stretch stand at one distance.  An added or
        missing word changes it, so stretches whose distances differ by at
        most half the item belong to one copy if their values agree.
        """
        n = len(self.words.code)
        starts = defaultdict(list)
        for a, b in matched:
            starts[b - a].append(a)
        reached = np.zeros(n, bool)
        for a in {a for a, _ in matched}:
            reached[a:a + size] = True
        most = reached.mean()
        if most < share:
            return 0.0
        parts = [(shift, self._part(text, shift, starts[shift], size)) for shift in sorted(starts)]
        parts = [(shift, *part) for shift, part in parts if part]
        best = max((held.mean() for _, held, _ in parts), default=0.0)
        shifts = np.array([shift for shift, *_ in parts])
        for shift, held, stands_for in parts:
            if best >= most:
                break
            lo, hi = np.searchsorted(shifts, [shift - n // 2, shift + n // 2 + 1])
            held, stands_for = held.copy(), dict(stands_for)
            for k in sorted(range(lo, hi), key=lambda k: abs(shifts[k] - shift)):
                _, more, values = parts[k]
                if (more & ~held).any() and all(stands_for.get(v, w) == w for v, w in values.items()):
                    held |= more
                    stands_for |= values
            best = max(best, held.mean())
        return float(best) if best >= share else 0.0


def find_leaks(texts: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = 0.5) -> DataFrame:
    """Texts that hold a benchmark item: doc_id, item_id and covered share.

    ``texts`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Null texts and items hold nothing; an item without an
    id is found as well.  An item of
    fewer than ``window`` words is one window of its own length if it has at
    least half as many, and is too short to tell otherwise.  Repeated rows
    give their findings once.
    """
    items = benchmark.filter("text is not null").select("item_id", "text").distinct()
    found = None
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for k in range(blocks):
        # at most about BLOCK_ITEMS items at once
        block = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        part = texts.select("doc_id", "text").mapInArrow(
            _finder(block, window, share), "doc_id bigint, item_id bigint, share double")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _finder(block: pa.Table, window: int, share: float):
    ids = block.column("item_id").combine_chunks().cast(pa.int64())
    texts = block.column("text")

    def prepared():
        """Per reading, the items and by window size their sorted window hashes."""
        read = [readings(d, o) for t in texts for _, _, d, o in text_chunks(pa.array([t.as_py()]))]
        return [_tables([Item(r[k]) for r in read], window) for k in range(2)]

    def run(batches):
        known = prepared()
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                best = defaultdict(float)
                for text, (items, tables) in zip(readings(data, offsets), known):
                    for size, hashes, who, place in tables:
                        mine, at, number = text.windows(size)
                        if not len(hashes) or not len(mine):
                            continue
                        left, right = np.searchsorted(hashes, mine, "left"), np.searchsorted(hashes, mine, "right")
                        pairs = defaultdict(list)
                        for k in np.flatnonzero(right > left):
                            for j in range(left[k], right[k]):
                                pairs[number[k], who[j]].append((place[j], at[k]))
                        for (doc, n), matched in pairs.items():
                            part = items[n].covered(text, matched, size, share)
                            best[doc, n] = max(best[doc, n], part)
                rows = [(lo + doc, n, part) for (doc, n), part in best.items() if part]
                if rows:
                    doc, item, part = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(doc)), ids.take(pa.array(item)), pa.array(part)],
                        names=["doc_id", "item_id", "share"])

    return run


def _tables(items: list[Item], window: int):
    sizes = defaultdict(list)
    for n, item in enumerate(items):
        if len(item.words.code) >= window // 2:
            sizes[min(window, len(item.words.code))].append(n)
    tables = []
    for size, members in sizes.items():
        found = [items[n].words.windows(size) for n in members]
        hashes = np.concatenate([f[0] for f in found])
        order = np.argsort(hashes, kind="stable")
        who = np.repeat(members, [len(f[0]) for f in found])
        tables.append((size, hashes[order], who[order], np.concatenate([f[1] for f in found])[order]))
    return items, tables
