"""Search for long repeated windows in rounds, without a row per position.

Both exact substring operators ask, for every window of ``width`` units
(bytes or words), whether the same window occurs elsewhere.  A row per
window would be many times the input, so neighbouring windows travel
together: each window names one *anchor* inside it, chosen by the window's
own content, and a *zone* is a run of windows of one text with the same
anchor.  Equal windows have equal anchors at equal places, so they lie in
zones of one name.

Spark sorts the zones by name and content.  A name that occurs once has no
repeat.  Zones equal as a whole are repeats as a whole.  What is left, zones
that share an anchor but differ somewhere, goes to the next round as short
slices with longer anchors; in the last round the anchor is the window
itself, so each answer is exact.

A name has few zones in each text, and a text has many names, so even a
passage shared by a third of all texts is a small share of the rows of a
round and is spread over the partitions by its many anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.texts import SpanHash, Words, byte_codes, owner, signed, text_chunks
from reelrank.session import work_path

ZONES = "doc_id bigint, base bigint, start bigint, n int, name bigint, zone bigint, many boolean"
SLICES = "doc_id bigint, base bigint, text binary"
NONE = np.iinfo(np.int64).max


@dataclass
class Units:
    """The units of a chunk: codes, each text's first unit, byte bounds."""

    codes: np.ndarray
    first: np.ndarray
    start: np.ndarray | None = None
    end: np.ndarray | None = None


def as_bytes(data, offsets) -> Units:
    return Units(byte_codes(data), offsets)


def as_words(data, offsets) -> Units:
    words = Words(data, offsets)
    return Units(words.codes(), words.first, words.start, words.end)


#: Finds anchors: (units, their span hashes, width) to the anchor's place
#: (NONE where a window has no anchor) and name of every window by its start.
Anchors = Callable[[Units, SpanHash, int], tuple[np.ndarray, np.ndarray]]


def whole_windows(units: Units, spans: SpanHash, width: int):
    """Each window is its own anchor: the last round."""
    names = spans.windows(width)
    return np.arange(len(names)), names


def _zone_rows(units: Units, width: int, anchors: Anchors):
    """Text, first window, number of windows, name, content of each zone, and
    whether it stands for several equal ones."""
    n = len(units.codes) - width + 1
    if n <= 0:
        return None
    spans = SpanHash(units.codes)
    place, name = anchors(units, spans, width)
    text = owner(units.first)
    at = np.arange(n)
    inside = at + width <= units.first[1:][text[:n]]
    bare = place == NONE
    if bare.any():
        own = spans.of(at[bare], at[bare] + width)
        place, name = place.copy(), name.copy()
        place[bare], name[bare] = at[bare], own
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:n] != text[:n - 1]) | (inside[1:] != inside[:-1]) \
        | (bare[1:] != bare[:-1]) | bare[1:]
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], n)
    begin, end = begin[inside[begin]], end[inside[begin]]
    content = spans.of(begin, end - 1 + width)
    # zones are equal only if their anchors stand at the same place in them
    content = content + (place[begin] - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    text, name = text[begin], name[begin]
    # in periodic text a zone follows itself again and again: keep one row
    again = np.zeros(len(begin), bool)
    again[1:] = ((name[1:] == name[:-1]) & (content[1:] == content[:-1]) & (text[1:] == text[:-1])
                 & (begin[1:] == end[:-1]))
    row = np.flatnonzero(~again)
    following = np.append(row[1:], len(begin))
    return (text[row], begin[row] - units.first[text[row]], end[following - 1] - begin[row],
            name[row], content[row], following - row > 1)


def zone_finder(split: Callable, width: int, anchors: Anchors):
    """A mapInArrow function from (doc_id, base, text) to ZONES."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, base = batch.column(0).to_numpy(False), batch.column(1).to_numpy(False)
            for lo, hi, data, offsets in text_chunks(batch.column(2)):
                rows = _zone_rows(split(data, offsets), width, anchors)
                if rows is None:
                    continue
                text, start, n, name, content, many = rows
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[lo:hi][text]), pa.array(base[lo:hi][text]),
                    pa.array(start.astype(np.int64)), pa.array(n.astype(np.int32)),
                    pa.array(signed(name)), pa.array(signed(content)), pa.array(many)],
                    names=["doc_id", "base", "start", "n", "name", "zone", "many"])

    return find


def slicer(split: Callable, width: int):
    """A mapInArrow function from (doc_id, base, text, zones) to SLICES."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, base = batch.column(0).to_numpy(False), batch.column(1).to_numpy(False)
            zones = batch.column(3)
            for lo, hi, data, offsets in text_chunks(batch.column(2)):
                units = split(data, offsets)
                mine = zones.slice(lo, hi - lo)
                flat = mine.flatten()
                start = flat.field(0).to_numpy(False)
                n = flat.field(1).to_numpy(False)
                counts = np.asarray(mine.value_lengths())
                text = np.repeat(np.arange(hi - lo), counts)
                a = units.first[text] + start
                b = a + n + width - 2
                a, b = (a, b + 1) if units.start is None else (units.start[a], units.end[b])
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[lo:hi][text]), pa.array(base[lo:hi][text] + start),
                    pa.array([raw[x:y] for x, y in zip(a, b)], pa.binary())],
                    names=["doc_id", "base", "text"])

    return cut


def _judged(zones: DataFrame, earlier_only: bool) -> DataFrame:
    """Mark zones that repeat as a whole, and those that stay open.

    ``earlier_only``: a repeat counts only if the other one is in a text
    with a smaller id.
    """
    same = Window.partitionBy("name", "zone").orderBy("doc_id", "base", "start")
    by_name = Window.partitionBy("name")
    if earlier_only:
        repeat = F.first("doc_id").over(same) < F.col("doc_id")
        first = ~repeat
    else:
        before, after = F.lag("n").over(same), F.lead("n").over(same)
        repeat = before.isNotNull() | after.isNotNull() | F.col("many")
        first = before.isNull()
    several = F.min("zone").over(by_name) != F.max("zone").over(by_name)
    return (zones.select("*", repeat.alias("repeat"), (first & several).alias("open"))
            .filter("repeat or open")
            .select("doc_id", "base", "start", "n", "repeat", "open"))


def _delete(spark, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def repeated_windows(texts: DataFrame, split: Callable, width: int, rounds: list[Anchors],
                     earlier_only: bool) -> DataFrame:
    """Runs of windows that occur elsewhere: doc_id, start, n.

    ``texts``: doc_id and text.  ``rounds``: the anchors of each round but
    the last.  Intermediate tables lie in the shared work folder.
    """
    spark = texts.sparkSession
    root = work_path(spark, "repeats")
    slices = texts.select("doc_id", F.lit(0).cast("long").alias("base"), F.col("text").cast("binary"))
    found = None
    for k, anchors in enumerate([*rounds, whole_windows]):
        zones = slices.mapInArrow(zone_finder(split, width, anchors), ZONES)
        _judged(zones, earlier_only).write.parquet(f"{root}/zones-{k}")
        judged = spark.read.parquet(f"{root}/zones-{k}")
        repeats = judged.filter("repeat").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n")
        found = repeats if found is None else found.unionByName(repeats)
        if k < len(rounds):
            still_open = (judged.filter("open").groupBy("doc_id", "base")
                          .agg(F.collect_list(F.struct("start", "n")).alias("zones")))
            (slices.join(still_open, ["doc_id", "base"])
             .select("doc_id", "base", "text", "zones")
             .mapInArrow(slicer(split, width), SLICES).write.parquet(f"{root}/slices-{k}"))
            slices = spark.read.parquet(f"{root}/slices-{k}")
        if k:  # nothing reads the last round's slices any more
            _delete(spark, f"{root}/slices-{k - 1}")
    return found


def with_runs(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Each text with its runs of repeated windows, as an array of (start, n)."""
    runs = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return texts.join(runs, "doc_id", "left")


def covered(runs: pa.Array, first: np.ndarray, width: int) -> np.ndarray:
    """Which units of a chunk lie in a repeated window."""
    total = int(first[-1])
    flat = runs.flatten()
    text = np.repeat(np.arange(len(runs)), np.asarray(runs.value_lengths().fill_null(0)))
    start = first[text] + flat.field(0).to_numpy(False)
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + flat.field(1).to_numpy(False) + width - 1, -1)
    return np.cumsum(change[:-1]) > 0
