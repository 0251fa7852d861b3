"""Packing of tokenized texts into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the packing, and there
are at most as many lengths as the sequence has tokens.  Spark counts the
lengths; the packing is planned on the counts as *patterns* (sets of
lengths with how often each is used); every piece then finds its place from
its rank among the pieces of its length.  No step sees all pieces at once.

The plan first applies the dominance rule of Martello and Toth: if the
longest piece has a partner that is at least as good as anything else that
could share its sequence, the two are fixed for good.  Best fit places what
the rule can't decide, longest first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tokens import encoder
from reelrank.session import work_path

Pattern = tuple[tuple[int, ...], int]


def _largest_company(lengths: list[int], room: int) -> int:
    """The greatest sum up to ``room`` of two or more of ``lengths`` (with repeats)."""
    if not lengths or 2 * lengths[0] > room:
        return 0
    reach = 0
    for length in lengths:
        reach |= 1 << length
    single, best = reach, 0
    mask = (1 << (room + 1)) - 1
    sums = single
    while sums:
        grown = 0
        for length in lengths:
            grown |= sums << length
        sums = grown & mask
        best = max(best, sums.bit_length() - 1)
        if best == room:
            break
    return best


def fix_dominating(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix dominating sets and take their pieces out of ``counts``."""
    fixed = []
    for length in sorted(counts, reverse=True):
        while counts.get(length):
            room = capacity - length
            others = sorted(k for k, n in counts.items() if k <= room and n > (k == length))
            if not others:
                fixed.append(((length,), counts.pop(length)))
                break
            partner = others[-1]
            if partner < room and _largest_company(others, room) > partner:
                break  # two or more could do better together: not decided here
            times = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            fixed.append(((length, partner), times))
            for k in (length, partner):
                counts[k] -= times
                if not counts[k]:
                    del counts[k]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest first, each into the fullest sequence that has room."""
    open_at: dict[int, dict[tuple, int]] = defaultdict(dict)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if open_at.get(r)), None)
            if room is None:
                each = capacity // length
                for size, times in ((each, left // each), (left % each, 1)):
                    if size and times:
                        same = open_at[capacity - size * length]
                        same[(length,) * size] = same.get((length,) * size, 0) + times
                break
            pattern, times = open_at[room].popitem()
            used = min(times, left)
            left -= used
            if times > used:
                open_at[room][pattern] = times - used
            longer = pattern + (length,)
            after = open_at[room - length]
            after[longer] = after.get(longer, 0) + used
    return [(pattern, times) for same in open_at.values() for pattern, times in same.items()]


def plan_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every piece of ``counts`` (pieces per length) once."""
    counts = {k: n for k, n in counts.items() if n}
    return fix_dominating(counts, capacity) + best_fit(counts, capacity)


def _places(patterns: list[Pattern]):
    """Sorted keys (length, first rank) with the sequence and offset each starts at."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length << 44 | taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def tokenized_pieces(texts: DataFrame, ranks_path: str, capacity: int, end_token: int) -> DataFrame:
    """Each text's tokens and ``end_token`` in pieces of at most ``capacity``.

    ``task`` and ``rank`` number the pieces of one length within a task.
    """

    def run(batches):
        tokenizer = encoder(ranks_path)
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            ids = batch.column(0)
            for lo, hi, tokens, first in tokenizer.encode(batch.column(1), end_token):
                size = np.diff(first)
                pieces = -(-size // capacity)
                text = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = (size - 1) % capacity + 1  # only the first piece may be short
                start = np.where(piece == 0, 0, head[text] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[text], capacity)
                raw = memoryview(tokens.astype("<u4").tobytes())
                at = (first[text] + start) * 4
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(at, at + length * 4)]
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered)
                rank += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(lo, hi - lo).take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(text), task)), pa.array(rank)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return texts.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, rank bigint")


def pack_texts(texts: DataFrame, ranks_path: str, capacity: int = 1024, end_token: int = 2) -> DataFrame:
    """Place every text's tokens in sequences of at most ``capacity`` tokens.

    ``texts`` needs doc_id and text; other columns are ignored, and repeated
    rows are packed once each.  A null text is empty and still has its end
    token.  Only longer texts are cut; all their pieces but the first are
    full.  ``ranks_path`` names the tokenizer's rank file.  Returns per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    spark = texts.sparkSession
    path = work_path(spark, "packing")
    tokenized_pieces(texts, ranks_path, capacity, end_token).write.parquet(path)
    pieces = spark.read.parquet(path)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # one row per length: at most ``capacity`` rows
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, sequences, offsets = _places(plan_patterns(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(batches):
        for batch in batches:
            key = batch.column(3).to_numpy() << 44 | batch.column(5).to_numpy()
            at = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
