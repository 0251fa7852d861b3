"""Exact repeats of long byte strings, by ranking positions at growing lengths.

Prefix doubling ranks every position by its first bytes, then by twice as
many, and so on; positions whose rank is unique leave, and those still tied
past the threshold are repeats.  Here the positions of a round are content-
chosen anchors instead of all bytes, which keeps a round far smaller than
the text, and the compared length grows from round to round until it is
the threshold (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.repeats import as_bytes, covered, repeated_windows, with_runs
from reelrank.llm.texts import U64, sliding_min, text_chunks

#: Bytes that positions are ranked by in each round before the full width,
#: as shares of it.
GROWTH = (0.32, 0.95)
_PLACE = U64((1 << 32) - 1)


def ranked_by(length: int):
    """Anchors: in each window, the string of ``length`` bytes of least hash."""

    def anchors(units, spans, width):
        ranks = spans.windows(length)
        keyed = (ranks & ~_PLACE) | np.arange(len(ranks), dtype=U64)
        least = sliding_min(keyed, width - length + 1)
        place = (least & _PLACE).astype(np.int64)
        return place, ranks[place]

    return anchors


def remove_repeated_strings(texts: DataFrame, width: int = 400) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts elsewhere.

    ``texts`` needs doc_id (unique) and text; other columns are ignored.
    A null text counts as empty; a text shorter than ``width`` never
    changes.  Strings never cross texts, may overlap, and are judged on the
    texts as given; two equal texts lose everything.  Returns doc_id, kept
    (binary), n_bytes, n_removed and n_spans (maximal removed runs).
    """
    texts = texts.select("doc_id", "text")
    rounds = [ranked_by(max(1, int(width * share))) for share in GROWTH]
    found = repeated_windows(texts, as_bytes, width, rounds, earlier_only=False)

    def cut(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                gone = covered(batch.column(2).slice(lo, hi - lo), offsets, width)
                removed = np.append(0, np.cumsum(gone))[offsets]
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < len(data)]
                begins[inner] = gone[inner]
                spans = np.append(0, np.cumsum(begins))[offsets]
                kept = data[~gone].tobytes()
                at = offsets - removed
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo),
                    pa.array([kept[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()),
                    pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans))],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_runs(texts, found).mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
