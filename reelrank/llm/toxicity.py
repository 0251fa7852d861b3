"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its lower-cased words and word stems (their first
bytes, so that inflected and compound forms share a term), hashed into
slots.  The machine adds a weight per term and, for every pair of terms, the product of
their factor vectors, so a combination such as an insult next to a group
name counts beyond the sum of its words.

The model is fitted on a bounded sample of labelled texts and is a few
megabytes; scoring runs in the tasks that read the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import PUNCTUATION, U64, Words, mix, owner, text_chunks

TERM_BITS = 18
STEM_BYTES = (4, 6)
FACTORS = 4
#: Labelled texts to fit on, at most.
MAX_EXAMPLES = 20_000
#: Texts with at least this score count as toxic.
TOXIC_FROM = 0.7


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probabilities for texts given as runs of term slots."""
        return 1 / (1 + np.exp(-self._raw(terms, starts)[0]))

    def _raw(self, terms, starts):
        v = self.factors[terms]
        total = _sums(v, starts)
        linear = _sums(self.weights[terms], starts)
        pairs = 0.5 * (total**2 - _sums(v**2, starts)).sum(axis=1)
        return np.clip(self.bias + linear + pairs, -30, 30), total, v


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[starts[1:]] - sums[starts[:-1]]


def _terms(data, offsets):
    """Distinct term slots of each text, and each text's first one."""
    words = Words(data, offsets, PUNCTUATION)
    text = owner(words.first).astype(U64) << U64(32)
    terms = [words.codes(lower=True)]
    terms += [mix(words.codes(lower=True, first_bytes=n) + U64(n)) for n in STEM_BYTES]
    keyed = np.unique(np.concatenate([text | code >> U64(64 - TERM_BITS) for code in terms]))
    starts = np.searchsorted(keyed, np.arange(len(offsets), dtype=U64) << U64(32))
    return (keyed & U64(0xFFFFFFFF)).astype(np.int32), starts


def fit(terms: np.ndarray, starts: np.ndarray, labels: np.ndarray, passes: int | None = None,
        rate: float = 0.3, decay: float = 2e-3, rare: int = 3, batch: int = 256) -> FactorizationMachine:
    """Fit by AdaGrad on log loss; terms in fewer than ``rare`` texts stay at zero.

    A step takes ``batch`` texts, fewer where that would make under 40 steps a
    pass.  By default there are 10 passes, and up to 60 over small samples.
    """
    passes = passes or min(60, max(10, 30_000 // max(1, len(labels))))
    batch = max(16, min(batch, len(labels) // 40))
    rng = np.random.default_rng(5)
    size = 1 << TERM_BITS
    used = np.bincount(terms, minlength=size) >= rare
    keep = used[terms]
    starts = np.append(0, np.cumsum(keep))[starts]
    terms = terms[keep]
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size),
                                 rng.normal(0, 0.01, (size, FACTORS)) * used[:, None])
    seen_w, seen_v = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), batch):
            rows = order[lo:lo + batch]
            count = starts[rows + 1] - starts[rows]
            local = np.append(0, np.cumsum(count))
            at = np.repeat(starts[rows] - local[:-1], count) + np.arange(local[-1])
            t = terms[at]
            raw, total, v = model._raw(t, local)
            error = 1 / (1 + np.exp(-raw)) - labels[rows]
            each = np.repeat(error, count)
            slots, inverse = np.unique(t, return_inverse=True)
            gw = np.bincount(inverse, each, len(slots)) / len(rows) + decay * model.weights[slots]
            pull = each[:, None] * (np.repeat(total, count, axis=0) - v)
            gv = np.stack([np.bincount(inverse, pull[:, k], len(slots)) for k in range(FACTORS)], 1)
            gv = gv / len(rows) + decay * model.factors[slots]
            seen_w[slots] += gw**2
            seen_v[slots] += gv**2
            model.weights[slots] -= rate * gw / np.sqrt(seen_w[slots])
            model.factors[slots] -= 0.2 * rate * gv / np.sqrt(seen_v[slots])
            model.bias -= 0.1 * rate * float(error.mean())
    return model


def train(texts: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> FactorizationMachine:
    """Fit on texts (doc_id, text) with a label (doc_id, label of 0 or 1).

    Takes at most ``max_examples`` labelled texts, chosen by a hash of their
    id; null labels and labels without a text are left out.  Without any
    labelled text the model scores every text 0.5.
    """
    chosen = (labels.filter("doc_id is not null and label is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    def terms(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                slots, starts = _terms(data, offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo),
                    pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(slots))],
                    names=["doc_id", "label", "terms"])

    # at most max_examples ids and labels
    examples = (texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("doc_id", "text", F.col("label").cast("double").alias("label"))
                .mapInArrow(terms, "doc_id bigint, label double, terms array<int>").toArrow().sort_by("doc_id"))
    if not len(examples):
        size = 1 << TERM_BITS
        return FactorizationMachine(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    lists = examples.column("terms").combine_chunks()
    starts = np.append(0, np.cumsum(np.asarray(lists.value_lengths())))
    return fit(lists.flatten().to_numpy(), starts, examples.column("label").to_numpy())


def _compact(model: FactorizationMachine) -> FactorizationMachine:
    return FactorizationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32))


def score(texts: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every text; a null text is empty.

    Every row is scored, repeated ids included; other columns are ignored.
    """
    small = _compact(model)

    def run(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), pa.array(small.scores(*_terms(data, offsets)))],
                    names=["doc_id", "score"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def without_toxic(rows: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The rows, with all their columns, whose ``text`` scores under TOXIC_FROM."""
    small, column = _compact(model), rows.columns.index("text")

    def keep(batches):
        for batch in batches:
            parts = [small.scores(*_terms(data, offsets)) for *_, data, offsets in text_chunks(batch.column(column))]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts) < TOXIC_FROM))

    return rows.mapInArrow(keep, rows.schema)
