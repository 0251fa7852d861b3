"""A hidden Markov language model trained and applied across partitions.

A text is its lower-cased words, then one end token.  The model's latent
states emit *symbols*: the SYMBOLS commonest words each, the end token, and
ENDINGS groups of all other words by how they end.  Within a group, a word
has its add-one share of the group's training tokens, with one place for
words never seen, so the probabilities of all texts sum to one.

Training: texts are stored once as symbols, in SLICES parts.  Tasks run the
forward and backward recursions of Baum-Welch over whole texts and Spark
sums the expected counts.  The first rounds update the model after every
part, blending its counts into a running total, so states form within few
readings of the corpus; the last pass takes exact counts over all parts.
Every training text counts alike, at every size.
Scoring: the scaled forward recursion over each whole text.

Word counts live in a table that grows with the corpus.  Tasks carry the
counts of the REMEMBERED commonest words; the others are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import U64, Words, mix, owner, signed, text_chunks
from reelrank.session import work_path

STATES = 12
SYMBOLS = 1 << 14
ENDINGS = 1 << 12
REMEMBERED = 1 << 18
#: Parts of the training texts, each with its own update of the model.
SLICES = 16
#: Symbols whose recursions run side by side in a task; a longer text runs alone.
SIDE_BY_SIDE = 1 << 18
#: Tokens for each task of an update: every task adds a table of counts to sum.
TASK_TOKENS = 1 << 20
#: Tokens after which the recursions are scaled back to one; the products of
#: so few relative probabilities stay far above the smallest double.
RESCALED = 8
END = SYMBOLS + ENDINGS


@dataclass
class Vocabulary:
    """Training counts: totals, the commonest words, and the rest by ending."""

    tokens: int
    distinct: int
    ends: int             # end tokens, one per training text
    hashes: np.ndarray    # commonest words, sorted by hash
    counts: np.ndarray
    symbols: np.ndarray   # symbol of each of them
    group_size: np.ndarray  # per ending group: tokens + distinct words + 1

    def look_up(self, words: np.ndarray, ending: np.ndarray):
        """Per word: whether its count is at hand, the count, and its symbol."""
        if not len(self.hashes):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64), SYMBOLS + ending
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        have = self.hashes[at] == words
        return have, np.where(have, self.counts[at], 0), np.where(have, self.symbols[at], SYMBOLS + ending)


@dataclass
class Model:
    start: np.ndarray       # of the first token
    transitions: np.ndarray
    emissions: np.ndarray   # symbol by state


def _words(data, offsets):
    """Word hashes, their ending groups, and each text's first word."""
    words = Words(data, offsets)
    last, before, third = (words.data[np.maximum(words.end - k, words.start)].astype(U64) for k in (1, 2, 3))
    ending = mix(last | before << U64(8) | third << U64(16)) % U64(ENDINGS)
    return words.codes(lower=True), ending.astype(np.int64), words.first


def _count(batches):
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(1)):
            words, ending, _ = _words(data, offsets)
            distinct, example, count = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(distinct)), pa.array(ending[example].astype(np.int32)), pa.array(count)],
                names=["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Word hash, ending group and count ``n`` over all of ``texts``."""
    return (texts.select("doc_id", "text").mapInArrow(_count, "word bigint, ending int, n bigint")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # words by classes of like frequency; the classes that fit are taken whole
    frequency = F.floor(F.log2("n") * 8)
    taken, least = 0, None
    for r in sorted(counts.groupBy(frequency.alias("f")).agg(F.count("*").alias("v")).collect(), reverse=True):
        taken += r.v
        if taken > REMEMBERED:
            break
        least = r.f
    common = counts.filter(F.lit(False) if least is None else frequency >= least).toArrow()
    common = common.sort_by([("n", "descending"), ("word", "ascending")])
    words = common.column("word").to_numpy().view(U64)
    ending, n = common.column("ending").to_numpy().astype(np.int64), common.column("n").to_numpy()
    symbols = np.where(np.arange(len(words)) < SYMBOLS, np.arange(len(words)), SYMBOLS + ending)
    groups = np.ones(ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        groups[r.ending] += r.n + r.v
    np.subtract.at(groups, ending[:SYMBOLS], n[:SYMBOLS] + 1)
    order = np.argsort(words)
    return Vocabulary(total[0] + n_texts, total[1] + (n_texts > 0), n_texts, words[order], n[order], symbols[order], groups)


def _with_ends(symbols: np.ndarray, first: np.ndarray):
    """Put the end token after each text's symbols."""
    texts = len(first) - 1
    out = np.full(len(symbols) + texts, END, np.int32)
    out[np.arange(len(symbols)) + owner(first)] = symbols
    return out, first + np.arange(texts + 1)


def _side_by_side(first: np.ndarray):
    """Texts from the longest down: their order, first tokens, and how many have a token ``t``."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    return order, first[:-1][order], running


def _relative(emissions: np.ndarray):
    """Each symbol's emissions as shares of its greatest one, and that one."""
    greatest = emissions.max(axis=1)
    return emissions / greatest[:, None], greatest


def expected_counts(model: Model, tokens: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Expected uses of each start, transition and emission over whole texts."""
    _, begin, running = _side_by_side(first)
    # rows by place in the text, so that each step works on neighbouring rows
    row = np.append(0, np.cumsum(running))
    place = np.repeat(np.arange(len(running)), running)
    tokens = tokens[begin[np.arange(row[-1]) - row[place]] + place].astype(np.intp)
    steps = [slice(a, b) for a, b in zip(row[:-1], row[1:])]
    states = len(model.start)
    ones = np.ones(states)
    emitted = _relative(model.emissions)[0].take(tokens, axis=0)
    weights, scale = np.empty_like(emitted), {}
    for t, n in enumerate(running):
        now = weights[steps[t]]
        now[:] = weights[steps[t - 1]][:n] @ model.transitions if t else model.start
        now *= emitted[steps[t]]
        if t % RESCALED == 0:
            scale[t] = 1 / (now @ ones)[:, None]
            now *= scale[t]
    transitions = np.zeros((states, states))
    back, begun = np.empty((len(begin), states)), 0
    for t in range(len(running) - 1, -1, -1):
        n, now, ahead = running[t], weights[steps[t]], emitted[steps[t]]
        back[begun:n] = 1 / (now[begun:] @ ones)[:, None]  # texts that end here
        begun = n
        now *= back[:n]
        if t:
            ahead *= back[:n]
            if t in scale:
                ahead *= scale[t]
            transitions += weights[steps[t - 1]][:n].T @ ahead
            back[:n] = ahead @ model.transitions.T
    emissions = np.stack([np.bincount(tokens, weights[:, k], len(model.emissions)) for k in range(states)], 1)
    return [weights[:len(begin)].sum(axis=0), transitions * model.transitions, emissions]


def _estimate(totals: list[np.ndarray], spread: np.ndarray) -> Model:
    """Most likely parameters, smoothed towards the symbols' overall shares."""
    start, transitions, emissions = totals
    emissions = emissions + 50 * spread[:, None]
    return Model((start + 0.1) / (start + 0.1).sum(),
                 (transitions + 0.1) / (transitions + 0.1).sum(axis=1, keepdims=True),
                 emissions / emissions.sum(axis=0))


def _as_symbols(vocabulary: Vocabulary):
    """A mapInArrow function from (part, text) to (part, size, symbols)."""

    def encode(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                words, ending, first = _words(data, offsets)
                tokens, first = _with_ends(vocabulary.look_up(words, ending)[2], first)
                raw = tokens.astype("<u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(first)),
                     pa.array([raw[2 * a:2 * b] for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    names=["part", "size", "symbols"])

    return encode


def _summed_counts(encoded: DataFrame, model: Model) -> list[np.ndarray]:
    """Expected counts over all texts of ``encoded`` (size, symbols), summed by Spark."""

    def expect(batches):
        totals = np.zeros((1 + STATES + END + 1, STATES))
        for batch in batches:
            batch = batch.sort_by("size")  # a task may read several files, each in order
            ends = np.cumsum(batch.column(0).to_numpy())
            lo = 0
            while lo < len(batch):
                before = ends[lo - 1] if lo else 0
                hi = max(lo + 1, int(np.searchsorted(ends, before + SIDE_BY_SIDE, "right")))
                tokens = np.frombuffer(b"".join(batch.column(1).slice(lo, hi - lo).to_pylist()), "<u2").astype(np.int32)
                start, transitions, emissions = expected_counts(model, tokens, np.append(0, ends[lo:hi] - before))
                totals[0] += start
                totals[1:1 + STATES] += transitions
                totals[1 + STATES:] += emissions
                lo = hi
        some = np.flatnonzero(totals.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(totals[some, k]) for k in range(STATES))],
                                         names=["row", *columns])

    columns = [f"s{k}" for k in range(STATES)]
    # one row per symbol and state: a fixed number
    summed = (encoded.select("size", "symbols")
              .mapInArrow(expect, "row bigint, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
    rows = np.zeros((1 + STATES + END + 1, STATES))
    rows[summed.column("row").to_numpy()] = np.stack([summed.column(c).to_numpy() for c in columns], 1)
    return [rows[0], rows[1:1 + STATES], rows[1 + STATES:]]


def train(texts: DataFrame, rounds: int = 2) -> tuple[Model, Vocabulary, DataFrame]:
    """Fit on all of ``texts`` (doc_id, text).  Also returns the word counts' table.

    ``rounds``: readings of the corpus with an update after every part,
    before the last pass.
    """
    spark = texts.sparkSession
    path = work_path(spark, "language-model")
    texts = texts.select("doc_id", "text")
    count_words(texts).write.parquet(f"{path}/word-counts")
    counts = spark.read.parquet(f"{path}/word-counts")
    n_texts = texts.count()
    vocabulary = _vocabulary(counts, n_texts)
    spread = np.zeros(END + 1)
    np.add.at(spread, vocabulary.symbols, vocabulary.counts)
    spread[SYMBOLS:END] = vocabulary.group_size
    spread[END] = n_texts + 1
    spread[:SYMBOLS] += 1e-3
    spread /= spread.sum()

    # sorted by part, a pass over one part skips the pages of others; texts
    # of like length run side by side
    (texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("part"), "text")
     .mapInArrow(_as_symbols(vocabulary), "part int, size bigint, symbols binary")
     .sortWithinPartitions("part", "size").write.parquet(f"{path}/symbols"))
    encoded = spark.read.parquet(f"{path}/symbols")

    emissions = spread[:, None] * np.random.default_rng(3).gamma(1.0, 1.0, (END + 1, STATES)) + 1e-12
    model = Model(np.full(STATES, 1 / STATES), 0.9 * np.eye(STATES) + 0.1 / STATES, emissions / emissions.sum(axis=0))
    running = None
    # a part is small beside the corpus: a task per file would mostly start and add up
    tasks = vocabulary.tokens // SLICES // TASK_TOKENS + 1
    for step in range(rounds * SLICES):
        part = _summed_counts(encoded.filter(F.col("part") == step % SLICES).coalesce(tasks), model)
        share = (step + 1) ** -0.6
        running = [share * SLICES * new + (1 - share) * old for new, old in zip(part, running or part)]
        model = _estimate(running, spread)
    return _estimate(_summed_counts(encoded, model), spread), vocabulary, counts


def log_likelihoods(model: Model, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol sequence, by the scaled forward recursion."""
    order, begin, running = _side_by_side(first)
    emissions, greatest = _relative(model.emissions)
    greatest, ones = np.log10(greatest), np.ones(len(model.start))
    total = np.zeros(len(order))
    now = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(running):
        if t:
            total[n:len(now)] += np.log10(now[n:] @ ones)  # texts that have ended
            now = now[:n] @ model.transitions
        symbols = tokens[begin[:n] + t]
        now *= emissions.take(symbols, axis=0)
        total[:n] += greatest[symbols]
        if t % RESCALED == 0:
            scale = now @ ones
            now /= scale[:, None]
            total[:n] += np.log10(scale)
    total[:len(now)] += np.log10(now @ ones)
    out = np.empty(len(order))
    out[order] = total
    return out


_PARTS = "doc_id bigint, word bigint, n_tokens bigint, known bigint, seen double, score double"


def _part(ids, word, **sums) -> pa.RecordBatch:
    columns = [pa.array(sums[k]) if k in sums else pa.nulls(len(ids), kind) for k, kind in (
        ("n_tokens", pa.int64()), ("known", pa.int64()), ("seen", pa.float64()), ("score", pa.float64()))]
    return pa.RecordBatch.from_arrays([ids, pa.array(signed(word)), *columns],
                                      names=["doc_id", "word", "n_tokens", "known", "seen", "score"])


def score(texts: DataFrame, model: Model, vocabulary: Vocabulary, counts: DataFrame) -> DataFrame:
    """The log10 probability of every text, by the model and by word counts alone.

    ``texts`` needs doc_id and text; other columns are ignored.  A null text
    is empty and has only its end token; rows that share an id are summed.
    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score
    (add-one word frequencies) and score.
    """
    ends = vocabulary.ends

    def run(batches):
        group = np.log10(vocabulary.group_size)
        for batch in batches:
            encoded, sums, ids = [], [], batch.column(0)
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                words, ending, first = _words(data, offsets)
                have, count, symbol = vocabulary.look_up(words, ending)
                text = owner(first)
                seen = np.log10(count + 1.0)
                grouped = symbol >= SYMBOLS
                within = np.where(grouped, seen - group[np.where(grouped, symbol - SYMBOLS, 0)], 0.0)
                encoded.append(_with_ends(symbol, first))
                sums.append([np.bincount(text, w, hi - lo) for w in (have, seen, within)])
                # the other words' counts are joined; each has a row
                yield _part(ids.slice(lo, hi - lo).take(pa.array(text[~have])), words[~have])
            if encoded:
                sizes = np.concatenate([np.diff(first) for _, first in encoded])
                known, seen, within = np.concatenate(sums, axis=1)
                likelihood = log_likelihoods(model, np.concatenate([t for t, _ in encoded]),
                                             np.append(0, np.cumsum(sizes)))
                # a row per text; its number in place of a word spreads these rows
                yield _part(ids, mix(np.arange(len(ids)).astype(U64)), n_tokens=sizes,
                            known=known.astype(np.int64) + (ends > 0), seen=seen + np.log10(ends + 1),
                            score=likelihood + within)

    parts = texts.select("doc_id", "text").mapInArrow(run, _PARTS)
    counted = F.when(F.col("n_tokens").isNull(), F.col("n"))
    rare = F.coalesce(F.sum(F.log10(counted + 1)), F.lit(0.0))
    n_tokens = F.sum("n_tokens")
    return (parts.join(counts.select("word", "n"), "word", "left").groupBy("doc_id")
            .agg(n_tokens.alias("n_tokens"), (F.sum("known") + F.count(counted)).alias("n_known"),
                 (F.sum("seen") + rare - n_tokens * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1)))
                 .alias("base_score"), (F.sum("score") + rare).alias("score")))
