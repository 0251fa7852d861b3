"""Hard negatives: for an anchor and a positive, the nearest rows of other labels.

A two-level tree with several split points per node divides the vectors: each
row goes to the nearest split point, then to the nearest one below it.  For
every leaf the tree stores the range of distances to each split point beside
and above it.  A search for scores in a window is a search for vectors in a
ring around the anchor; a leaf whose range misses the ring from any split
point is passed over.  The leaves that are left are searched exactly.

The split points come from a bounded sample, the ranges from all rows.  The
sample also starts each search: its own best rows narrow the ring.

In a search, Spark brings each leaf's rows and then the anchors that visit it
to one task, in that order.  A leaf is cut into parts of bounded size, and
anchors stream past, so memory depends on neither number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Split points of a node, and rows that they are chosen from (about so many).
WAYS = 8
SAMPLE = 4096
#: Rows of a leaf that are searched at once, and scores held at once.
PART_ROWS = 1 << 18
SCORES = 1 << 22
WINDOWS = "array<struct<partner: bigint, partner_score: bigint, low: bigint, high: bigint>>"
ANY = 1 << 60


def _whole(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, short ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths(), np.int64)
    values = np.floor(column.flatten().to_numpy(False).astype(np.float64) * scale)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _split_points(vectors: np.ndarray) -> np.ndarray:
    """Up to WAYS different vectors, each as far as possible from those before."""
    chosen = [0]
    nearest = _distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < WAYS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


@dataclass
class Tree:
    """Split points, the sample, and what is known of each leaf (see ``measure``)."""

    scale: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    points: list[np.ndarray]

    @classmethod
    def fit(cls, ids, labels, vectors, scale) -> Tree:
        top = _split_points(vectors)
        branch = _distances(vectors, top).argmin(1)
        return cls(scale, ids, labels, vectors, [top, *(_split_points(vectors[branch == k]) for k in range(len(top)))])

    def place(self, vectors: np.ndarray):
        """Each vector's leaf, and its distances to the split points above and beside it."""
        reach = np.zeros((len(vectors), 2 * WAYS))
        above = _distances(vectors, self.points[0])
        reach[:, :above.shape[1]] = above
        branch = above.argmin(1)
        leaf = branch * WAYS
        for k in np.unique(branch):
            mine = branch == k
            beside = _distances(vectors[mine], self.points[1 + k])
            reach[mine, WAYS:WAYS + beside.shape[1]] = beside
            leaf[mine] += beside.argmin(1)
        return leaf, reach

    def measure(self, leaves: list) -> None:
        """Take in (leaf, rows, least and greatest squared length, least and greatest distances)."""
        self.leaves = np.array([x[0] for x in leaves])
        self.parts = np.array([-(-x[1] // PART_ROWS) for x in leaves])
        self.squares = np.array([x[2:4] for x in leaves])
        self.near = np.array([x[4] for x in leaves])
        self.far = np.array([x[5] for x in leaves])

    def narrow(self, ids, labels, vectors, low, high, same: bool, count: int) -> np.ndarray:
        """Raise the windows' low ends to the score of the sample's ``count``-th best row in them."""
        fits = (labels[:, None] == self.labels) == same
        fits &= ids[:, None] != self.ids
        scores = vectors @ self.vectors.T
        low = low.copy()
        for w in range(low.shape[1]):
            inside = np.where(fits & (scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, -np.inf)
            if inside.shape[1] >= count:
                best = np.partition(inside, -count, axis=1)[:, -count]
                low[:, w] = np.maximum(low[:, w], best)
        return low

    def visited(self, vectors, low, high) -> np.ndarray:
        """Which leaves (columns) may hold a score within any window of each vector."""
        own = (vectors * vectors).sum(1)[:, None, None]
        outer = np.sqrt(np.maximum(own + self.squares[:, 1] - 2 * low[..., None], 0))
        inner = np.sqrt(np.maximum(own + self.squares[:, 0] - 2 * high[..., None], 0))
        slack = 1e-6 * (1 + outer)
        above = _distances(vectors, self.points[0])
        open_ = np.broadcast_to((low <= high)[..., None], outer.shape).copy()
        beside = {k: _distances(vectors, self.points[1 + k]) for k in set(self.leaves // WAYS)}
        for j, leaf in enumerate(self.leaves):
            to_points = np.hstack([above, beside[leaf // WAYS]])
            at = np.append(np.arange(above.shape[1]), WAYS + np.arange(to_points.shape[1] - above.shape[1]))
            near, far = self.near[j, at], self.far[j, at]
            for w in range(low.shape[1]):
                wide, thin = (outer + slack)[:, w, j, None], (inner - slack)[:, w, j, None]
                meets = (near <= to_points + wide) & (far >= to_points - wide) & (far >= thin - to_points)
                open_[:, w, j] &= meets.all(1)
        return open_.any(1)


def _windows(column: pa.Array):
    """Partner, its score, low and high of each row's windows; absent ones are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    counts = np.asarray(column.value_lengths(), np.int64)
    there = np.arange(max(1, counts.max(initial=0))) < counts[:, None]
    flat = column.flatten()
    out = []
    for k, absent in enumerate((0, 0, 1, 0)):
        table = np.full(there.shape, absent, np.int64)
        table[there] = flat.field(k).to_numpy(False)
        out.append(table)
    return out


def _router(tree: Tree, size: int, same: bool, count: int):
    """Send each anchor to every part of each leaf it must visit."""

    def route(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                few = batch.slice(at, 256)
                vectors = _whole(few.column(2), size, tree.scale)
                partner, score, low, high = _windows(few.column(3))
                low = tree.narrow(few.column(0).to_numpy(), few.column(1).to_numpy(), vectors,
                                  low.astype(float), high, same, count).astype(np.int64)
                row, leaf = np.nonzero(tree.visited(vectors, low, high))
                times = tree.parts[leaf]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, leaf = np.repeat(row, times), np.repeat(tree.leaves[leaf], times)
                width = low.shape[1]
                windows = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(row) + 1) * width, pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x[row].ravel()) for x in (partner, score, low, high)],
                                               ["partner", "partner_score", "low", "high"]))
                sent = few.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf, pa.int32()), pa.array(part, pa.int32()), *sent.columns[:3], windows],
                    names=["leaf", "part", "vec_id", "label", "embedding", "windows"])

    return route


def _best(anchor: np.ndarray, score: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """The places of each anchor's ``count`` greatest scores, ties by the smaller id."""
    order = np.lexsort((other, -score, anchor))
    ranked = anchor[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < count]


def _searcher(size: int, scale: int, same: bool, count: int):
    """Search a leaf's rows for the anchors that follow them."""

    def search(batches):
        key, pending, block = None, [], None
        for batch in batches:
            place = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy()
            asks = np.asarray(batch.column(5).is_valid())
            cuts = np.flatnonzero((np.diff(place) != 0) | np.diff(asks)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
                if lo == hi:
                    continue
                run = batch.slice(lo, hi - lo)
                if place[lo] != key:
                    key, pending, block = place[lo], [], None
                if not asks[lo]:
                    pending.append(run.select([2, 3, 4]))
                    continue
                if not pending and block is None:
                    continue
                if block is None:
                    rows = pa.Table.from_batches(pending)
                    ids, once = np.unique(rows.column(0).to_numpy(), return_index=True)
                    block = ids, rows.column(1).to_numpy()[once], _whole(rows.column(2), size, scale)[once]
                    pending = []
                yield from _matches(run, *block)

    def _matches(run, ids, labels, vectors):
        step = max(1, SCORES // len(ids))
        for at in range(0, len(run), step):
            few = run.slice(at, step)
            own, own_label = few.column(2).to_numpy(), few.column(3).to_numpy()
            partner, partner_score, low, high = _windows(few.column(5))
            scores = _whole(few.column(4), size, scale) @ vectors.T
            fits = ((own_label[:, None] == labels) == same) & (own[:, None] != ids)
            for w in range(low.shape[1]):
                row, col = np.nonzero(fits & (scores >= low[:, w, None]) & (scores <= high[:, w, None]))
                found = scores[row, col]
                top = _best(row, found, ids[col], count)
                row = row[top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (own[row], partner[row, w], partner_score[row, w], ids[col[top]],
                                           found[top].astype(np.int64))],
                    names=["anchor_id", "partner", "partner_score", "other", "score"])

    return search


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    ``rows`` needs vec_id, embedding (array of float or double) and label;
    other columns serve only ``anchor``, the condition that makes a row an
    anchor.  Rows with a null id, label, vector or component, or one that is
    not finite, take no part.  Components become floor(scale * x); a score is
    the inner product, exact below 2^53.  Higher scores come first, ties by
    the smaller vec_id; short vectors count as filled up with zeros.  A
    repeated vec_id counts once, by its best score, and never for itself.

    An anchor's positives are its best rows of the same label, its negatives
    the best others with a score between ``low_percent`` and ``high_percent``
    of the positive's.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       "embedding", anchor.alias("anchor")).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    kind = rows.schema["embedding"].dataType.simpleString()
    n, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    if not n:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    share = min(1.0, SAMPLE / n)
    sample = rows.filter((F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20))).toArrow()
    if not len(sample):
        sample = rows.limit(1).toArrow()
    tree = Tree.fit(sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _whole(sample["embedding"], size, scale), scale)

    def place(batches):
        for batch in batches:
            vectors = _whole(batch.column(2), size, scale)
            leaf, reach = tree.place(vectors)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(leaf) + 1) * 2 * WAYS, pa.int32()), pa.array(reach.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int32()), *batch.columns[:3],
                                              pa.array((vectors * vectors).sum(1)), flat],
                                             names=["leaf", "vec_id", "label", "embedding", "square", "reach"])

    placed = rows.select("vec_id", "label", "embedding").mapInArrow(
        place, f"leaf int, vec_id long, label long, embedding {kind}, square double, reach array<double>")
    ends = [f(F.col("reach")[k]) for f in (F.min, F.max) for k in range(2 * WAYS)]
    tree.measure(placed.groupBy("leaf").agg(
        F.count("*"), F.min("square"), F.max("square"), F.array(*ends[:2 * WAYS]), F.array(*ends[2 * WAYS:])).collect())
    parts = F.create_map(*[F.lit(int(x)) for pair in zip(tree.leaves, tree.parts) for x in pair])
    stored = placed.select("leaf", F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf")]).cast("int").alias("part"),
                           "vec_id", "label", "embedding", F.lit(None).cast(WINDOWS).alias("windows"))

    def searched(anchors: DataFrame, same: bool, count: int) -> DataFrame:
        sent = anchors.mapInArrow(_router(tree, size, same, count),
                                  f"leaf int, part int, vec_id long, label long, embedding {kind}, windows {WINDOWS}")
        found = (stored.unionByName(sent).repartition("leaf", "part")
                 .sortWithinPartitions("leaf", "part", F.col("windows").isNotNull())
                 .mapInArrow(_searcher(size, scale, same, count),
                             "anchor_id long, partner long, partner_score long, other long, score long"))
        once = found.groupBy("anchor_id", "partner", "other").agg(F.max("partner_score").alias("partner_score"),
                                                                  F.max("score").alias("score"))
        order = Window.partitionBy("anchor_id", "partner").orderBy(F.desc("score"), "other")
        return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    anchors = rows.filter("anchor").select("vec_id", "label", "embedding")
    whole = F.expr(f"cast(array(struct(0, 0, {-ANY}, {ANY})) as {WINDOWS})")
    score = F.col("score")
    window = F.struct(F.col("other").alias("partner"), score.alias("partner_score"),
                      F.expr(f"-((-{low_percent} * score - pmod(-{low_percent} * score, 100)) div 100)").alias("low"),
                      F.expr(f"({high_percent} * score - pmod({high_percent} * score, 100)) div 100").alias("high"))
    asked = (searched(anchors.withColumn("windows", whole), True, positives)
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).cast(WINDOWS).alias("windows")))
    return (searched(anchors.join(asked, "vec_id"), False, negatives)
            .select("anchor_id", F.col("partner").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
                    F.col("partner_score").alias("positive_score"), F.col("score").alias("negative_score")))
