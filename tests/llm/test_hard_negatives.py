"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank int"


def by_all_pairs(rows, every, positives, negatives):
    sound = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), y) for i, v, y, _ in rows
             if v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, vector, label in sound:
        if a % every:
            continue
        ranked = sorted((-int(vector @ v), i, y) for i, v, y in sound if i != a)
        for p, positive, _ in [x for x in ranked if x[2] == label][:positives]:
            fits = [(s, i) for s, i, y in ranked if y != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("clusters,sample,part", [(0, 4096, 1 << 18), (6, 100, 64), (200, 40, 1 << 18)])
def test_matches_all_pairs(spark, monkeypatch, clusters, sample, part):
    monkeypatch.setattr(hn, "SAMPLE", sample)
    monkeypatch.setattr(hn, "PART_ROWS", part)
    r = np.random.default_rng(clusters)
    centres = r.normal(size=(clusters, 16)) if clusters else np.zeros((1, 16))
    vectors = centres[r.integers(0, len(centres), 1500)] + r.normal(size=(1500, 16)) * (0.2 if clusters else 1)
    vectors[200:500] = vectors[200]  # one vector that many rows share
    vectors[500:510] = 0
    rows = [(int(i), [float(x) for x in np.float32(v)], int(y), 1)
            for i, v, y in zip(r.permutation(3000)[:1500], vectors, r.integers(0, 4, 1500))]
    rows += [(3000, None, 1, 1), (3020, [1.0] * 16, None, 1), (3040, [None] + [1.0] * 15, 1, 1),
             (3060, [float("nan")] * 16, 1, 1), (3080, [float("inf")] * 16, 1, 1), (3100, [1.0] * 16, 9, 1)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert {tuple(x) for x in got} == by_all_pairs(rows, 20, 5, 10)


def test_distant_leaves_are_passed_over():
    r = np.random.default_rng(1)
    centres = np.eye(8) * 2000
    vectors = np.floor(centres[r.integers(0, 8, 2000)] + r.normal(size=(2000, 8)) * 20)
    tree = hn.Tree.fit(np.arange(2000), np.zeros(2000), vectors, 1)
    leaf, reach = tree.place(vectors)
    squares = (vectors * vectors).sum(1)
    tree.measure([(k, (leaf == k).sum(), squares[leaf == k].min(), squares[leaf == k].max(),
                   reach[leaf == k].min(0), reach[leaf == k].max(0)) for k in np.unique(leaf)])
    high = np.full((8, 1), hn.ANY)
    visited = tree.visited(centres, np.full((8, 1), 3_900_000.0), high)
    assert 0 < visited.mean() < 0.3
    hits = centres @ vectors.T >= 3_900_000
    assert all(visited[a, list(tree.leaves).index(leaf[x])] for a, x in zip(*np.nonzero(hits)))


def test_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(20, [1.0], 1, 1), (20, [1.0], 1, 1), (3, [1.0], 1, 1), (3, [1.0], 1, 1), (4, [0.5], 2, 1)], SCHEMA)
    anchor = F.col("vec_id") % 20 == 0
    assert [tuple(x) for x in hn.hard_negatives(df, anchor).collect()] == [(20, 3, 1, 4, 65536, 32768)]
    assert hn.hard_negatives(df.limit(0), anchor).collect() == []
    assert hn.hard_negatives(df.filter("vec_id < 20"), anchor).collect() == []
