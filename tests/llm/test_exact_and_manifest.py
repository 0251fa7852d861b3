"""Exact duplicates and the hash-tree manifest against direct computations."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelrank.llm import merkle
from reelrank.llm.digest_runs import exact_duplicates

SPACE = str.maketrans("", "", " \t\n\x0b\f\r")


@pytest.mark.parametrize("fanout,partitions", [(2, 11), (32, 5), (3, 1)])
def test_exact_duplicates_match_a_dictionary(spark, fanout, partitions):
    r = random.Random(fanout)
    rows = [(d, r.choice(["", None, " \n", "a b", "ab", "a  b", "a b", "Ab", "é", "same text", f"own {d}"]), d % 3)
            for d in r.sample(range(-50, 1000), 400)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, row int").repartition(partitions)
    groups = {}
    for d, t, _ in rows:
        groups.setdefault((t or "").translate(SPACE), []).append((-len(t or ""), d))
    want = {(d, min(g)[1], len(g), min(g)[1] == d, sha256(bare.encode()).digest())
            for bare, g in groups.items() for _, d in g}
    assert {(*x[:4], bytes(x.digest)) for x in exact_duplicates(df, fanout).collect()} == want


def test_exact_duplicates_keep_one_of_rows_without_an_id(spark):
    df = spark.createDataFrame([(None, "x y"), (None, "xy "), (7, "x  y"), (7, "x  y"), (None, "alone")],
                               "doc_id bigint, text string").repartition(4)
    got = exact_duplicates(df).collect()
    assert sorted((x.keep_id or 0, x.group_size, x.kept) for x in got) == [
        (0, 1, True), (7, 4, False), (7, 4, False), (7, 4, False), (7, 4, True)]
    assert exact_duplicates(df.limit(0)).collect() == []


def _tree(leaves, fanout):
    """Root and, per leaf, its siblings in one text."""
    own, proofs, nodes = list(range(len(leaves))), [""] * len(leaves), leaves
    while len(nodes) > 1:
        for i, at in enumerate(own):
            first = at // fanout * fanout
            proofs[i] += "".join(x for k, x in enumerate(nodes[first:first + fanout], first) if k != at)
            own[i] = at // fanout
        nodes = [sha256("".join(nodes[k:k + fanout]).encode()).hexdigest() for k in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,block,swapping", [(2, 4, 2), (2, 2, 4), (3, 3, 9), (2, 4096, 64)])
def test_manifest_matches_a_tree_built_in_one_place(spark, fanout, block, swapping):
    r = random.Random(block)
    sizes = {None: 5, "": 1, "de": 37, "en": 64, "fr": 65, "é": 2}
    rows = [(d, g, f"text {d}") for g, n in sizes.items() for d in r.sample(range(1000), n)]
    r.shuffle(rows)
    df = (spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
          .withColumn("leaf", merkle.record_hash(["doc_id", "text"])))
    got = merkle.manifest(df, "lang", "doc_id", fanout, block, swapping).select(
        "lang", "doc_id", "subroot", "root", merkle.siblings("proof").alias("siblings"),
        merkle.folded("leaf", "proof").alias("again"), merkle.folded(F.sha2(F.lit("other"), 256), "proof").alias("other"))

    def leaf(d, t):
        return sha256("".join(f"{len(x)}:{x}" for x in (str(d), t)).encode()).hexdigest()

    trees = [(g, *_tree([leaf(d, t) for d, l, t in sorted(rows, key=lambda x: x[0]) if l == g], fanout))
             for g in [None, "", "de", "en", "fr", "é"]]
    root, above = _tree([subroot for _, subroot, _ in trees], fanout)
    want = {}
    for (g, subroot, proofs), top in zip(trees, above):
        for d, proof in zip(sorted(d for d, l, _ in rows if l == g), proofs):
            want[g, d] = (subroot, root, proof + top)
    out = got.collect()
    assert {(x.lang, x.doc_id): (x.subroot, x.root, x.siblings) for x in out} == want
    assert len(out) == len(rows) and all(x.again == root != x.other for x in out)


def test_manifest_of_odd_tables(spark):
    df = spark.createDataFrame([(None, None), (3, None), (3, None)], "doc_id bigint, lang string").withColumn(
        "leaf", merkle.record_hash(["doc_id", "lang"]))
    out = merkle.manifest(df, "lang", "doc_id").select("*", merkle.folded("leaf", "proof").alias("again")).collect()
    assert len(out) == 3 and all(x.again == x.root == x.subroot for x in out)
    (alone,) = merkle.manifest(df.filter("doc_id is null"), "lang", "doc_id").collect()
    assert alone.root == alone.leaf == sha256(b"--").hexdigest() and alone.proof == []
    assert merkle.manifest(df.limit(0), "lang", "doc_id").collect() == []
