"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from reelrank.llm.components import connected_components
from reelrank.llm.minhash import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_all_pairs(rows, percent):
    sets = {}
    for d, t in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = WORD.findall(lowered)
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    parent = {d: d for d in sets}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {d: (len(sets[d]), top(d), top(d) == d) for d in ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefÀé漢", k=4)) for _ in range(3000)]
    texts = [None, "", "  ", "one", "One", "one two", "a b c d e", "a b c d e f"]
    for _ in range(6):  # made-up originals, each with a star and a chain of edited copies
        original = r.choices(words, k=r.randint(40, 300))
        last = original
        for n in range(40):
            copy = list(r.choice([original, last]))
            for _ in range(r.randint(0, max(1, len(copy) // 30))):
                copy[r.randrange(len(copy))] = r.choice(words)
            last = copy
            texts.append(" ".join(copy).upper() if n % 9 == 0 else "\n".join(copy))
    texts += [" ".join(r.choices(words, k=80)) for _ in range(40)]
    r.shuffle(texts)
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, component int")
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in near_duplicates(df).collect()}
    assert got == groups_by_all_pairs(rows, 85)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (200, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [*range(7, 40), 200]}}
