"""Substring removal against a direct search over every window."""

import random
import re
from collections import defaultdict

import pytest

from reelrank.llm.recompression import remove_repeated_passages
from reelrank.llm.suffix_ranks import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int) -> list[tuple]:
    """Invented texts: shared passages at odd places, copies, runs, odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé漢", k=r.randint(1, 6))) for _ in range(60)]

    def prose(n):
        return r.choice([" ", "\n", "  "]).join(r.choices(words, k=n))

    shared = [prose(r.randint(15, 60)) for _ in range(6)]
    texts = [None, "", " \n", "a", prose(400), "x " * 200, "x " * 150, "ab" * 300, prose(3000)]
    for _ in range(60):
        parts = [prose(r.randint(0, 40))]
        for _ in range(r.randint(0, 3)):
            parts += [r.choice(shared), prose(r.randint(0, 30))]
        texts.append(" ".join(parts))
    texts += [texts[10], texts[20], texts[10]]
    edited = texts[4].split(" ")
    for k in range(0, len(edited), 37):
        edited[k] = "edited"
    texts.append(" ".join(edited))
    r.shuffle(texts)
    return [(i * 3 - 20, t) for i, t in enumerate(texts)]


def mark(sequences: dict, width: int, elsewhere) -> dict:
    places = defaultdict(list)
    for d, s in sequences.items():
        for p in range(len(s) - width + 1):
            places[tuple(s[p:p + width])].append((d, p))
    gone = {d: [False] * len(s) for d, s in sequences.items()}
    for found in places.values():
        for d, p in found:
            if elsewhere(d, found):
                gone[d][p:p + width] = [True] * width
    return gone


@pytest.mark.parametrize("seed,width", [(1, 40), (2, 40), (3, 64)])
def test_strings_match_direct_search(spark, seed, width):
    rows = made_up_texts(seed)
    texts = {d: (t or "").encode() for d, t in rows}
    gone = mark(texts, width, lambda d, found: len(found) > 1)
    want = {}
    for d, t in texts.items():
        kept = bytes(b for b, g in zip(t, gone[d]) if not g)
        spans = sum(g and (k == 0 or not gone[d][k - 1]) for k, g in enumerate(gone[d]))
        want[d] = (kept, len(t), sum(gone[d]), spans)
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, runs string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in remove_repeated_strings(df, width).collect()}
    assert sum(w[2] for w in want.values()) > 0
    assert got == want


@pytest.mark.parametrize("seed,width", [(1, 8), (2, 12), (3, 20)])
def test_passages_match_direct_search(spark, seed, width):
    rows = made_up_texts(seed)
    words = {d: WORD.findall(t or "") for d, t in rows}
    gone = mark(words, width, lambda d, found: min(found)[0] < d)
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, start string")
    got = {r.doc_id: r for r in remove_repeated_passages(df, width).collect()}
    assert sum(map(sum, gone.values())) > 0
    assert set(got) == set(words)
    for d, t in rows:
        kept = " ".join(w for w, g in zip(words[d], gone[d]) if not g)
        assert (got[d].kept_words, got[d].n_words, got[d].n_removed) == (kept, len(words[d]), sum(gone[d]))
        assert got[d].kept == (kept if any(gone[d]) else t)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_strings(empty).collect() == []
    assert remove_repeated_passages(empty).collect() == []
