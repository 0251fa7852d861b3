"""The other text operators on small made-up rows, odd ones included."""

import os
import random
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import fingerprints, hidden_markov, jobs, toxicity
from reelrank.llm.decontamination import find_leaks
from reelrank.llm.license_scan import scan_licenses
from reelrank.llm.packing import pack_texts, plan_patterns
from reelrank.llm.url_rules import judge_urls
from tests.compare import differences

ODD = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, "word", 0), (5, "x y " * 40_000, 0), (6, "same text", 0),
       (7, "same text", 0)]
TEXTS = "doc_id bigint, text string, score int"


def test_packing_keeps_every_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    r = random.Random(4)
    rows = ODD + [(100 + k, "".join(r.choices([" ", "  ", "\n", "é", "the", "n't", "12", "\u2003", "!"], k=r.randint(1, 900))),
                   0) for k in range(60)]
    pieces = pack_texts(spark.createDataFrame(rows, TEXTS), os.path.join(folder, "byte_bpe_50k.tiktoken"), 256).collect()
    tokens = {d: reference.encode(t or "", add_special_tokens=False).ids + [2] for d, t, _ in rows}
    sequences = {}
    for p in pieces:
        ids = np.array(tokens[p.doc_id][p.start:p.start + p.length], "<u4")
        assert (len(ids), zlib.crc32(ids.tobytes())) == (p.length, p.ids_crc32)
        assert p.piece == 0 or p.length == 256
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, tokens.values()))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    full = sum(p.length for p in pieces) / 256
    assert len(sequences) <= full * 1.02 + 1


@pytest.mark.parametrize("counts,best", [({6: 2, 4: 2}, 2), ({7: 1, 3: 1, 2: 1, 1: 1}, 2), ({10: 3}, 3), ({}, 0),
                                         ({5: 3}, 2), ({1: 25}, 3)])
def test_small_packings_are_optimal(counts, best):
    assert sum(times for _, times in plan_patterns(counts, 10)) == best


def test_toxicity_learns_words_and_keeps_odd_rows(spark):
    r = random.Random(2)
    words = ["w" + "".join(r.choices("abcdefg", k=3)) for _ in range(200)]
    # made-up insults stand for real ones
    rows = [(k, " ".join(r.choices(words, k=40) + (["zorgface"] if k % 4 == 0 else [])), k % 4 == 0) for k in range(600)]
    df = spark.createDataFrame([(d, t, int(y)) for d, t, y in rows], "doc_id bigint, text string, label int")
    model = toxicity.train(df.drop("label"), df.filter("doc_id < 400"))
    scores = {x.doc_id: x.score for x in toxicity.score(df, model).collect()}
    assert all((scores[d] >= 0.7) == y for d, _, y in rows if d >= 400)
    odd = spark.createDataFrame(ODD, TEXTS)
    assert toxicity.score(odd, model).count() == len(ODD) == toxicity.without_toxic(odd, model).count()
    untrained = toxicity.train(df.drop("label"), df.filter("doc_id < 0"))
    assert {x.score for x in toxicity.score(odd, untrained).collect()} == {0.5}


def test_language_model_beats_word_counts_on_unseen_texts(spark):
    r = random.Random(3)
    tongues = [["".join(r.choices(letters, k=3)) for _ in range(80)] for letters in ("abcde", "vwxyz")]
    rows = [(k, " ".join(r.choices(tongues[k % 2], k=60)), 0) for k in range(400)]
    texts = spark.createDataFrame(rows + [(1000 + d, t, s) for d, t, s in ODD], TEXTS)
    model, vocabulary, counts = hidden_markov.train(texts.filter("doc_id < 300"))
    got = {x.doc_id: x for x in hidden_markov.score(texts, model, vocabulary, counts).collect()}
    assert all(got[k].score > got[k].base_score + 5 for k in range(300, 400))
    assert vocabulary.tokens == 300 * 61 and got[5].n_tokens == got[5].n_known == 61
    assert got[1001].n_tokens == 1 and got[1001].score == got[1002].score < 0
    n, v = vocabulary.tokens, vocabulary.distinct
    assert got[1004].base_score == pytest.approx(np.log10(1 / (n + v + 1)) + np.log10(301 / (n + v + 1)))


def test_language_model_updates_take_tasks_by_tokens(spark):
    """Not a task for each file of the stored texts."""
    texts = spark.createDataFrame([(k, "some made up words", 0) for k in range(240)], TEXTS).repartition(12)
    context, size = spark.sparkContext, spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    context.setJobGroup("language-model-updates", "")
    try:
        hidden_markov.train(texts, rounds=1)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("language-model-updates") for s in tracker.getJobInfo(j).stageIds}
    wide = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numTasks >= 12]
    assert 0 < len(wide) < hidden_markov.SLICES


def test_forward_recursion_is_exact():
    """Against the sum over all state paths."""
    rng = np.random.default_rng(1)
    rows = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    emissions = rows(2, 4).T
    model = hidden_markov.Model(rows(2), rows(2, 2), emissions)
    tokens = np.array([0, 3, 1, 2])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * emissions[tokens[0], path[0]]
        for k in range(1, 4):
            p *= model.transitions[path[k - 1], path[k]] * emissions[tokens[k], path[k]]
        total += p
    assert hidden_markov.log_likelihoods(model, tokens, np.array([0, 4]))[0] == pytest.approx(np.log10(total))


def test_expected_counts_are_exact():
    """Against every state path of texts of several lengths, weighted by its probability."""
    rng = np.random.default_rng(2)
    rows = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = hidden_markov.Model(rows(3), rows(3, 3), rows(3, 5).T)
    texts = [[4], [0, 3, 1, 4], [2, 2, 4], [1, 0, 3, 3, 4], [4]]
    start, transitions, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        paths = list(np.ndindex(*[3] * len(text)))
        weight = np.array([model.start[p[0]] * np.prod([model.transitions[a, b] for a, b in zip(p, p[1:])])
                           * np.prod([model.emissions[w, k] for w, k in zip(text, p)]) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            start[path[0]] += share
            np.add.at(transitions, (path[:-1], path[1:]), share)
            np.add.at(emissions, (text, path), share)
    first = np.append(0, np.cumsum([len(t) for t in texts]))
    got = hidden_markov.expected_counts(model, np.concatenate(texts), first)
    for mine, exact in zip(got, (start, transitions, emissions)):
        assert np.allclose(mine, exact)


def test_leaks_with_other_numbers_and_names(spark):
    item = "A train leaves Boston at 9 and drives 60 miles per hour; when does Anna see it arrive in Boston again?"
    changed = item.replace("Boston", "Madrid").replace("60", "85").replace("Anna", "Peter")
    mixed = changed.replace("Madrid again", "Lisbon again")
    rows = [(1, f"Before that. {item} After."), (2, f"Made up prose.\n{changed}"), (3, f"Made up prose.\n{mixed}"),
            (4, None), (5, ""), (6, "A train leaves the station with nobody on it and that is all there is to say.")]
    texts = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(texts, benchmark).collect()}
    assert found == {(1, 7), (2, 7)}
    assert find_leaks(texts, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("item,changes", [
    ("Josh buys a house for $80,000 and then puts in $50,000 in repairs. This raised the price of the house so "
     "that the first $80,000 became more. How much profit did he make?", {"80,000": "75,500", "50,000": "42,250"}),
    ("Josh buys a house for $80,000 and then puts in $50,000 in repairs. This raised the price of the house so "
     "that the first $80,000 became more. How much profit did he make?", {"80,000": "950", "50,000": "700"}),
    ("Anna picks 5 red apples from the tree. Anna gives 3 away. How many are left?",
     {"Anna": "Peter"}),
    ("A bus goes from Rome to the coast in 3 hours. How long does the way back to Rome take at half the speed?",
     {"Rome": "New York City"}),
    ("A baker sells 20 loaves every morning before noon, takes a rest with his two old dogs and bakes 12 more for "
     "the evening guests from town.", {"takes": "then takes", "bakes": "slowly bakes"})])
def test_leaks_in_reworded_questions(spark, item, changes):
    changed = item
    for old, new in changes.items():
        changed = changed.replace(old, new)
    texts = spark.createDataFrame([(1, f"Made up prose. {changed} More of it."), (2, item.lower())],
                                  "doc_id bigint, text string")
    found = find_leaks(texts, spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_an_answer_is_no_leak_of_its_question(spark):
    texts = spark.createDataFrame([(1, "We know that. Paris is the capital of France.")], "doc_id bigint, text string")
    item = spark.createDataFrame([(7, "What is the capital of France?")], "item_id bigint, text string")
    assert find_leaks(texts, item).count() == 0


def test_url_verdicts_match_sql(spark, small_dir):
    rows = [(1, None), (2, "no scheme"), (3, "http://NET/es/x"), (4, "x://a.net?/es/"), (5, "http://a.b/http://x.net/es/"),
            (6, "http://notexample.com/en/"), (7, "http://www.EXAMPLE.com/en/#a"), (7, "http://w.example.com/en"),
            (8, "http://x.com/" + "long" * 5000), (9, "http://é.net/fr/ü?q"), (10, "http://com")]
    pages = spark.createDataFrame([(p, u, "r") for p, u in rows], "page_id bigint, url string, rule string")
    con = duckdb.connect()
    con.sql("CREATE TABLE pages (page_id BIGINT, url VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", rows)
    assert differences(judge_urls(pages, jobs.URL_RULES).collect(), con.sql(jobs.URL_VERDICTS_SQL).fetchall()) == []
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{small_dir}/pages.parquet'")
    got = jobs.page_url_verdicts(spark, small_dir).collect()
    assert differences(got, con.sql(jobs.URL_VERDICTS_SQL).fetchall()) == []


def test_fingerprints_ignore_order_and_see_edits(spark):
    texts = [(1, "one two.\nthree four."), (2, "three four.\none two."), (3, "other words here"), (4, "")]
    df = fingerprints.with_fingerprint(spark.createDataFrame(texts, "doc_id bigint, text string"), "text", "f")
    prints = {r.doc_id: list(r.f) for r in df.collect()}
    exact = fingerprints.EXACT_LANES
    assert prints[1][:exact] == prints[2][:exact] != prints[3][:exact]


@pytest.mark.parametrize("letters", ["".join(map(chr, range(0x4E00, 0x4F00))), "".join(map(chr, range(0x3041, 0x3097))),
                                     "абвгдежзийклмнопрстуфхцчшщыьэюя    ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ    "])
def test_fingerprints_see_edits_in_any_script(spark, letters):
    r = random.Random(8)
    text, other = ("".join(r.choices(letters, k=1500)) for _ in range(2))
    rows = spark.createDataFrame([(text, text[:1000] + other[:500], other)], "a string, b string, c string")
    for name in "abc":
        rows = fingerprints.with_fingerprint(rows, name, f"print_{name}")
    edited, unlike = rows.select(fingerprints.likeness(rows.print_a, rows.print_b),
                                 fingerprints.likeness(rows.print_a, rows.print_c)).first()
    assert 0.5 < edited < 0.9 and unlike < 0.4


def test_next_row_in_descending_order(spark):
    ids = [5, -3, 40, 41, 7, 1000]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    got = {r.doc_id: int(r.next_text) for r in fingerprints.with_next(df, "doc_id", ["text"]).collect()}
    assert got == {1000: 41, 41: 40, 40: 7, 7: 5, 5: -3, -3: 1000}


def test_licenses_come_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/c/d/y.py", None),
            ("a/c/COPYING", "intro\nLicensed under the Apache License, Version 2.0"), ("z.py", ""), (None, "code"),
            ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3."),
            ("q/talk.py", "we took the car to get a licence for fishing in the river")]
    files = spark.createDataFrame([(p, t, "l") for p, t in rows], "path string, text string, license string")
    got = {r.path: (r.license, r.found, r.source_dir) for r in scan_licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "own", None), "a/b/x.py": ("MIT", "inherited", "a"),
                   "a/c/d/y.py": ("Apache-2.0", "inherited", "a/c"), "a/c/COPYING": ("Apache-2.0", "own", None),
                   "z.py": (None, None, None), None: (None, None, None), "a/b/own.py": ("GPL-3.0", "own", None),
                   "q/talk.py": (None, None, None)}


@pytest.mark.parametrize("text,license", [
    ("MIT License", "MIT"), ("Licensed under the MIT license.", "MIT"), ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
    ("   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n  Copyright (C) 2007", "GPL-3.0"),
    ("# SPDX-License-Identifier: MIT\ncode", "MIT"), ("// SPDX-License-Identifier: Apache-2.0\ncode", "Apache-2.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
     "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
     "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
     "permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nmore", "MIT"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
     "following conditions are met:\n\n1. Source", "BSD-2-Clause"),
    ("You need no permission to walk here\n\nand a licence for fishing", None)])
def test_license_texts_headers_and_identifiers(spark, text, license):
    files = spark.createDataFrame([("a/LICENSE", text), ("a/b.c", None)], "path string, text string")
    assert {(r.path, r.license) for r in scan_licenses(files).collect()} == {("a/LICENSE", license), ("a/b.c", license)}


def test_inheritance_matches_a_walk_up_the_tree(spark):
    r = random.Random(9)
    folders = {"/".join(r.choices("abc", k=r.randint(0, 4))) for _ in range(40)}
    texts = {"MIT": "MIT License", "ISC": "ISC License", "Apache-2.0": "SPDX-License-Identifier: Apache-2.0"}
    given = {d: r.choice(list(texts)) for d in sorted(folders) if r.random() < 0.3}
    rows = [(f"{d}/x.py".lstrip("/"), "code") for d in folders]
    rows += [(f"{d}/LICENSE".lstrip("/"), texts[name]) for d, name in given.items()]

    def inherited(folder):
        while folder not in given and folder:
            folder = folder.rpartition("/")[0]
        return given.get(folder)

    got = {x.path: x.license for x in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {p: inherited(p.rpartition("/")[0]) for p, _ in rows}
