"""The stages of the training corpus on documents with null and repeated ids."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, n_chars bigint"


def _documents(spark, rows):
    return spark.createDataFrame([(d, t, len(t)) for d, t in rows], DOCUMENTS)


def _prose(seed, words=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(words))


def test_near_duplicates_keep_one_row_of_each_group(spark):
    a, b, c, d = map(_prose, range(4))
    docs = _documents(spark, [(None, a), (5, a), (6, a), (None, b), (7, c), (7, c), (7, d)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 5), (b, None), (c, 7), (d, 7)],
                                                                        key=lambda x: x[0])


def test_repeated_passages_keep_every_row(spark):
    a, b, c = map(_prose, range(3))
    docs = _documents(spark, [(None, a), (3, b), (3, c), (4, f"{b} end")])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert {(r.doc_id, r.text, r.n_chars) for r in cut.collect()} == {
        (None, a, len(a)), (3, b, len(b)), (3, c, len(c)), (4, "end", 3)}
    assert cut.count() == 4


def test_leaks_are_dropped_by_row(spark, tmp_path):
    a, b, c = map(_prose, range(3))
    spark.createDataFrame([(1, a)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _documents(spark, [(None, a), (None, b), (3, a), (3, c)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in clean.collect()} == {(None, b), (3, c)}


def test_all_stages_keep_clean_rows(spark, tmp_path):
    """Null and repeated ids, and extra columns named like the stages' own."""
    texts = [_prose(k) for k in range(60)]
    # made-up insults stand for real ones
    labelled = [(1000 + k, f"{_prose(1000 + k)} {'zorgface ' * (k % 2)}", k % 2) for k in range(400)]
    rows = [(None, texts[0]), (7, texts[1]), (7, texts[2]), (8, texts[3]), (9, texts[3]), (10, f"{texts[4]} {texts[5]}"),
            (11, f"{texts[5]} {' '.join(texts[6:8])}"), (12, texts[8]), (13, None), (14, "")]
    rows += [(d, t) for d, t, _ in labelled]
    docs = spark.createDataFrame([(d, t, "en", "web", len(t or ""), 5, 6, 7) for d, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 "row_key int, n_removed int, kept int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, y) for d, _, y in labelled], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(None, texts[8]), (1, None)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append({(r.doc_id, r.text) for r in docs.filter("doc_id is null or doc_id < 1000").collect()})
    clean = {(None, texts[0]), (7, texts[1]), (7, texts[2]), (8, texts[3]), rows[5], (13, None), (14, "")}
    assert kept[0] == set(rows[:10])
    assert kept[1] == clean | {rows[6], rows[7]}
    assert kept[2] == clean | {(11, " ".join(texts[6:8])), rows[7]}
    assert kept[3] == clean | {(11, " ".join(texts[6:8]))}
    assert {(r.row_key, r.n_removed, r.kept) for r in docs.collect()} == {(5, 6, 7)}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg({"length": "sum"}).first()[0] > 0
