"""The operators of this subpackage applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import fingerprints, hidden_markov, toxicity
from reelrank.llm.decontamination import find_leaks
from reelrank.llm.digest_runs import exact_duplicates
from reelrank.llm.minhash import near_duplicates
from reelrank.llm.packing import pack_texts
from reelrank.llm.recompression import remove_repeated_passages
from reelrank.llm.suffix_ranks import remove_repeated_strings
from reelrank.llm.url_rules import Rule, judge_urls

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

#: The longest rule that fits each page's url, by prefix comparison.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
split AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts)
SELECT page_id, s.host, s.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM split s LEFT JOIN LATERAL (
    SELECT * FROM rules
    WHERE ends_with('.' || s.host, '.' || rules.host) AND starts_with(s.path, rules.path)
    ORDER BY length(rules.host || rules.path) DESC LIMIT 1) r ON true
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int, fold: int):
    """Whether a document is set aside for testing, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model, vocabulary, counts = hidden_markov.train(documents.filter(~_held_out(7, 2)))
    return (hidden_markov.score(documents, model, vocabulary, counts)
            .select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's tokens placed in as few 1024-token sequences as possible.

    The rank file defaults to the 50k byte-level vocabulary in TOKENIZER_DIR.
    """
    return pack_texts(_table(spark, tables_dir, "documents"), ranks_path or default_ranks_path())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near copies and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.FactorizationMachine:
    """The toxicity model fitted on two thirds of the labels."""
    labels = _table(spark, tables_dir, "labels").filter(~_held_out(3, 1))
    return toxicity.train(_table(spark, tables_dir, "documents"),
                          labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    model = toxicity_model(spark, tables_dir)
    return (toxicity.score(_table(spark, tables_dir, "documents"), model)
            .select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                    (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, and which."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last third of a document by the beginning of the
    next one in descending order of ids, to show that likeness survives it.
    """
    texts = (_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("n_chars", F.char_length("text").cast("bigint")))
    texts = fingerprints.with_fingerprint(texts, "text", "print")
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = (fingerprints.with_next(texts, "doc_id", ["text", "print"])
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut),
                                             F.substring("next_text", F.lit(1), cut))))
    edited = fingerprints.with_fingerprint(edited, "edited", "edited_print")
    own, changed, after = F.col("print"), F.col("edited_print"), F.col("next_print")
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"), fingerprints.as_text(changed).alias("edited_fingerprint"),
        fingerprints.likeness(own, changed).alias("near_edited"),
        fingerprints.likeness(own, after).alias("near_next"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what stays after removing 400-byte strings that occur elsewhere."""
    cut = remove_repeated_strings(_table(spark, tables_dir, "documents"), width=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what stays after removing 50-word passages of earlier documents."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents"), width=50)
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2("kept_words", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the one kept of all that equal it apart from white space."""
    return (exact_duplicates(_table(spark, tables_dir, "documents"))
            .withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))
