"""A training corpus from the documents table, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns packed sequences.
``run`` writes every stage's result to the shared work folder and reads it
back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import jobs, toxicity
from reelrank.llm.decontamination import find_leaks
from reelrank.llm.minhash import near_duplicates
from reelrank.llm.packing import pack_texts
from reelrank.llm.recompression import remove_repeated_passages
from reelrank.session import work_path


def _with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own per row, ascending with doc_id, and its name.

    That is doc_id itself if it identifies every row.  If one is null or
    stands for several rows, the rows are numbered and written (null ids last).
    """
    key = "row_key"
    while key.lower() in [c.lower() for c in docs.columns]:
        key += "_"
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text").asc()]
    path = work_path(spark, "corpus-rows")
    (docs.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(key, F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path), key


def _by_row(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the least id."""
    rows, key = _with_row_key(spark, docs)
    kept = near_duplicates(_by_row(rows, key), percent=80).filter("kept").select(F.col("doc_id").alias(key))
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has."""
    rows, key = _with_row_key(spark, docs)
    cut = remove_repeated_passages(_by_row(rows, key), width=50).select(
        F.col("doc_id").alias(key), F.struct("kept", "n_removed").alias(f"{key}_cut"))
    result = F.col(f"{key}_cut")
    n_chars = F.when(result["n_removed"] > 0, F.char_length(result["kept"])).otherwise(F.col("n_chars"))
    changed = {"text": result["kept"], "n_chars": n_chars.cast("bigint")}
    return rows.join(cut, key).select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows, key = _with_row_key(spark, docs)
    leaks = find_leaks(_by_row(rows, key), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024."""
    return pack_texts(docs, jobs.default_ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    root = work_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
