"""Exact duplicates of whole texts, by merging runs of digests in a tree.

Every partition of the texts is one run: its distinct digests, each with the
best row that has it.  In every round, neighbouring runs merge into one:
Spark sorts their digests and merges equal ones, keeping the best row of all.
After a logarithmic number of rounds one run holds every digest once.  Runs
are spread over tasks by digest, so no task holds a whole run.

The way back down follows the same tree: a run learns the winner from the run
it merged into.  A digest occurs at most ``fanout`` times under one parent, so
a text that a third of all rows share never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import work_path

WHITE_SPACE = " \t\n\x0b\f\r"
#: A merge is verified by a second, independent hash next to the digest.
CONTENT = ["digest", "check"]


def _merged(runs: DataFrame, run) -> DataFrame:
    return runs.groupBy(run.alias("run"), *CONTENT).agg(F.min("best").alias("best"), F.sum("size").alias("size"))


def exact_duplicates(texts: DataFrame, fanout: int = 32) -> DataFrame:
    """Which texts are equal apart from white space, and which row of each stays.

    ``texts`` needs doc_id and text; other columns are ignored.  The six ASCII
    white-space characters don't count; a null text counts as empty, and all
    empty texts are equal.  Of equal texts, the row with the most characters
    stays, then the one with the least doc_id (null last), then any one row.
    Returns a row per input row: doc_id, keep_id (doc_id of the row that
    stays), group_size, kept, and digest (SHA-256 of the text without white
    space).
    """
    spark = texts.sparkSession
    root = work_path(spark, "digest-runs")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    text = F.coalesce("text", F.lit(""))
    rows = written(
        texts.select("doc_id", F.char_length(text).alias("n_chars"), F.translate(text, WHITE_SPACE, "").alias("bare"))
        .select("doc_id", "n_chars", F.unhex(F.sha2("bare", 256)).alias("digest"), F.xxhash64("bare").alias("check"),
                F.monotonically_increasing_id().alias("row")), "rows")
    run = F.shiftright("row", 33)  # the partition that numbered the row
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")

    levels = [written(_merged(rows.select("*", best.alias("best"), F.lit(1).alias("size")), run), "runs-0")]
    last = rows.agg(F.max(run)).first()[0] or 0
    while last:
        last //= fanout
        levels.append(written(_merged(levels[-1], F.floor(F.col("run") / fanout)), f"runs-{len(levels)}"))

    winners = levels.pop().filter("size > 1").select("run", *CONTENT, "best", "size")
    while levels:
        below = levels.pop().select(F.floor(F.col("run") / fanout).alias("into"), *CONTENT, F.col("run").alias("from"))
        winners = (below.join(winners.withColumnRenamed("run", "into"), ["into", *CONTENT])
                   .select(F.col("from").alias("run"), *CONTENT, "best", "size"))
    found = F.col("size").isNotNull()
    return (rows.withColumn("run", run).join(winners, ["run", *CONTENT], "left")
            .select("doc_id", F.when(found, F.col("best.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.when(found, F.col("best.row") == F.col("row")).otherwise(True).alias("kept"), "digest"))
