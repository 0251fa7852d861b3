"""A store of per-viewer lists that is updated in place, part by part.

The store is a table bucketed by user_id, with a partition for each bucket.
A join on user_id reads it without a shuffle, and an update rewrites only the
partitions that hold changed viewers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import reliable_checkpoint

COLUMNS = ["user_id", "recommendations", "version"]


class ListStore:
    """Lists with a version each, under a table name and a shared path."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets

    def _placed(self, lists: DataFrame) -> DataFrame:
        # the hash that Spark itself deals rows to buckets by
        return lists.withColumn("bucket", F.pmod(F.hash("user_id"), F.lit(self.buckets)))

    def create(self, lists: DataFrame) -> None:
        """Write user_id and recommendations as the first version."""
        rows = self._placed(lists.select("user_id", "recommendations", F.lit(1).alias("version")))
        (rows.repartition(self.buckets, "user_id").write.partitionBy("bucket").bucketBy(self.buckets, "user_id")
         .sortBy("user_id").option("path", self.path).saveAsTable(self.name))

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*COLUMNS)

    def replace(self, lists: DataFrame) -> int:
        """Replace or add the lists of the viewers in ``lists``; returns the parts rewritten.

        A replaced list's version rises by one; an added one's is 2.
        """
        new = reliable_checkpoint(self._placed(lists.select("user_id", F.col("recommendations").alias("new"))))
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        if not touched:
            return 0
        stored = self.spark.table(self.name).where(F.col("bucket").isin(touched))
        replaced = F.col("changed").isNotNull()
        merged = (stored.join(new.select("user_id", "new", F.lit(True).alias("changed")), "user_id", "full")
                  .select("user_id", F.when(replaced, F.col("new")).otherwise(F.col("recommendations")).alias("recommendations"),
                          F.when(replaced, F.coalesce("version", F.lit(1)) + 1).otherwise(F.col("version")).alias("version")))
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            (reliable_checkpoint(self._placed(merged)).repartition(self.buckets, "user_id")
             .write.insertInto(self.name, overwrite=True))
        finally:
            self.spark.conf.set(mode, before)
        return len(touched)
