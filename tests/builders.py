"""Small input tables built by the tests, with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.sources.tables import SCHEMAS


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(" ".join(SCHEMAS[name].split()))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table named ``name`` from dicts; absent fields are null."""
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
