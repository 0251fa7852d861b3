"""Readers of the input tables and writers/readers of the stores."""

from reelrank.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
