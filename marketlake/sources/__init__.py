"""Readers and writers: staged tables, the raw zone and published marts."""

from marketlake.sources.tables import read_table

__all__ = ["read_table"]
