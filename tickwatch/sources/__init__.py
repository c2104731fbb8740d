"""Readers for tick tables, headerless dump files and growing dump files."""

from tickwatch.sources.dumps import read_clean_dumps, read_raw_dumps
from tickwatch.sources.tables import read_table

__all__ = ["read_clean_dumps", "read_raw_dumps", "read_table"]
