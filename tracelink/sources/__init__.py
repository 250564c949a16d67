"""Reading the input tables and the stores the jobs write."""

from tracelink.sources.tables import TableSet, read_table

__all__ = ["TableSet", "read_table"]
