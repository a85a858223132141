"""Schemas, readers and writers for the library's inputs and outputs."""
from velora.sources.writers import write_csv, write_table

__all__ = [
    "write_csv",
    "write_table",
]
