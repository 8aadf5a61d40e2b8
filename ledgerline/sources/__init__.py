"""Readers and writers: Parquet tables, the transactions folder, snapshot
publication and versioned tables."""

from ledgerline.sources.parquet import (
    SchemaMismatchError,
    read_table,
    read_transactions,
    write_table,
)

__all__ = ["SchemaMismatchError", "read_table", "read_transactions", "write_table"]
