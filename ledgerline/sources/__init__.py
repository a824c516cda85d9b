"""Readers for the raw feed and the warehouse tables, and the sinks the load jobs write to."""

from ledgerline.sources.landing import (
    normalize_landing,
    read_landing,
    read_raw_csv,
    read_table,
)

__all__ = ["normalize_landing", "read_landing", "read_raw_csv", "read_table"]
