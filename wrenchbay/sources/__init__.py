"""Reading raw exports and storing typed tables."""

from wrenchbay.sources.raw import read_change_log, read_raw, read_raw_tables
from wrenchbay.sources.store import replace_table, write_versioned

__all__ = ["read_change_log", "read_raw", "read_raw_tables", "replace_table", "write_versioned"]
