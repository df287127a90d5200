"""Declared schemas, table readers, shared storage and ingest jobs."""

from marketlens.sources.tables import read_table, table_path
from marketlens.sources.storage import checkpoint_root, new_run_dir, reliable_checkpoint

__all__ = [
    "read_table",
    "table_path",
    "checkpoint_root",
    "new_run_dir",
    "reliable_checkpoint",
]
