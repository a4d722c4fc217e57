"""Table sources and output storage."""

from wardlake.sources.scratch import (
    materialize,
    materialize_measured,
    read_together,
    release,
    scratch_path,
)
from wardlake.sources.snapshots import output_store, publish_changes
from wardlake.sources.store import Store, TableFiles
from wardlake.sources.tables import Source, Tables, open_tables

__all__ = [
    "Source",
    "Store",
    "TableFiles",
    "Tables",
    "materialize",
    "materialize_measured",
    "open_tables",
    "output_store",
    "publish_changes",
    "read_together",
    "release",
    "scratch_path",
]
