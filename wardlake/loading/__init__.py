"""Data loading: building the database from raw tables, appending inserts, and CSV import and export."""

from wardlake.loading.batches import insert_batches, inserted_invoices
from wardlake.loading.database import database_build, publish_tables
from wardlake.loading.exchange import visit_csv_exchange
from wardlake.loading.insurance import normalize_insurance

__all__ = [
    "database_build",
    "insert_batches",
    "inserted_invoices",
    "normalize_insurance",
    "publish_tables",
    "visit_csv_exchange",
]
