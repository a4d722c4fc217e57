"""CSV import and export for exchanging tables with other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schema import TABLES
from wardlake.sources import Source, Store, open_tables
from wardlake.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv, write_csv


def import_csv(store: Store, table: str, path: str) -> DataFrame:
    """Load CSV files using a table's declared schema. Corrupt records are published as ``quarantine.<table>``."""
    spec = TABLES[table]
    loaded, corrupt = store.write_split(
        table, read_csv(store.spark, path, spec.schema), F.isnull(CORRUPT_RECORD_COLUMN)
    )
    tables = {
        table: loaded.select(spec.columns),
        f"quarantine.{table}": corrupt.select([CORRUPT_RECORD_COLUMN]),
    }
    store.publish(tables, {f"{table} csv": path})
    return store[table]


def visit_csv_exchange(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the visits as CSV files under ``<output>/csv``, re-import them, and return the loaded rows.

    The round trip preserves all values, including nulls, empty strings, whitespace, line breaks, quotes
    and wall-clock times.
    """
    store = Store(spark, output)
    path = f"{store.folder.uri}/{store.new_folder('csv')}"
    write_csv(open_tables(spark, source)["clinical_visit"], path)
    return import_csv(store, "clinical_visit", path)
