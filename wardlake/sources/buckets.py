"""Read and write bucketed Parquet, so that joins and aggregations on the bucket key avoid a shuffle.

Spark supports bucketing only through its catalog, so the directory is temporarily registered as an
external table. Dropping that table does not delete the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Bucketing(NamedTuple):
    """The bucket column and the number of hash buckets."""

    column: str
    buckets: int


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wardlake_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, bucketing: Bucketing) -> None:
    """Write one sorted file per bucket to a new directory."""
    column, num_buckets = bucketing
    with _temporary_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(num_buckets, column)
            .write.bucketBy(num_buckets, column)
            .sortBy(column)
        )
        writer.saveAsTable(table_name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucketing: Bucketing
) -> DataFrame:
    """Read a bucketed directory, exposing its bucket spec to the query planner."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""
            CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({bucketing.column}) INTO {bucketing.buckets:d} BUCKETS LOCATION :path
            """,
            args={"path": path},
        )
        return spark.table(table_name)
