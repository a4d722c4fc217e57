"""Build small DataFrames from constant rows."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed rows as a query plan literal. Unlike ``createDataFrame``, this needs no Python on the executors."""
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal))
