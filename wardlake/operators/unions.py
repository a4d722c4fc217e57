"""Union helpers for running a single aggregation over several tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def listed(spark: SparkSession, names: Iterable[str], label_col: str) -> DataFrame:
    """Return one row per name. Union these with other rows so that names with no data still appear in the result."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(label_col)
    )


def count_rows(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's name in ``label_col`` and its ``row_count``, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = listed(spark, tables, label_col).withColumn("one", F.lit(0))
    labeled_dfs = [
        df.select(F.lit(name).alias(label_col), F.lit(1).alias("one"))
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts, *labeled_dfs])
        .groupBy(label_col)
        .agg(F.sum("one").alias("row_count"))
    )
