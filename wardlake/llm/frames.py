"""DataFrame helpers shared by all corpus operators."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.arrays import slice_bounds
from wardlake.operators import lookup
from wardlake.sources import materialize

DOCUMENT_COLUMNS = ("doc_id", "text")
# DDL schema fragment for the column produced by ``row_key``.
KEY = "key struct<id: long, text_hash: long>"

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def row_key() -> Column:
    """Build a join key that distinguishes documents even with duplicate or null ids. Only duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )


def _get_internal_column_names(df: DataFrame, used_columns: Sequence[str]) -> list[str]:
    return [
        name if name in used_columns else f"_extra_{index}"
        for index, name in enumerate(df.columns)
    ]


def alias_extra_columns(
    df: DataFrame, used_columns: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Rename all columns except ``used_columns`` to avoid name collisions with intermediate columns."""
    return df.toDF(*_get_internal_column_names(df, used_columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Alias the extra columns and add the ``key`` column."""
    return alias_extra_columns(docs).withColumn("key", row_key())


def restore_columns(
    transformed_df: DataFrame,
    original_df: DataFrame,
    used_columns: Sequence[str] = DOCUMENT_COLUMNS,
    /,
    **results: Column,
) -> DataFrame:
    """Undo ``alias_extra_columns``, drop intermediate columns and add ``results``, replacing same-named columns."""
    columns = [
        results.get(name.lower(), F.col(internal_name)).alias(
            name.lower() if name.lower() in results else name
        )
        for internal_name, name in zip(
            _get_internal_column_names(original_df, used_columns), original_df.columns
        )
    ]
    existing_names = {name.lower() for name in original_df.columns}
    return transformed_df.select(
        *columns,
        *[
            result.alias(name)
            for name, result in results.items()
            if name not in existing_names
        ],
    )


def materialize_to_scratch(
    df: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and immediately clean up the shuffle files used to compute it.

    Spark would otherwise keep those files until garbage collection, and each set can be as large as the corpus.
    ``settings`` override the session configuration while the DataFrame is computed.
    """
    conf = df.sparkSession.conf
    overrides = {**_STAGING_CONF, **(settings or {})}
    original_values = {
        name: conf.get(name) for name in overrides if conf.get(name) != overrides[name]
    }
    for name in original_values:
        conf.set(name, overrides[name])
    try:
        return materialize(df)
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst may otherwise inline a plain column into a lambda and recompute it for every element.
    """
    return F.transform(F.array(value), func)[0]


def compute_num_partitions(df: DataFrame, size_column: str, capacity: int) -> int:
    """Return the number of partitions needed to hold the sum of ``size_column``, with a minimum of one."""
    return (df.agg(F.sum(size_column)).first()[0] or 0) // capacity + 1


def text_function(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in slices of bounded size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_bounds(texts)]
        )

    return F.arrow_udf(apply_in_slices, result_type)


def group_for_block_join(
    index_df: DataFrame, query_df: DataFrame, join_keys: Sequence[str], block_size: int
) -> GroupedData:
    """Group rows so that each pair of query and index rows with equal ``join_keys`` shares exactly one group.

    Both sides have the same columns, including ``size`` and the row identifier ``member``. An oversized
    side is hash-partitioned into blocks, so a group holds about ``block_size`` from each side regardless
    of key skew. Within a group, the ``visiting`` flag marks the query rows.
    """
    is_query = F.col("visiting")
    combined = index_df.withColumn("visiting", F.lit(False)).unionByName(
        query_df.withColumn("visiting", F.lit(True))
    )
    block_counts = combined.groupBy(*join_keys).agg(
        F.ceil(F.sum(F.when(~is_query, F.col("size"))) / block_size).alias("rooms"),
        F.ceil(F.sum(F.when(is_query, F.col("size"))) / block_size).alias("turns"),
    )

    def explode_block_ids(count_column: str, is_partitioned_side: Column) -> Column:
        hashed_block = F.array(
            F.pmod(F.xxhash64("member", F.lit(count_column)), F.col(count_column))
        )
        return F.explode(
            F.when(is_partitioned_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    with_counts = lookup(
        combined,
        materialize_to_scratch(block_counts.filter("rooms > 0 AND turns > 0")),
        join_keys,
    )
    replicated = with_counts.withColumn(
        "room", explode_block_ids("rooms", ~is_query)
    ).withColumn("turn", explode_block_ids("turns", is_query))
    return replicated.groupBy(*join_keys, "room", "turn")
