"""Utilities for applying each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import any_of
from wardlake.sources import Store, TableFiles

# Stored tables are partitioned by ranges of consecutive IDs, so recent rows touch few partitions.
IDS_PER_RANGE = 1 << 20
MAX_BUCKETS = 1024

# Maximum number of writes an appended table can accumulate before compaction.
MAX_WRITES = 8
# Maximum number of key ranges per batch used to prune reads of a large table.
KEY_RANGES = 32

_CHECKPOINT_DIR = "_checkpoint"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for one micro-batch. Lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def open_stream_store(
    spark: SparkSession, output: str | None, *definition: object
) -> Store:
    """Open a stream's store, raising ``ValueError`` if resuming would mix results or silently skip rows.

    ``definition`` is the stream's name and any other values its stored tables depend on.
    """
    store = Store(spark, output)
    if store.progress.setdefault("stream", repr(definition)) != repr(definition):
        raise ValueError(
            f"{output} belongs to the stream {store.progress['stream']}; use a new folder"
        )
    if "batch" in store.progress and not store.folder.exists(_CHECKPOINT_DIR):
        raise ValueError(
            f"{output} has lost its {_CHECKPOINT_DIR} folder; use a new folder"
        )
    return store


def run_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], Mapping[str, TableFiles]],
    every: str | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch and publish the tables it writes atomically with the batch ID.

    Spark replays interrupted batches. A replayed batch is skipped if its tables were already published.
    If ``every`` sets a trigger interval, such as "1 minute", the stream keeps running; otherwise it stops
    after processing all available data.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get("batch", -1):
            # Stateful operators commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with cached(batch):
            store.publish(process_batch(batch), {"batch": batch_id})

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.folder.uri}/{_CHECKPOINT_DIR}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(commit_batch).start().awaitTermination()


def id_bucket(column: str) -> Column:
    """Map an ID to its partition in a stored table."""
    return F.pmod(F.floor(F.col(column) / IDS_PER_RANGE), MAX_BUCKETS).cast("int")


def get_table_files(store: Store, name: str, template_df: DataFrame) -> TableFiles:
    """Return a table's published files, or an empty table with the schema of ``template_df`` before its first batch."""
    return store.files.get(name, TableFiles(template_df.schema, ()))


def _select_writes_to_compact(store: Store, files: TableFiles) -> TableFiles:
    """Select the newer half of a table's writes, adding older ones while each is no larger than the selected total.

    This size-tiered compaction rewrites a large old write only after at least as much data has been appended.
    """
    writes = files.writes()
    sizes = [store.folder.size(write) for write in writes]
    start = len(writes) // 2
    while start and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return files.from_writes(writes[start:])


def append(
    store: Store,
    name: str,
    rows: DataFrame,
    key: str,
    partition_by: str | None = None,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> TableFiles:
    """Append ``rows`` and return the table's files, first compacting recent writes if it would exceed ``MAX_WRITES``.

    Compacted rows are sorted by ``key``, so ``key_range_filter`` can skip most of them. If the rows are
    partial aggregates, ``condense`` merges them during compaction.
    """
    files = get_table_files(store, name, rows)
    if len(files.writes()) >= MAX_WRITES:
        files_to_compact = _select_writes_to_compact(store, files)
        merged = (
            condense(store.read(files_to_compact))
            if condense
            else store.read(files_to_compact)
        )
        sort_columns = [partition_by, key] if partition_by else [key]
        sorted_df = merged.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        files = files - files_to_compact + store.write(name, sorted_df, partition_by)
    return files + (
        store.write_clustered(name, rows, partition_by)
        if partition_by
        else store.write(name, rows)
    )


def merge_partitions(
    store: Store,
    name: str,
    changes: DataFrame,
    partition_by: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> TableFiles:
    """Rewrite only the affected partitions as ``combine(existing, changes)`` and return the table's files."""
    files = get_table_files(store, name, changes)
    affected_partitions = [
        row[0] for row in changes.select(partition_by).distinct().collect()
    ]
    combined = combine(store.read(files.only(affected_partitions)), changes)
    return files.without(affected_partitions) + store.write_clustered(
        name, combined, partition_by
    )


def upsert(
    store: Store,
    name: str,
    changes: DataFrame,
    key: list[str],
    partition_by: str,
    keep_condition: Column | bool = True,
) -> TableFiles:
    """Upsert ``changes`` by ``key`` and return the table's files. Changes that fail ``keep_condition`` act as deletes."""

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, key, "left_anti").unionByName(
            updates.filter(F.lit(keep_condition))
        )

    return merge_partitions(store, name, changes, partition_by, combine)


def key_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate that covers all of the batch's IDs with a few ranges, for pushdown to the Parquet scan.

    Column statistics then let the scan skip a large table's row groups and pages outside those ranges.
    """
    key = F.col(column)
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    range_index = F.floor(
        (key.cast("double") - min_key) * KEY_RANGES / float(max_key - min_key + 1)
    )
    ranges = (
        batch.filter(key.isNotNull())
        .groupBy(range_index)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return any_of(key.between(lower, upper) for _, lower, upper in sorted(ranges))
