"""Streaming ingestion of the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.literals import parse_payload_literals
from wardlake.operators import union_all
from wardlake.schema import CHANGE_REQUEST, STORED_TABLES
from wardlake.sources import Source, TableFiles, open_tables
from wardlake.streaming.runner import (
    append,
    cached,
    key_range_filter,
    run_stream,
    get_table_files,
    open_stream_store,
)


def _count_by_kind(requests: DataFrame, count_column: str) -> DataFrame:
    group_columns = [
        F.to_date("submitted_at").alias("submitted_day"),
        "target_table",
        "change_type",
    ]
    return requests.groupBy(group_columns).agg(F.count("*").alias(count_column))


def stream_request_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and store change requests, and count deliveries and outcomes per day, table and change type.

    ``landed`` is partitioned by target table, with one partition for all unknown targets. Inserts and
    updates with a malformed payload go to ``quarantine``. Each batch is deduplicated against both tables,
    so redeliveries are detected however late they arrive, and the stream is stateless.
    """
    db = open_tables(spark, source)
    store = open_stream_store(spark, output, "request intake")
    empty_requests = db["change_request"].limit(0)

    def read_table(name: str, template_df: DataFrame = empty_requests) -> DataFrame:
        return store.read(get_table_files(store, name, template_df))

    def process_batch(batch: DataFrame) -> dict[str, TableFiles]:
        stored_requests = union_all(
            [read_table("landed"), read_table("quarantine")]
        ).filter(key_range_filter(batch, "request_id"))
        is_malformed = (
            F.col("change_type").isin("INSERT", "UPDATE")
            & parse_payload_literals(F.col("payload")).isNull()
        )
        target_partition = F.when(
            F.col("target_table").isin(*STORED_TABLES), F.col("target_table")
        ).otherwise("unknown")
        with cached(
            batch.distinct()
            .join(stored_requests, "request_id", "left_anti")
            .withColumn("malformed", is_malformed)
        ) as new_requests:
            landed = new_requests.filter("NOT malformed").select(
                *CHANGE_REQUEST.columns, target_partition.alias("target")
            )
            quarantined = new_requests.filter("malformed").select(
                CHANGE_REQUEST.columns
            )
            return {
                "landed": append(store, "landed", landed, "request_id", "target"),
                "quarantine": append(store, "quarantine", quarantined, "request_id"),
                "deliveries": append(
                    store,
                    "deliveries",
                    _count_by_kind(batch, "n_deliveries"),
                    "submitted_day",
                ),
            }

    run_stream(
        db.stream("change_request", files_per_batch), store, process_batch, every
    )
    counts = {
        "n_deliveries": read_table(
            "deliveries", _count_by_kind(empty_requests, "n_deliveries")
        ),
        "n_landed": _count_by_kind(read_table("landed"), "n_landed"),
        "n_quarantined": _count_by_kind(read_table("quarantine"), "n_quarantined"),
    }
    grouped_counts = union_all(counts.values()).groupBy(
        "submitted_day", "target_table", "change_type"
    )
    return grouped_counts.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts]
    )
