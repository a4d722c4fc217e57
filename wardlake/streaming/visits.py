"""Streaming jobs that maintain tables from incoming visits and vital signs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import (
    has_code,
    is_emergency,
    is_high_pressure,
    is_plausible_pressure,
    month_label,
)
from wardlake.operators import lookup
from wardlake.sources import Source, TableFiles, open_tables
from wardlake.streaming.runner import (
    append,
    cached,
    key_range_filter,
    run_stream,
    get_table_files,
    open_stream_store,
    upsert,
)

# Deduplication key for readings. The column order also defines the sort order for finding the latest.
READING_COLUMNS = ["recorded_at", "visit_id", "systolic_bp", "diastolic_bp"]
SUSTAINED_READINGS = 3


def _count_arrivals(visits: DataFrame, window_hours: int) -> DataFrame:
    return (
        visits.filter(
            F.isnotnull("department_id")
            & has_code("visit_status", "COMPLETED", "IN_PROGRESS")
        )
        .withColumn("emergency", is_emergency())
        .groupBy(
            "department_id", F.window("visit_start", f"{window_hours} hours", "1 hour")
        )
        .agg(
            F.count("*").alias("n_arrivals"),
            F.count_if("emergency").alias("n_emergencies"),
        )
        .select("department_id", "window.*", "n_arrivals", "n_emergencies")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        .withColumn("month", month_label("window_start"))
    )


def stream_department_arrivals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    window_hours: int = 4,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count arrivals and emergencies per department in windows of ``window_hours`` that slide by one hour.

    State is one row per department and hour, so it grows with the time range rather than the number of visits.
    """
    db = open_tables(spark, source)
    store = open_stream_store(spark, output, "department arrivals", window_hours)

    def process_batch(batch: DataFrame) -> dict[str, TableFiles]:
        return {
            "arrivals": upsert(
                store, "arrivals", batch, ["department_id", "window_start"], "month"
            )
        }

    run_stream(
        _count_arrivals(db.stream("clinical_visit", files_per_batch), window_hours),
        store,
        process_batch,
        every,
    )
    return store.read(
        get_table_files(
            store, "arrivals", _count_arrivals(db["clinical_visit"], window_hours)
        )
    ).drop("month")


def _with_patient(vitals: DataFrame, visits: DataFrame) -> DataFrame:
    is_usable = (
        F.isnotnull("patient_id")
        & F.isnotnull("recorded_at")
        & is_plausible_pressure().eqNullSafe(True)
    )
    return lookup(
        vitals, visits.select("visit_id", "patient_id"), "visit_id", "left"
    ).withColumn("usable", is_usable)


def _summarize_readings(readings: DataFrame) -> DataFrame:
    """Summarize deduplicated readings into a count and the ``latest`` few per patient, newest first.

    Spark pushes the row number limit into each task, which trims skewed patient keys before the shuffle.
    """
    recency_window = Window.partitionBy("patient_id").orderBy(
        *map(F.desc, READING_COLUMNS)
    )
    latest = (
        readings.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= SUSTAINED_READINGS)
        .groupBy("patient_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*READING_COLUMNS)), asc=False).alias(
                "latest"
            )
        )
    )
    counts = readings.groupBy("patient_id").agg(F.count("*").alias("n_readings"))
    return counts.join(latest, "patient_id")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    latest = F.slice(
        F.sort_array(F.flatten(F.collect_list("latest")), asc=False),
        1,
        SUSTAINED_READINGS,
    )
    return summaries.groupBy("patient_id").agg(
        F.sum("n_readings").alias("n_readings"), latest.alias("latest")
    )


def stream_latest_vitals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each patient's latest blood pressure, and flag those whose last three readings were all high.

    Rows missing a timestamp, a plausible pressure or a patient go to ``quarantine``. ``readings`` stores each
    distinct reading once, so duplicates are detected however late they arrive. Each batch appends a summary
    of its new readings to ``patient_vitals``; a patient's summaries are merged during compaction and on read.
    """
    db = open_tables(spark, source)
    store = open_stream_store(spark, output, "latest vitals")
    visits = db["clinical_visit"]

    def process_batch(batch: DataFrame) -> dict[str, TableFiles]:
        in_key_range = key_range_filter(batch, "visit_id")
        with cached(_with_patient(batch, visits.filter(in_key_range))) as vitals:
            readings = (
                vitals.filter("usable")
                .select(*READING_COLUMNS, "patient_id")
                .distinct()
            )
            stored_readings = store.read(
                get_table_files(store, "readings", readings)
            ).filter(in_key_range)
            with cached(
                readings.join(stored_readings, READING_COLUMNS, "left_anti")
            ) as new_readings:
                quarantined = vitals.filter("NOT usable").select(batch.columns)
                summary = _summarize_readings(new_readings)
                return {
                    "readings": append(store, "readings", new_readings, "visit_id"),
                    "quarantine": append(store, "quarantine", quarantined, "visit_id"),
                    "patient_vitals": append(
                        store,
                        "patient_vitals",
                        summary,
                        "patient_id",
                        condense=_merge_summaries,
                    ),
                }

    run_stream(db.stream("visit_vitals", files_per_batch), store, process_batch, every)
    empty_summary = _summarize_readings(
        _with_patient(db["visit_vitals"].limit(0), visits)
    )
    return _merge_summaries(
        store.read(get_table_files(store, "patient_vitals", empty_summary))
    ).select(
        "patient_id",
        "n_readings",
        *[
            F.col("latest")[0][name].alias(name)
            for name in ("visit_id", "recorded_at", "systolic_bp", "diastolic_bp")
        ],
        (
            (F.col("n_readings") >= SUSTAINED_READINGS)
            & F.forall("latest", is_high_pressure)
        ).alias("sustained_high"),
    )
