"""Patient table maintenance: upserts, contact history and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import any_of, fold
from wardlake.loading.rows import highest_id
from wardlake.operators import lookup, running, sparse_lookup, union_all
from wardlake.schema import TABLES
from wardlake.sources import (
    Source,
    Store,
    TableFiles,
    Tables,
    materialize,
    open_tables,
    publish_changes,
)
from wardlake.sources.change_feed import (
    is_valid_request,
    sets_column,
    parse_requests,
    with_typed_values,
)

PATIENT = TABLES["patient"]
DETAIL_COLUMNS = [field.name for field in PATIENT.value_fields]
CONTACT_COLUMNS = ["last_name", "phone", "email"]
MERGE_COUNT_COLUMNS = {
    "clinical_visit": "visits_moved",
    "insurance_coverage": "coverages_moved",
}


def _apply_upserts(db: Tables, requests: DataFrame) -> DataFrame:
    """Upsert the validated ``requests`` and return all patients, each with its ``outcome``."""
    latest_requests = requests.groupBy(fold("mrn").alias("record")).agg(
        F.max_by(
            F.struct(
                "request_id", F.col("literals.names").alias("named"), *DETAIL_COLUMNS
            ),
            "request_id",
        ).alias("sent")
    )
    ids_by_mrn = (
        db["patient"]
        .groupBy(fold("mrn").alias("record"))
        .agg(F.min("patient_id").alias("patient_id"))
    )
    upserts = materialize(
        latest_requests.join(ids_by_mrn, "record", "left").select("patient_id", "sent")
    )

    update_exprs = {
        column: F.when(
            F.array_contains("sent.named", column), F.col(f"sent.{column}")
        ).otherwise(F.col(column))
        for column in DETAIL_COLUMNS
        if column != "mrn"
    }
    # Materialize updates without the inserts for accurate size stats. Patients with no update need not be shuffled.
    existing = sparse_lookup(
        db["patient"],
        materialize(upserts.filter(F.isnotnull("patient_id"))),
        ["patient_id"],
    )
    existing = existing.withColumns(
        {
            **update_exprs,
            "outcome": F.nvl2("sent", F.lit("UPDATED"), F.lit("UNCHANGED")),
        }
    )
    inserts = running(
        upserts.filter(F.isnull("patient_id")).select("sent.*"),
        [],
        ["request_id"],
        number="position",
    )
    inserts = inserts.withColumns(
        {
            "patient_id": highest_id(db, "patient") + F.col("position"),
            "outcome": F.lit("INSERTED"),
        }
    )
    return union_all(
        df.select(*PATIENT.columns, "outcome") for df in (existing, inserts)
    )


def patient_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert registrations by medical record number (MRN), and return all patients with an ``outcome``.

    Only the latest request per MRN is applied. It updates the columns in its payload on the matching
    patient with the lowest id, or else inserts a patient with the next available id. Requests that are
    invalid or lack an MRN go to ``quarantine``.
    """
    db = open_tables(spark, source)

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        requests = parse_requests(db["change_request"], ["INSERT"], ["patient"])
        requests = with_typed_values(requests, PATIENT, fill_defaults=True)
        errors = F.when(
            is_valid_request() & F.isnull("mrn"), F.array(F.lit("mrn is null"))
        ).otherwise(F.col("faults"))
        valid, quarantined = store.write_split(
            "requests", requests.withColumn("faults", errors), is_valid_request()
        )
        upserted = store.write("patient", _apply_upserts(db, store.read(valid)))
        return {
            "upserted": upserted,
            "patient": upserted.select(PATIENT.columns),
            "quarantine": quarantined.select(["request_id", "payload", "faults"]),
        }

    store = publish_changes(
        db,
        output,
        db.fingerprint(["patient", "change_request"], "upsert"),
        build_snapshot,
    )
    return store["upserted"].drop("created_at")


def _build_contact_versions(db: Tables) -> DataFrame:
    """Return one row per patient and contact version. Only patients with updates are sorted."""
    requests = with_typed_values(
        parse_requests(db["change_request"], ["UPDATE"], ["patient"]), PATIENT
    )
    requests = requests.filter(is_valid_request())
    # Wrap values in structs to distinguish an explicit null from an omitted column.
    structs = {
        column: F.struct(F.col(column).alias("value")) for column in CONTACT_COLUMNS
    }
    updates = requests.withColumns(
        {column: F.when(sets_column(column), expr) for column, expr in structs.items()}
    )
    updates = updates.select(
        "patient_id",
        "request_id",
        F.col("submitted_at").alias("valid_from"),
        *CONTACT_COLUMNS,
    )
    updates = materialize(lookup(updates, db.ids("patient"), "patient_id", "left_semi"))

    initial_versions = db["patient"].select(
        "patient_id", F.col("created_at").alias("valid_from"), *CONTACT_COLUMNS
    )
    updated_ids = updates.select("patient_id").distinct()
    events = union_all(
        [
            initial_versions.join(updated_ids, "patient_id", "left_semi").withColumns(
                structs
            ),
            updates,
        ]
    )
    order_by = [F.isnotnull("request_id"), "valid_from", "request_id"]
    events = running(
        events,
        ["patient_id"],
        order_by,
        previous={f"old_{column}": column for column in CONTACT_COLUMNS},
    )
    has_changed = any_of(
        F.isnotnull(column) & ~F.equal_null(column, f"old_{column}")
        for column in CONTACT_COLUMNS
    )
    changes = events.filter(has_changed).withColumns(
        {c: F.coalesce(c, f"old_{c}")["value"] for c in CONTACT_COLUMNS}
    )
    versions = running(
        changes.select(updates.columns),
        ["patient_id"],
        order_by,
        number="version_no",
        following={"valid_to": "valid_from"},
    )
    return union_all(
        [versions, initial_versions.join(updated_ids, "patient_id", "left_anti")]
    ).select(
        "patient_id",
        F.coalesce("version_no", F.lit(1)).cast("int").alias("version_no"),
        *CONTACT_COLUMNS,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def patient_contact_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each patient's last name, phone and email.

    Version 1 is the existing row. Valid updates are applied in submission order, and an update
    creates a new version only if it changes one of the three values.
    """
    db = open_tables(spark, source)
    store = Store(spark, output)
    fingerprint = db.fingerprint(["patient", "change_request"])
    store.run_step(
        "history",
        fingerprint,
        lambda: store.write_all({"contact_history": _build_contact_versions(db)}),
    )
    return store["contact_history"]


def _find_duplicate_patients(db: Tables) -> DataFrame:
    """Return patients that share an MRN, with the lowest id in each group as ``survivor_id``."""
    patient_mrns = (
        db["patient"]
        .filter(F.col("mrn") != "")
        .select("patient_id", fold("mrn").alias("record"))
    )
    groups = patient_mrns.groupBy("record").agg(
        F.min("patient_id").alias("survivor_id"), F.count("*").alias("holders")
    )
    return lookup(patient_mrns, groups.filter("holders > 1"), "record").select(
        "patient_id", "survivor_id"
    )


def _build_merge_log(db: Tables, duplicates: DataFrame) -> DataFrame:
    """Count each removed patient's reassigned visits and coverages, and the survivor's visits after the merge."""
    patient_counts = duplicates
    for table, count_col in MERGE_COUNT_COLUMNS.items():
        counts = db[table].groupBy("patient_id").agg(F.count("*").alias(count_col))
        patient_counts = patient_counts.join(counts, "patient_id", "left").fillna(
            0, count_col
        )
    patient_counts = materialize(patient_counts)
    totals = patient_counts.groupBy("survivor_id").agg(
        F.sum("visits_moved").alias("survivor_visits")
    )
    merges = lookup(
        patient_counts.filter("patient_id <> survivor_id"), totals, "survivor_id"
    )
    return merges.select(*patient_counts.columns, "survivor_visits")


def merge_duplicate_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate patients by MRN, keeping the lowest id, and return a log of the removed patients.

    All their visits and coverages are reassigned to the survivor. Coverages are written as a separate
    table so that merging a large number of duplicates does not produce an oversized patient row.
    """
    db = open_tables(spark, source)

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        duplicates = materialize(_find_duplicate_patients(db))
        removed = duplicates.filter("patient_id <> survivor_id")
        tables = {
            "patient": db["patient"].join(removed, "patient_id", "left_anti"),
            "merges": _build_merge_log(db, duplicates),
        }
        for name in MERGE_COUNT_COLUMNS:
            df = lookup(db[name], removed, "patient_id", "left")
            tables[name] = df.withColumn(
                "patient_id", F.nvl("survivor_id", "patient_id")
            ).select(db[name].columns)
        return store.write_all(tables)

    return publish_changes(
        db,
        output,
        db.fingerprint(["patient", *MERGE_COUNT_COLUMNS], "merge"),
        build_snapshot,
    )["merges"]
