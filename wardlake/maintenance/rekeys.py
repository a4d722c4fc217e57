"""Primary key updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.maintenance.targets import (
    TARGET,
    children,
    count_references,
    ids_in,
    stored_ids,
    stored_targets,
)
from wardlake.operators import flag_matches, lookup
from wardlake.operators.chains import resolve_chains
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
    ADDRESSABLE_TABLES,
    get_raw_requests,
    target_id,
    get_target_tables,
)


def _classify_changes(db: Tables) -> DataFrame:
    """Return each distinct id change that targets an existing row, with its ``outcome``."""
    changes = stored_targets(db, "REKEY", ADDRESSABLE_TABLES, "new_id")

    def find_duplicates(column: str) -> DataFrame:
        return (
            changes.groupBy("target_table", column)
            .count()
            .filter("count > 1")
            .drop("count")
        )

    existing_ids = stored_ids(db, ADDRESSABLE_TABLES).withColumnRenamed(
        "target_id", "new_id"
    )
    flagged = changes
    for flag, keys in {
        "taken": existing_ids,
        "same_row": find_duplicates("target_id"),
        "same_new_id": find_duplicates("new_id"),
    }.items():
        flagged = flag_matches(flagged, keys, flag, keys_like=changes)
    outcome = (
        F.when(F.isnull("new_id"), "NULL_ID")
        .when(F.col("taken"), "TAKEN")
        .when(F.col("same_row") | F.col("same_new_id"), "AMBIGUOUS")
        .otherwise("APPLIED")
    )
    return flagged.select(*TARGET, "new_id", outcome.alias("outcome"))


def tables_after_rekey(db: Tables, mapping: DataFrame) -> dict[str, DataFrame]:
    """Update each target in ``mapping``, and every reference to it, to its ``new_id``. Return the changed tables."""
    changed: dict[str, DataFrame] = {}
    for table in get_target_tables(mapping):
        id_col = TABLES[table].own_id
        new_ids = ids_in(mapping, table, id_col)
        for name in [table, *[child for child, _ in children(table)]]:
            df = lookup(
                changed.get(name, db[name]), new_ids, id_col, "left", keys_like=db[name]
            )
            changed[name] = df.withColumn(id_col, F.coalesce("new_id", id_col)).select(
                db[name].columns
            )
    return changed


def _require_unique_ids(spark: SparkSession, written: Mapping[str, DataFrame]) -> None:
    db = open_tables(spark, written)
    tables = [name for name in ADDRESSABLE_TABLES if name in written]
    duplicate = (
        tables
        and stored_ids(db, tables).groupBy(TARGET).count().filter("count > 1").first()
    )
    if duplicate:
        raise ValueError(
            f"{duplicate.target_table} would hold the id {duplicate.target_id} more than once"
        )


def update_cascade(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the feed's id changes and cascade them to all referencing foreign keys.

    Returns each requested change with its outcome and the number of references changed. A change is
    rejected if the new id is null (NULL_ID) or in use (TAKEN), or if another change has the same old
    or new id (AMBIGUOUS). The written ids are checked for uniqueness before anything is published.
    """
    db = open_tables(spark, source)

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        changes = materialize(_classify_changes(db))
        is_applied = F.col("outcome") == "APPLIED"
        references = count_references(db, changes, ADDRESSABLE_TABLES).groupBy(TARGET)
        change_log = lookup(
            changes, references.agg(F.sum("n_rows").alias("n_rows")), TARGET, "left"
        ).select(
            "target_table",
            F.col("target_id").alias("old_id"),
            "new_id",
            "outcome",
            F.zeroifnull(F.when(is_applied, F.col("n_rows"))).alias(
                "references_changed"
            ),
        )
        changed = tables_after_rekey(db, changes.filter(is_applied).drop("outcome"))
        written = store.write_all({**changed, "id_changes": change_log})
        _require_unique_ids(
            spark, {name: store.read(written[name]) for name in changed}
        )
        return written

    return publish_changes(
        db, output, db.fingerprint(["change_request", *TABLES], "rekey"), build_snapshot
    )["id_changes"]


def key_change_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the feed's chained id changes to each id's final value, and detect cycles.

    If an id has multiple changes, the latest request is used. The ids need not exist in the tables.
    """
    requests = get_raw_requests(
        open_tables(spark, source)["change_request"], ["REKEY"], ADDRESSABLE_TABLES
    )
    edges = (
        requests.withColumn("old_id", target_id())
        .dropna(subset=["old_id", "new_id"])
        .groupBy("target_table", "old_id")
        .agg(F.max_by("new_id", "request_id").alias("final_id"))
    )
    return resolve_chains(edges, ["target_table"], "old_id", "final_id")
