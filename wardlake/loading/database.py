"""Build a database that satisfies all declared constraints from unvalidated raw tables."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.audits.rows import row_rules
from wardlake.loading.normal_form import derive_plans
from wardlake.operators import (
    IdSet,
    count_rows,
    keys_for,
    listed,
    lookup,
    sparse_lookup,
    union_all,
)
from wardlake.schema import RAW_TABLES, TABLES, ForeignKey, TableSpec
from wardlake.session import run_concurrently
from wardlake.sources import (
    Source,
    Store,
    TableFiles,
    Tables,
    materialize,
    open_tables,
    output_store,
)
from wardlake.sources.buckets import Bucketing

OUTCOMES = ("INVALID", "ORPHANED", "DUPLICATE", "LOADED")


def _first_label(conditions: Mapping[str, Column]) -> Column:
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def _get_foreign_keys_to_check(spec: TableSpec) -> list[ForeignKey]:
    """Return the foreign keys that raw rows can violate. Plans are derived from coverages, so that key is always valid."""
    return [fk for fk in spec.foreign_keys if fk.parent in RAW_TABLES]


class _ParentIdCache:
    """Thread-safe cache of parent ids for one load. Each id set is built once and shared by all child tables."""

    def __init__(self):
        self._sets: dict[str, IdSet] = {}
        self._gathering = {name: Lock() for name in RAW_TABLES}

    def of(self, parents: Tables, fk: ForeignKey) -> IdSet:
        with self._gathering[fk.parent]:
            if fk.parent not in self._sets:
                self._sets[fk.parent] = IdSet(parents.ids(fk.parent), fk.column)
            return self._sets[fk.parent]


def _mark_orphans(
    df: DataFrame, parent_ids: Mapping[ForeignKey, IdSet], raw: DataFrame
) -> DataFrame:
    """Add an ``orphaned`` column naming the first foreign key with no match in ``parent_ids``."""
    keys_like = keys_for(raw, list(parent_ids.values()))
    flagged, orphan_conditions = df, {}
    for fk, ids in parent_ids.items():
        flagged = ids.flag(flagged, f"_has_{fk.parent}", keys_like=keys_like)
        orphan_conditions[f"{fk.column} has no loaded parent"] = F.isnotnull(
            fk.column
        ) & ~F.col(f"_has_{fk.parent}")
    return flagged.select(
        *df.columns, _first_label(orphan_conditions).alias("orphaned")
    )


def _with_key_conflict(
    df: DataFrame, raw: DataFrame, spec: TableSpec, key: tuple[str, ...]
) -> DataFrame:
    """Add ``_rival`` for keys shared by multiple valid rows: the minimum of the first column among those rows.

    Every key that can conflict includes all of its table's foreign keys. Either all or none of the rows
    sharing a key are therefore orphaned, so no join to the parent tables is needed here.
    """
    key_exprs = spec.comparable(key)
    duplicate_keys = (
        raw.filter("invalid IS NULL")
        .withColumns(key_exprs)
        .groupBy(*key_exprs)
        .agg(F.when(F.count("*") > 1, F.min(spec.columns[0])).alias("_rival"))
        .filter(F.isnotnull("_rival"))
    )
    return sparse_lookup(
        df.withColumns(key_exprs), materialize(duplicate_keys), list(key_exprs)
    )


def _mark_duplicates_by_id(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Among rows sharing a unique key, mark all but the one with the lowest surrogate key as ``duplicate``."""
    df = raw.selectExpr("*", "1L AS copies", "string(NULL) AS duplicate")
    for key in spec.unique:
        reason = F.when(
            F.col("_rival") < F.col(spec.own_id),
            f"{', '.join(key)} belongs to a lower id",
        )
        marked = _with_key_conflict(df, raw, spec, key).withColumn(
            "duplicate", F.coalesce("duplicate", reason)
        )
        df = marked.select(df.columns)
    return df


def _mark_conflicting_versions(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark all rows sharing a natural key as ``duplicate``, since there is no surrogate key to break the tie.

    If they are all identical, one is loaded. Identical rows are collapsed into one row with a ``copies`` count.
    """
    key_columns = list(spec.comparable(spec.natural_key))
    df = _with_key_conflict(raw, raw, spec, spec.natural_key)
    has_conflict = F.isnotnull("_rival") & F.isnull("invalid")
    versions = materialize(
        df.filter(has_conflict)
        .groupBy(*key_columns, *spec.columns)
        .agg(F.count("*").alias("times"))
    )
    dedup_expr = """
        stack(2,
              NULL, if(versions = 1, 1L, 0L),
              if(versions = 1, 'copy of a loaded row', 'key has several versions'), times - if(versions = 1, 1, 0))
        AS (duplicate, copies)
    """
    with_version_counts = lookup(
        versions,
        versions.groupBy(key_columns).agg(F.count("*").alias("versions")),
        key_columns,
    )
    non_conflicting = df.filter(~has_conflict).selectExpr(*raw.columns, "1L AS copies")
    return union_all(
        [
            non_conflicting,
            with_version_counts.selectExpr(*spec.columns, dedup_expr).filter(
                "copies > 0"
            ),
        ]
    )


def classify_rows(
    raw: DataFrame,
    spec: TableSpec,
    parents: Tables,
    id_cache: _ParentIdCache | None = None,
) -> DataFrame:
    """Return the table's rows with an ``outcome``, a rejection ``reason`` (null if loaded) and a ``copies`` count.

    Rows that violate a row-level constraint are INVALID. Rows with a foreign key missing from ``parents``
    are ORPHANED. Of the remainder, rows rejected by deduplication are DUPLICATE and the rest are LOADED.
    Surrogate keys are generated, so they are assumed to be unique; ``audit_primary_key`` verifies this.
    """
    raw = raw.select(*spec.columns, _first_label(row_rules(spec)).alias("invalid"))
    mark_duplicates = (
        _mark_duplicates_by_id if spec.own_id else _mark_conflicting_versions
    )
    marked, id_cache = mark_duplicates(raw, spec), id_cache or _ParentIdCache()
    validated = _mark_orphans(
        marked,
        {fk: id_cache.of(parents, fk) for fk in _get_foreign_keys_to_check(spec)},
        raw,
    )
    outcome = F.coalesce(
        _first_label({name: F.isnotnull(name.lower()) for name in OUTCOMES[:-1]}),
        F.lit("LOADED"),
    )
    reason = F.coalesce("invalid", "orphaned", "duplicate")
    return validated.select(
        *spec.columns, outcome.alias("outcome"), reason.alias("reason"), "copies"
    )


def build_database(db: Tables, output: str | None = None) -> Store:
    """Load the raw tables in dependency order and publish all fourteen tables in one step.

    Each table is validated and written in a single pass, then checkpointed as ``staged.<table>`` so that
    a restart resumes with the remaining tables. Rejected rows are published as ``quarantine.<table>``.
    Downstream jobs still read the change feed from its original location alongside the raw tables.
    """
    store = output_store(db, output)
    fingerprint = db.fingerprint(RAW_TABLES)
    id_cache = _ParentIdCache()

    def load_table(name: str) -> dict[str, TableFiles]:
        spec = TABLES[name]
        if name == "insurance_plan":
            plans = derive_plans(store["staged.insurance_coverage"]).select(
                spec.columns
            )
            return {f"staged.{name}": store.write(name, plans)}
        parents = open_tables(
            db.spark,
            {
                fk.parent: store[f"staged.{fk.parent}"]
                for fk in _get_foreign_keys_to_check(spec)
            },
        )
        classified = classify_rows(db[name], spec, parents, id_cache)
        loaded, rejected = store.write_split(
            name, classified, F.col("outcome") == "LOADED"
        )
        return {
            f"staged.{name}": loaded.select(spec.columns),
            f"staged.quarantine.{name}": rejected,
        }

    def promote_staged_tables() -> dict[str, TableFiles]:
        store.base = db.pin()
        return {
            name.removeprefix("staged."): store.files[name]
            for name in store
            if name.startswith("staged.")
        }

    dependencies = {
        name: [fk.parent for fk in _get_foreign_keys_to_check(TABLES[name])]
        for name in RAW_TABLES
    }
    dependencies["insurance_plan"] = ["insurance_coverage"]
    run_concurrently(
        db.spark,
        lambda name: store.run_step(
            f"load {name}", fingerprint, lambda: load_table(name)
        ),
        dependencies,
        dependencies,
    )
    store.run_step("publish database", fingerprint, promote_staged_tables)
    return store


def database_build(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Enforce all declared constraints on the raw tables, publish the database, and report row counts by outcome.

    Returns, for each raw table, how many rows were read and how many were invalid, orphaned,
    duplicate or loaded. The counts are computed from the published tables and their quarantine tables.
    """
    store = build_database(open_tables(spark, source), output)

    def read_outcomes(name: str) -> DataFrame:
        loaded = store[name].select(
            F.lit("LOADED").alias("outcome"), F.lit(1).alias("copies")
        )
        rejected = store[f"quarantine.{name}"].select("outcome", "copies")
        return loaded.union(rejected).withColumn("table_name", F.lit(name))

    zero_counts = listed(spark, RAW_TABLES, "table_name").withColumn("copies", F.lit(0))
    count_exprs = [
        F.sum(F.when(F.col("outcome") == outcome, F.col("copies")).otherwise(0)).alias(
            f"rows_{outcome.lower()}"
        )
        for outcome in OUTCOMES
    ]
    outcomes = union_all([*map(read_outcomes, RAW_TABLES), zero_counts])
    return outcomes.groupBy("table_name").agg(
        F.sum("copies").alias("rows_read"), *count_exprs
    )


def publish_tables(
    spark: SparkSession, source: Source, output: str | None = None, *, buckets: int = 0
) -> DataFrame:
    """Copy the current tables into a self-contained snapshot and return their row counts.

    List columns are written as separate tables. This also compacts a chain of incremental snapshots, each
    containing only the tables changed by one job, into a database that depends on no other directory.

    If ``buckets`` is set, visits and their child tables are bucketed by ``visit_id`` into that many
    buckets, so downstream jobs can join them without a shuffle. A bucket is never split, so leave it
    at 0 for tables that are heavily skewed on ``visit_id``.
    """
    db = open_tables(spark, source)
    store = output_store(db, output)
    names = [spec.name for spec in db.specs()]

    def copy_table(name: str) -> TableFiles:
        if buckets and "visit_id" in db[name].columns:
            return store.write_bucketed(name, db[name], Bucketing("visit_id", buckets))
        return store.write(name, db[name])

    store.run_step(
        "copy",
        db.fingerprint(names, buckets),
        lambda: run_concurrently(spark, copy_table, names),
    )
    return count_rows({name: store[name] for name in names}, "table_name")
