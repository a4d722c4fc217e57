"""Key-based deletes and id updates for any of the fourteen normalized tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import any_of
from wardlake.loading.normal_form import normal_form
from wardlake.maintenance.targets import children
from wardlake.operators import (
    IdMapping,
    IdSet,
    flag_matches,
    keys_for,
    listed,
    running,
    union_all,
)
from wardlake.schema import NORMAL_TABLES, OnDelete, TableSpec
from wardlake.session import run_concurrently
from wardlake.sources import (
    Source,
    Store,
    TableFiles,
    Tables,
    materialize,
    open_tables,
    publish_changes,
)
from wardlake.sources.change_feed import get_raw_requests

DELETE_OUTCOMES = ("blocked", "deleted", "cascaded", "cleared")

# Dependency order: whether a row can be deleted depends only on tables in earlier groups.
_TABLE_RESOLUTION_ORDER = (
    ("invoice", "invoice_line"),
    ("clinical_visit",),
    ("patient", "provider", "department", "diagnosis", "procedure_master"),
    ("insurance_plan",),
)
_RETAINED_PREDICATE = "fate IS NULL OR fate IN ('blocked', 'cleared')"


def _fingerprint_tables(tables: Mapping[str, DataFrame]) -> list[tuple]:
    """Hash each table's contents so that a rerun can detect whether its inputs changed."""
    hashes = [
        df.select(F.lit(name).alias("name"), F.xxhash64("*").alias("hash"))
        for name, df in tables.items()
    ]
    if not hashes:
        return []
    return sorted(
        map(
            tuple,
            union_all(hashes)
            .groupBy("name")
            .agg(F.sum(F.col("hash").cast("decimal(38)")))
            .collect(),
        )
    )


class _DeletePlan:
    """Resolves how deleting the requested keys affects each row."""

    def __init__(self, db: Tables, keys: Mapping[str, DataFrame]):
        self._db, self._keys = db, keys
        self._gone: dict[str, DataFrame] = {}
        self._blockers: dict[str, DataFrame] = {}
        for tables in _TABLE_RESOLUTION_ORDER:
            run_concurrently(
                db.spark, self._decide, [name for name in tables if name in keys]
            )

    def _decide(self, table: str) -> None:
        id_col = NORMAL_TABLES[table].own_id
        requested_ids = self._db.ids(table).join(
            self._keys[table].toDF(id_col), id_col, "left_semi"
        )
        references = [
            self.marked(child)
            .filter(_RETAINED_PREDICATE)
            .select(id_col, F.lit(child).alias("child_table"))
            for child, _ in children(table, [OnDelete.RESTRICT])
        ]
        empty_df = requested_ids.limit(0).withColumn("child_table", F.lit(""))
        counts = (
            union_all([empty_df, *references])
            .groupBy(id_col, "child_table")
            .agg(F.count("*").alias("blocking_rows"))
        )
        checked_ids = materialize(requested_ids.join(counts, id_col, "left"))
        self._blockers[table] = checked_ids.filter(
            F.isnotnull("child_table")
        ).withColumnRenamed(id_col, "blocked_id")
        self._gone[table] = checked_ids.filter(F.isnull("child_table")).select(id_col)

    def blockers(self) -> DataFrame:
        """Return one row per blocked id and blocking child table."""
        empty_df = self._db.spark.range(0).selectExpr(
            "id AS blocked_id", "'' AS child_table", "id AS blocking_rows"
        )
        blockers_by_table = {"": empty_df, **self._blockers}
        return union_all(
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in blockers_by_table.items()
        )

    def marked(self, table: str) -> DataFrame:
        """Return the table with SET NULL applied and each row's delete outcome in ``fate`` (null if unaffected)."""
        spec = NORMAL_TABLES[table]
        source_df = self._db[table]
        df, outcome_exprs, fk_updates = source_df, [], {}
        if table in self._keys:
            df = flag_matches(
                df.withColumns(spec.comparable(spec.primary_key)),
                self._keys[table],
                "named",
            )
            if spec.own_id:
                df = flag_matches(df, self._gone[table], "gone", keys_like=source_df)
                outcome_exprs.append(F.when(F.col("named") & ~F.col("gone"), "blocked"))
            outcome_exprs.append(F.when(F.col("named"), "deleted"))
        for action, outcome in (
            (OnDelete.CASCADE, "cascaded"),
            (OnDelete.SET_NULL, "cleared"),
        ):
            for fk in spec.foreign_keys:
                if fk.on_delete is action and fk.parent in self._keys:
                    df = flag_matches(
                        df,
                        self._gone[fk.parent],
                        f"lost_{fk.parent}",
                        keys_like=source_df,
                    )
                    outcome_exprs.append(F.when(F.col(f"lost_{fk.parent}"), outcome))
                    fk_updates[fk.column] = F.when(
                        ~F.col(f"lost_{fk.parent}"), F.col(fk.column)
                    )
        outcome = F.coalesce(*outcome_exprs, F.lit(None).cast("string"))
        return df.withColumns({**fk_updates, "fate": outcome}).select(
            *spec.columns, "fate"
        )


def delete_rows(
    spark: SparkSession,
    source: Source,
    keys: Mapping[str, DataFrame],
    output: str | None = None,
) -> Store:
    """Delete rows in a single operation, given a DataFrame of primary keys per table in ``keys``.

    A delete is blocked if a retained row references its target through a RESTRICT foreign key. Other
    deletes cascade or set null as declared. Duplicate and unmatched keys are ignored. The new snapshot
    contains the changed tables, ``blocked_keys`` with the blocking tables, and a ``summary`` of row
    counts per table.
    """
    db = normal_form(open_tables(spark, source))

    def get_distinct_keys(table: str) -> DataFrame:
        key_exprs = NORMAL_TABLES[table].comparable(NORMAL_TABLES[table].primary_key)
        return materialize(
            keys[table].withColumns(key_exprs).select(*key_exprs).dropna().distinct()
        )

    delete_keys = run_concurrently(spark, get_distinct_keys, keys)

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        plan = _DeletePlan(db, delete_keys)
        marked = run_concurrently(spark, plan.marked, NORMAL_TABLES)
        outcome_dfs = [
            df.selectExpr(f"'{name}' AS table_name", "fate", "1 AS row")
            for name, df in marked.items()
        ]
        count_exprs = [
            F.count_if(F.col("fate") == outcome).alias(f"rows_{outcome}")
            for outcome in DELETE_OUTCOMES
        ]
        by_table = union_all(
            [listed(spark, marked, "table_name"), *outcome_dfs]
        ).groupBy("table_name")
        counts = by_table.agg(F.count("row").alias("rows_before"), *count_exprs)
        rows_after = F.expr("rows_before - rows_deleted - rows_cascaded")
        summary = store.write("summary", counts.withColumn("rows_after", rows_after))
        changed = (
            store.read(summary)
            .filter("rows_after < rows_before OR rows_cleared > 0")
            .select("table_name")
        )
        tables = {
            name: marked[name].filter(_RETAINED_PREDICATE).drop("fate")
            for (name,) in changed.collect()
        }
        return {
            "summary": summary,
            **store.write_all({**tables, "blocked_keys": plan.blockers()}),
        }

    return publish_changes(
        db,
        output,
        db.fingerprint(NORMAL_TABLES, "delete rows", _fingerprint_tables(delete_keys)),
        build_snapshot,
    )


def delete_by_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the follow-up feed's deletes in a single operation and return outcome counts per table.

    Request order and batches are ignored: a plan with members is retained, and a visit is deleted if
    all its invoices are deleted with it.
    """
    db = open_tables(spark, source)
    keys = {
        name: get_raw_requests(db["followup_request"], ["DELETE"], [name])
        for name in NORMAL_TABLES
    }
    return delete_rows(spark, db, keys, output)["summary"]


def _build_full_id_mapping(
    db: Tables, spec: TableSpec, mapping: IdMapping
) -> IdMapping:
    """Map every existing id to its ``new_id``, raising ``ValueError`` unless the result is one-to-one and non-null."""
    if mapping.renumbers(db.ids(spec.name)):
        return mapping
    pairs = mapping.pairs if mapping.is_key else materialize(mapping.pairs.distinct())
    new_id = F.when(F.col("given"), F.col("new_id")).otherwise(F.col(spec.own_id))
    joined = db.ids(spec.name).join(
        pairs.withColumn("given", F.lit(True)), spec.own_id, "left"
    )
    all_pairs = materialize(joined.select(spec.own_id, new_id.alias("new_id")))
    full_mapping = IdMapping(all_pairs, spec.own_id)
    if not (full_mapping.is_key and IdSet(all_pairs, "new_id").is_key):
        stacked_ids = all_pairs.selectExpr(
            f"stack(2, 'from', {spec.own_id}, 'to', new_id) AS (side, id)"
        )
        violation = (
            stacked_ids.groupBy("side", "id")
            .count()
            .filter("count > 1 OR id IS NULL")
            .first()
        )
        raise ValueError(
            f"The mapping for {spec.name} leads {violation['count']} row(s) {violation.side} the id {violation.id}"
        )
    return full_mapping


def _get_referencing_tables(parents: Iterable[str]) -> list[str]:
    """Return the distinct tables with a foreign key to any of ``parents``."""
    return list(
        dict.fromkeys(child for parent in parents for child, _ in children(parent))
    )


def _find_orphaned_references(
    source_df: DataFrame,
    spec: TableSpec,
    mappings: Mapping[str, IdMapping],
    keys_like: DataFrame,
) -> DataFrame:
    """Find foreign keys that reference missing rows of the mapped tables, in a single scan."""
    df, orphan_exprs = source_df, {}
    for fk in spec.foreign_keys:
        if fk.parent in mappings:
            df = mappings[fk.parent].flag(df, f"has_{fk.parent}", keys_like=keys_like)
            orphan_exprs[fk.column] = F.when(
                ~F.col(f"has_{fk.parent}"), F.col(fk.column)
            )
    old_key = F.to_json(F.struct(*spec.primary_key))
    orphans = df.filter(any_of(map(F.isnotnull, orphan_exprs.values()))).withColumns(
        {"old_key": old_key, **orphan_exprs}
    )
    references = orphans.unpivot(
        "old_key", list(orphan_exprs), "column_name", "old_id"
    ).filter(F.isnotnull("old_id"))
    return references.withColumn("table_name", F.lit(spec.name))


def change_ids(
    spark: SparkSession,
    source: Source,
    mappings: Mapping[str, DataFrame],
    output: str | None = None,
) -> Store:
    """Remap surrogate keys from ``old_id`` to ``new_id`` using per-table ``mappings``, and cascade to foreign keys.

    All changes apply simultaneously, so ids may be swapped. Raises ``ValueError`` before anything is
    written if a row would get multiple ids, a null id or a duplicate id. Orphaned references to a mapped
    table are set to null so that they cannot match a renumbered row. The new snapshot contains the
    changed tables, ``id_changes`` for every row of the mapped tables, and ``cleared_references``.
    """
    db = normal_form(open_tables(spark, source))
    if not mappings or not all(NORMAL_TABLES[name].own_id for name in mappings):
        raise ValueError(
            "Give a mapping for at least one table, and only for tables with an id of their own"
        )

    def read_mapping(table: str) -> IdMapping:
        id_col = NORMAL_TABLES[table].own_id
        pairs = mappings[table].selectExpr(
            f"bigint(old_id) AS {id_col}", "bigint(new_id) AS new_id"
        )
        return IdMapping(materialize(pairs), id_col)

    requested = run_concurrently(spark, read_mapping, mappings)

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        full_mappings = run_concurrently(
            spark,
            lambda name: _build_full_id_mapping(
                db, NORMAL_TABLES[name], requested[name]
            ),
            requested,
        )
        tables = {}
        orphan_dfs = [
            spark.range(0).selectExpr(
                "'' AS table_name", "'' AS column_name", "id AS old_id"
            )
        ]
        child_tables = _get_referencing_tables(full_mappings)
        for name in dict.fromkeys([*full_mappings, *child_tables]):
            spec, source_df = NORMAL_TABLES[name], db[name]
            applicable = [
                mapping
                for table, mapping in full_mappings.items()
                if NORMAL_TABLES[table].own_id in spec.columns
            ]
            tables[name], keys_like = source_df, keys_for(source_df, applicable)
            for mapping in applicable:
                tables[name] = mapping.translate(tables[name], keys_like=keys_like)
            if name in child_tables:
                orphan_dfs.append(
                    _find_orphaned_references(source_df, spec, full_mappings, keys_like)
                )
        changes = [
            mapping.pairs.select(F.lit(name), "*").toDF(
                "table_name", "old_id", "new_id"
            )
            for name, mapping in full_mappings.items()
        ]
        return store.write_all(
            {
                **tables,
                "id_changes": union_all(changes),
                "cleared_references": union_all(orphan_dfs),
            }
        )

    digest = _fingerprint_tables(
        {name: mapping.definition() for name, mapping in requested.items()}
    )
    return publish_changes(
        db, output, db.fingerprint(NORMAL_TABLES, "change ids", digest), build_snapshot
    )


def renumber_ids(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_id: int = 1001,
) -> DataFrame:
    """Renumber all surrogate keys sequentially from ``first_id`` and return each id with its reference count."""
    db = normal_form(open_tables(spark, source))
    parents = [name for name, spec in NORMAL_TABLES.items() if spec.own_id]

    def build_sequential_mapping(table: str) -> DataFrame:
        numbered = running(
            db.ids(table).toDF("old_id"), [], ["old_id"], number="position"
        )
        return numbered.withColumn("new_id", F.col("position") + (first_id - 1))

    store = change_ids(
        spark, db, run_concurrently(spark, build_sequential_mapping, parents), output
    )

    def unpivot_foreign_keys(child: str) -> DataFrame:
        fk_cols = [
            F.col(fk.column).alias(fk.parent)
            for fk in NORMAL_TABLES[child].foreign_keys
        ]
        return store[child].unpivot([], fk_cols, "table_name", "new_id")

    references = union_all(map(unpivot_foreign_keys, _get_referencing_tables(parents)))
    counts = store["id_changes"].join(
        references.groupBy(references.columns).count(), references.columns, "left"
    )
    return counts.select(
        "table_name", "old_id", "new_id", F.zeroifnull("count").alias("referring_rows")
    )
