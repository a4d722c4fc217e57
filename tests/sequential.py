"""Pure-Python reference implementation that normalizes tables and applies change requests sequentially."""

import json
from collections import Counter, defaultdict

from tests.brute_force import (
    flatten_tables,
    fold_case_and_accents,
    is_invalid,
    parse_literal,
)
from wardlake.schema import (
    FEEDS,
    NORMAL_TABLES,
    NOW,
    PLAN_TEXTS,
    STORED_TABLES,
    OnDelete,
    TableSpec,
    referrers,
)

Database = dict[str, list[dict]]


class RejectedRequestError(Exception):
    """Raised when a request is malformed or violates a constraint."""


def normalize_tables(raw_tables: Database) -> Database:
    tables = flatten_tables(raw_tables)
    coverages = [
        row for row in tables["insurance_coverage"] if row["plan_id"] is not None
    ]
    variant_counts = Counter(
        (row["plan_id"], *[row[column] for column in PLAN_TEXTS]) for row in coverages
    )
    ranked_variants = sorted(
        variant_counts,
        key=lambda plan: (
            -variant_counts[plan],
            [(text is None, text) for text in plan[1:]],
        ),
    )
    plans = {
        plan[0]: dict(zip(("plan_id", *PLAN_TEXTS), plan))
        for plan in reversed(ranked_variants)
    }
    normalized_coverages = [
        {column: value for column, value in row.items() if column not in PLAN_TEXTS}
        for row in coverages
    ]
    return tables | {
        "insurance_plan": list(plans.values()),
        "insurance_coverage": normalized_coverages,
    }


def find_rows_by_key(
    rows: list[dict], lookup_row: dict, key_columns: tuple[str, ...]
) -> list[dict]:
    for column in key_columns:
        lookup_value = fold_case_and_accents(lookup_row.get(column))
        rows = [
            row
            for row in rows
            if lookup_value is not None
            and fold_case_and_accents(row[column]) == lookup_value
        ]
    return rows


def _parse_payload(request: dict, spec: TableSpec) -> dict:
    is_insert = request["change_type"] == "INSERT"
    values = {}
    try:
        payload = json.loads(request["payload"] or "", parse_int=str, parse_float=str)
        if not isinstance(payload, dict):
            raise RejectedRequestError
        for field in spec.value_fields:
            if is_insert or (
                field.name in payload and field.name not in spec.primary_key
            ):
                raw_value = payload.get(
                    field.name,
                    (
                        str(request["submitted_at"])
                        if field.default == NOW
                        else field.default
                    ),
                )
                values[field.name] = parse_literal(
                    json.dumps(raw_value) if isinstance(raw_value, bool) else raw_value,
                    field,
                )
    except ValueError:
        raise RejectedRequestError from None
    return values


def _validate_row(db: Database, spec: TableSpec, row: dict) -> None:
    non_null_foreign_keys = [
        key for key in spec.foreign_keys if row[key.column] is not None
    ]
    if (
        is_invalid(spec, row)
        or any(
            len(find_rows_by_key(db[spec.name], row, key)) != 1
            for key in (spec.primary_key, *spec.unique)
        )
        or not all(
            find_rows_by_key(db[key.parent], row, (key.column,))
            for key in non_null_foreign_keys
        )
    ):
        raise RejectedRequestError


def _update_or_delete_rows(
    db: Database, table: str, rows: list[dict], updates: dict | None
) -> int:
    """Apply ``updates`` to the given rows, or delete them if it is None. Lists and rows are never mutated in place."""
    target_identities = set(map(id, rows))
    updated_rows = [] if updates is None else [row | updates for row in rows]
    db[table] = [
        row for row in db[table] if id(row) not in target_identities
    ] + updated_rows
    return len(rows)


def _apply_request(db: Database, request: dict, allowed_tables: tuple[str, ...]) -> int:
    change_type = request["change_type"]
    if request["target_table"] not in allowed_tables or change_type not in (
        "INSERT",
        "UPDATE",
        "DELETE",
        "REKEY",
    ):
        raise RejectedRequestError
    spec = NORMAL_TABLES[request["target_table"]]
    if change_type == "INSERT":
        row = {column: request.get(column) for column in spec.columns} | _parse_payload(
            request, spec
        )
        db[spec.name] = [*db[spec.name], row]
        _validate_row(db, spec, row)
        return 1
    matched_rows = (
        find_rows_by_key(db[spec.name], request, spec.primary_key)
        if spec.own_id or "member_id" in request
        else []
    )
    if not matched_rows:
        return 0
    if change_type == "UPDATE":
        _update_or_delete_rows(
            db, spec.name, matched_rows, _parse_payload(request, spec)
        )
        _validate_row(db, spec, db[spec.name][-1])
        return len(matched_rows)
    id_update = {spec.own_id: request["new_id"]} if change_type == "REKEY" else None
    if id_update and not spec.own_id:
        return 0
    if id_update and (
        request["new_id"] is None
        or find_rows_by_key(db[spec.name], id_update, spec.primary_key)
    ):
        raise RejectedRequestError
    n_affected = _update_or_delete_rows(db, spec.name, matched_rows, id_update)
    for child_table, foreign_key in referrers(spec.name):
        child_rows = find_rows_by_key(db[child_table], request, (foreign_key.column,))
        if child_rows and not id_update and foreign_key.on_delete is OnDelete.RESTRICT:
            raise RejectedRequestError
        null_update = (
            {foreign_key.column: None}
            if foreign_key.on_delete is OnDelete.SET_NULL
            else None
        )
        n_affected += _update_or_delete_rows(
            db, child_table, child_rows, id_update or null_update
        )
    return n_affected


def apply_feeds(raw_tables: Database) -> tuple[Database, list[dict]]:
    """Apply both feeds and return the resulting tables and the outcome of each batch."""
    db, batch_results = normalize_tables(raw_tables), []
    specs_with_id = [
        NORMAL_TABLES[name] for name in STORED_TABLES if NORMAL_TABLES[name].own_id
    ]
    max_ids = {
        spec.name: max((row[spec.own_id] for row in db[spec.name]), default=0)
        for spec in specs_with_id
    }
    for feed, allowed_tables in zip(FEEDS, (STORED_TABLES, tuple(NORMAL_TABLES))):
        batches = defaultdict(list)
        for _, request in sorted(
            {request["request_id"]: request for request in raw_tables[feed]}.items()
        ):
            table = request["target_table"]
            if (feed, request["change_type"]) == (
                "change_request",
                "INSERT",
            ) and table in max_ids:
                max_ids[table] += 1
                request = request | {NORMAL_TABLES[table].own_id: max_ids[table]}
            batches[request["batch_id"]].append(request)
        for batch_id, requests in batches.items():
            staged_db = dict(db)
            n_affected = 0
            failed_request_id = None
            try:
                for request in requests:
                    n_affected += _apply_request(staged_db, request, allowed_tables)
                db = staged_db
            except RejectedRequestError:
                n_affected, failed_request_id = 0, request["request_id"]
            batch_result = {
                "feed": feed,
                "batch_id": batch_id,
                "n_requests": len(requests),
            }
            batch_results.append(
                batch_result
                | {"first_failure": failed_request_id, "rows_touched": n_affected}
            )
    return db, batch_results


def diff_databases(old_db: Database, new_db: Database) -> list[dict]:
    diffs = []
    for name, spec in NORMAL_TABLES.items():
        rows_by_key = defaultdict(lambda: ([], []))
        for side, db in enumerate((old_db, new_db)):
            for row in db[name]:
                rows_by_key[tuple(map(row.get, spec.primary_key))][side].append(
                    tuple(map(row.get, spec.columns))
                )
        for key, (before, after) in rows_by_key.items():
            if Counter(before) != Counter(after):
                is_one_to_one = len(before) == len(after) == 1
                changed_columns = is_one_to_one and sorted(
                    column
                    for column, a, b in zip(spec.columns, *before, *after)
                    if a != b
                )
                diffs.append(
                    {
                        "table_name": name,
                        "row_key": "|".join(
                            "NULL" if part is None else str(part) for part in key
                        ),
                        "change_kind": (
                            "CHANGED"
                            if before and after
                            else "ADDED" if after else "REMOVED"
                        ),
                        "old_rows": len(before),
                        "new_rows": len(after),
                        "changed_columns": (
                            ",".join(changed_columns) if is_one_to_one else None
                        ),
                    }
                )
    return diffs
