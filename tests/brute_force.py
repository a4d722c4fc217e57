"""Row-by-row Python reference implementation of the load rules, independent of the library's checks."""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from wardlake.schema import (
    NESTED,
    NOW,
    RAW_TABLES,
    STORED_TABLES,
    TABLES,
    Field,
    TableSpec,
)
from wardlake.schema.checks import OneOf


def fold_case_and_accents(value: object) -> object:
    if not isinstance(value, str):
        return value
    return "".join(
        c for c in unicodedata.normalize("NFD", value) if not unicodedata.combining(c)
    ).upper()


def _is_less_than(left: object, right: object) -> bool:
    return left is not None and right is not None and left < right


def is_invalid(spec: TableSpec, row: dict) -> bool:
    get = row.get
    fields = [field for field in spec.fields if field.name != spec.own_id]
    time_slot = get("scheduled_start"), get("scheduled_end")
    blood_pressure = get("diastolic_bp"), get("systolic_bp")
    bounds = {
        "systolic_bp": (60, 260),
        "diastolic_bp": (30, 160),
        "heart_rate_bpm": (20, 250),
        "quantity": (1, None),
    }
    bounds |= {
        "paid_amount": (0, get("total_amount")),
        "end_date": (get("start_date"), None),
    }
    bounds |= {"visit_end": (get("visit_start"), None)}
    bounds |= dict.fromkeys(["base_price", "unit_price", "total_amount"], (0, None))
    return (
        any(field.required and row[field.name] is None for field in fields)
        or any(
            field.max_length and len(row[field.name] or "") > field.max_length
            for field in fields
        )
        or any(
            fold_case_and_accents(row[c.column]) not in (None, *c.codes)
            for c in spec.checks
            if isinstance(c, OneOf)
        )
        or any(
            _is_less_than(get(column), low) or _is_less_than(high, get(column))
            for column, (low, high) in bounds.items()
        )
        or not fold_case_and_accents(get("dept_code", "BHC-")).startswith("BHC-")
        or (time_slot != (None, None) and not _is_less_than(*time_slot))
        or (None not in blood_pressure and not _is_less_than(*blood_pressure))
    )


def is_orphan(spec: TableSpec, row: dict, ids_by_table: dict[str, set]) -> bool:
    foreign_keys = [
        key
        for key in spec.foreign_keys
        if key.parent in ids_by_table and row[key.column] is not None
    ]
    return any(row[key.column] not in ids_by_table[key.parent] for key in foreign_keys)


def get_unique_keys(spec: TableSpec, row: dict) -> set[tuple]:
    return {
        (spec.name, key, *[fold_case_and_accents(row[column]) for column in key])
        for key in spec.supplied_keys
    }


def flatten_tables(raw_tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    tables = {
        name: [{c: row[c] for c in TABLES[name].columns} for row in raw_tables[name]]
        for name in STORED_TABLES
    }
    for name, (parent, column) in NESTED.items():
        parent_id_column = TABLES[parent].own_id
        null_row = dict.fromkeys(TABLES[name].columns)
        exploded = [
            (row, item) for row in raw_tables[parent] for item in row.get(column) or []
        ]
        tables[name] = [
            (item or null_row) | {parent_id_column: row[parent_id_column]}
            for row, item in exploded
        ]
    return tables


def load(raw_tables: dict[str, list[dict]]) -> tuple[dict[str, list[dict]], list[dict]]:
    """Return each table's loaded rows and its row counts by load outcome."""
    tables = flatten_tables(raw_tables)
    loaded = {}
    ids_by_table = {}
    counts = []
    for name in RAW_TABLES:
        spec, rows = TABLES[name], tables[name]
        valid_rows = [row for row in rows if not is_invalid(spec, row)]
        non_orphan_rows = [
            row for row in valid_rows if not is_orphan(spec, row, ids_by_table)
        ]
        rows_by_key = defaultdict(list)
        for row in non_orphan_rows:
            for key in get_unique_keys(spec, row):
                rows_by_key[key].append(row)
        if spec.own_id:
            min_ids = {
                key: min(row[spec.own_id] for row in group)
                for key, group in rows_by_key.items()
            }
            loaded[name] = [
                row
                for row in non_orphan_rows
                if all(
                    min_ids[key] == row[spec.own_id]
                    for key in get_unique_keys(spec, row)
                )
            ]
            ids_by_table[name] = {row[spec.own_id] for row in loaded[name]}
        else:
            loaded[name] = [
                group[0]
                for group in rows_by_key.values()
                if all(row == group[0] for row in group)
            ]
        counts.append(
            {
                "table_name": name,
                "rows_read": len(rows),
                "rows_invalid": len(rows) - len(valid_rows),
                "rows_orphaned": len(valid_rows) - len(non_orphan_rows),
                "rows_duplicate": len(non_orphan_rows) - len(loaded[name]),
                "rows_loaded": len(loaded[name]),
            }
        )
    return loaded, counts


def parse_literal(text: str | None, field: Field) -> object:
    """Parse a literal as the field's data type. Raises ValueError if it is invalid."""
    type_name = field.dtype.typeName()
    if text is None or (
        type_name == "string" and len(text) <= (field.max_length or len(text))
    ):
        return text
    if type_name == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if type_name == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if type_name == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d( (?!24)\d\d:\d\d(:\d\d)?)?", text, re.ASCII
    ):
        return datetime.fromisoformat(text)
    if type_name in ("short", "integer") and re.fullmatch(r"-?\d+", text, re.ASCII):
        limit = 2**15 if type_name == "short" else 2**31
        if -limit <= int(text) < limit:
            return int(text)
    if type_name == "decimal" and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        if abs(Decimal(text)) < Decimal("99999999.995"):
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    raise ValueError(text)


def _parse_request_row(request: dict) -> dict | None:
    if request["target_table"] not in STORED_TABLES:
        return None
    spec = TABLES[request["target_table"]]
    row = {key.column: request[key.column] for key in spec.foreign_keys}
    try:
        payload = json.loads(request["payload"] or "", parse_int=str, parse_float=str)
        if not isinstance(payload, dict):
            return None
        for field in spec.value_fields:
            text = payload.get(
                field.name,
                str(request["submitted_at"]) if field.default == NOW else field.default,
            )
            row[field.name] = parse_literal(
                json.dumps(text) if isinstance(text, bool) else text, field
            )
    except ValueError:
        return None
    return row


def apply_inserts(
    raw_tables: dict[str, list[dict]], requests: list[dict]
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Return the tables with accepted batches appended, and the validation result for each batch."""
    tables = flatten_tables(raw_tables)
    ids_by_table = {
        name: {row[TABLES[name].own_id] for row in tables[name]}
        for name in STORED_TABLES
        if TABLES[name].own_id
    }
    seen_keys = {
        key
        for name in STORED_TABLES
        for row in tables[name]
        for key in get_unique_keys(TABLES[name], row)
    }
    inserts = {
        request["request_id"]: request
        for request in requests
        if request["change_type"] == "INSERT"
    }
    batch_sizes = Counter()
    failure_counts = Counter()
    valid_inserts = []
    for _, request in sorted(inserts.items()):
        batch_id, spec, row = (
            request["batch_id"],
            TABLES.get(request["target_table"]),
            _parse_request_row(request),
        )
        is_valid = (
            row is not None
            and not is_invalid(spec, row)
            and not is_orphan(spec, row, ids_by_table)
        )
        batch_sizes[batch_id] += 1
        failure_counts[batch_id] += not is_valid or bool(
            get_unique_keys(spec, row) & seen_keys
        )
        if is_valid:
            seen_keys |= get_unique_keys(spec, row)
            valid_inserts.append((batch_id, spec, row))
    max_ids = {name: max(ids, default=0) for name, ids in ids_by_table.items()}
    for batch_id, spec, row in valid_inserts:
        if not failure_counts[batch_id]:
            if spec.own_id:
                max_ids[spec.name] = row[spec.own_id] = max_ids[spec.name] + 1
            tables[spec.name].append(row)
    batch_results = [
        {
            "batch_id": batch_id,
            "n_rows": size,
            "failed_rows": failure_counts[batch_id],
            "accepted": not failure_counts[batch_id],
        }
        for batch_id, size in batch_sizes.items()
    ]
    return tables, batch_results
