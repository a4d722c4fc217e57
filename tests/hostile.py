"""Generate a small, deliberately dirty clinic dataset. All names, contact details and payloads are synthetic.

Values have low cardinality, so ties, duplicates and boundary cases are common. Any column may be null
unless the table guarantees otherwise, and every foreign key is skewed so that one parent gets a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

from tests.brute_force import is_invalid
from tests.sequential import normalize_tables
from wardlake.schema import (
    CHANGE_REQUEST,
    NESTED,
    NORMAL_TABLES,
    STORED_TABLES,
    TABLES,
    Field,
)
from wardlake.schema.checks import OneOf

TABLE_SIZES = {
    "department": 9,
    "provider": 14,
    "patient": 150,
    "diagnosis": 12,
    "procedure_master": 20,
    "clinical_visit": 900,
    "visit_vitals": 1200,
    "visit_diagnosis": 1800,
    "visit_procedure": 3000,
    "invoice": 900,
    "invoice_line": 1500,
}
NON_NULL_COLUMNS = {
    "dept_code",
    "icd10_code",
    "proc_code",
    "name",
    "category",
    "base_price",
}
ALLOWED_CODES = {
    check.column: check.codes
    for spec in TABLES.values()
    for check in spec.checks
    if isinstance(check, OneOf)
}
TABLE_BY_ID_COLUMN = {
    spec.own_id: name for name, spec in TABLES.items() if name in TABLE_SIZES
}

# Anchor dates near month and year ends, a leap day, daylight-saving transitions and the jobs' default dates.
DAYS = [
    date(2023, 1, 1),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2025, 3, 30),
    date(2025, 6, 1),
]
DAYS += [date(2025, 10, 26), date(2026, 2, 28), date(2026, 3, 31)]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1960, 2, 28),
    date(2000, 2, 29),
    date(1985, 3, 1),
    date(2025, 7, 1),
    date(2026, 3, 1),
]
NAMES = ["Ana", "ana ", " Anna", "Ánna", "Hanna", "Anne", "Bo", "B", "Bob"]
NAMES += ["Zoë😀", "Zoe", "ÖZ", "öz", "", "Maximiliane"]
AMOUNTS = [
    "0",
    "0.99",
    "1",
    "35",
    "50",
    "100",
    "100.01",
    "120",
    "120",
    "200",
    "200.01",
    "600",
    "-20",
]
TEXTS = [
    "",
    " ",
    " a, b ",
    'say "hi"',
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo\r",
    "\t",
]
TEXTS += ["😀", "null", '""', "#", "\\N"]
EDGE_CASE_LITERALS = [
    "",
    " 1",
    "1.5",
    "-0",
    "007",
    "40000",
    "99999999.995",
    "12,50",
    "1e3",
    "yes",
    "2026-04-31",
    "2026-4-1",
]
EDGE_CASE_LITERALS += [
    "2026-04-01T10:00",
    "2026-04-01 24:00",
    "2026-04-01 10:00:60",
    "5\n",
    "٣",
]
EDGE_CASE_LITERALS += ["41.605", "-0.005", "x" * 201]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "[]",
    "null",
    '"text"',
    "{'phone': '1'}",
    '{"phone": "1"} x',
    '{"phone": "1",}',
    "[{}]",
]


class _ClinicDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = {
            name: sorted(self.random.sample(range(1, size + size // 4), size))
            for name, size in TABLE_SIZES.items()
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def restyled(self, text: str) -> str:
        variants = [
            text.lower(),
            text.replace("E", "É"),
            text.replace("E", "é"),
            text + " ",
            "",
            text * 12,
        ]
        return self.pick(variants) if self.chance(0.15) else text

    def day(self) -> date:
        return self.pick(DAYS) + timedelta(
            self.pick([0, 0, 0, -1, 1, 7, -30, -31, 30, -60, -61, -90, -179, -180])
        )

    def time(self) -> datetime:
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            minutes=self.pick([0, 90, 150, 165, 1425])
        )

    def reference(self, parent: str) -> int:
        ids = self.ids[parent]
        if self.chance(1 / 3):
            return ids[1]
        return (
            self.pick(ids[: len(ids) * 3 // 4])
            if self.chance(0.95)
            else ids[-1] + self.pick([1, 2])
        )

    def text(self, column: str) -> str:
        if column in ALLOWED_CODES:
            force_completed = column == "visit_status" and self.chance(0.6)
            return self.restyled(
                "COMPLETED" if force_completed else self.pick(ALLOWED_CODES[column])
            )
        if column in ("first_name", "last_name"):
            return self.pick(NAMES)
        if column == "email":
            return self.pick(
                [
                    "none@x.invalid",
                    " ",
                    *[f"{name}{self.pick('123')}@x.invalid" for name in NAMES],
                ]
            )
        if column == "phone":
            return self.pick(["+999 00-{}", "99900{}", "9990{}"]).format(
                self.random.randrange(10, 30)
            )
        if column in ("notes", "chief_complaint", "description"):
            return self.pick(TEXTS) + self.pick(["", *TEXTS])
        cardinality = {"mrn": 300, "member_id": 2, "payer_name": 2, "plan_name": 3}.get(
            column, 40
        )
        return self.restyled(
            f"{'BHC' if column == 'dept_code' else 'RE'}-{self.random.randrange(cardinality)}"
        )

    def value(self, field: Field, row: dict) -> object:
        start = row.get(field.name.replace("end", "start"))
        if field.name in TABLE_BY_ID_COLUMN:
            return self.reference(TABLE_BY_ID_COLUMN[field.name])
        if isinstance(start, datetime):
            return start + timedelta(
                minutes=self.pick([-15, 0, 15, 15, 15, 30, 60, 60, 90, 90, 1440, 3000])
            )
        if isinstance(start, date):
            return self.pick(
                [
                    None,
                    date(2099, 12, 31),
                    *[start + timedelta(n) for n in (-1, 0, 6, 28, 29, 30, 400)],
                ]
            )
        choices = {
            "plan_id": [1, 2, 3, 4],
            "date_of_birth": BIRTH_DATES,
            "quantity": [1, 1, 1, 1, 1, 2, 2, 3, 0, -1],
            "systolic_bp": [59, 60, 90, 120, 121, 139, 140, 150, 260, 261, -5],
            "diastolic_bp": [29, 30, 70, 80, 80, 89, 90, 160, 161],
            "heart_rate_bpm": [19, 20, 70, 80, 90, 250, 251],
        }
        if field.name in choices:
            return self.pick(choices[field.name])
        generators_by_type = {
            StringType: lambda: self.text(field.name),
            DateType: self.day,
            TimestampNTZType: self.time,
            DecimalType: lambda: Decimal(self.pick(AMOUNTS)),
            BooleanType: lambda: self.chance(0.5),
        }
        return generators_by_type[type(field.dtype)]()

    def row(self, table: str) -> dict:
        row = {}
        for index, field in enumerate(TABLES[table].fields):
            nullable = index > 0 and field.name not in NON_NULL_COLUMNS
            row[field.name] = (
                None if nullable and self.chance(0.03) else self.value(field, row)
            )
        for nested_table, (parent, column) in NESTED.items():
            if parent == table and self.chance(0.9):
                row[column] = self.repeated(
                    [self.row(nested_table) for _ in range(self.random.randrange(7))]
                )
        return row

    def repeated(self, rows: list[dict]) -> list[dict]:
        return rows + [row for row in rows if self.chance(0.08)]

    def table(self, name: str) -> list[dict]:
        id_column = TABLES[name].own_id
        rows = [
            self.row(name) | ({id_column: row_id} if id_column else {})
            for row_id in self.ids[name]
        ]
        rows = rows if id_column else self.repeated(rows)
        return self.random.sample(rows, len(rows))

    def payload(self, table: str) -> str | None:
        if self.chance(0.06):
            return self.pick(MALFORMED_PAYLOADS)
        entries = []
        for column, value in self.row(table).items():
            if not isinstance(value, list) and self.chance(
                0.9 if TABLES[table][column].required else 0.6
            ):
                literal = None if value is None else str(value)
                if isinstance(value, datetime):
                    literal = literal[: self.pick([10, 16, 19])]
                if self.chance(0.05):
                    entries.append(
                        (
                            self.pick([column, column.upper()]),
                            self.pick(EDGE_CASE_LITERALS),
                        )
                    )
                entries.append(
                    (
                        column,
                        (
                            self.pick([*EDGE_CASE_LITERALS, 7, True])
                            if self.chance(0.04)
                            else literal
                        ),
                    )
                )
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {json.dumps(value)}" for key, value in entries
            )
            + "}"
        )

    def requests(self) -> list[dict]:
        requests, batch_id, operation = [], 0, None
        for request_id in range(1, 4000, 2):
            if operation is None or self.chance(0.6):
                batch_id += self.chance(0.9)
                tables = [
                    *STORED_TABLES,
                    "invoice",
                    "invoice",
                    "patient",
                    "patient",
                    "Patient",
                    "staff_assignment",
                    "",
                ]
                operation = self.pick(
                    ["INSERT", "INSERT", "UPDATE", "DELETE", "REKEY", "insert"]
                ), self.pick(tables)
            change_type, table = operation
            ids = {
                column: (
                    self.reference(parent)
                    if self.chance(0.4)
                    else self.pick([None, *self.ids[parent]])
                )
                for column, parent in TABLE_BY_ID_COLUMN.items()
                if column in CHANGE_REQUEST.columns
            }
            new_id = self.pick(
                [None, *[self.random.randrange(1, 3 * TABLE_SIZES.get(table, 5))] * 15]
            )
            header = {
                "request_id": request_id,
                "batch_id": batch_id,
                "submitted_at": self.time(),
                "new_id": new_id,
            }
            payload = self.payload(table if table in TABLE_SIZES else "patient")
            requests.append(
                {
                    **header,
                    **ids,
                    "change_type": change_type,
                    "target_table": table,
                    "payload": payload,
                }
            )
        requests = self.repeated(requests)
        return self.random.sample(requests, len(requests))

    def followups(self, tables: dict[str, list[dict]]) -> list[dict]:
        """Generate requests that repeatedly target a few rows and new ids, so their outcomes are interdependent."""
        new_ids = [5001, 5002, 5003]
        requests = []
        batch_id = 0
        target_rows = {}
        for name, spec in NORMAL_TABLES.items():
            valid_rows = [row for row in tables[name] if not is_invalid(spec, row)]
            target_rows[name] = valid_rows[:8] + tables[name][:2]
        for request_id in range(1, 500):
            batch_id += self.chance(0.75)
            spec = self.pick(list(NORMAL_TABLES.values()))
            change_type, row = self.pick(
                ["INSERT", "INSERT", "UPDATE", "DELETE", "REKEY"]
            ), self.pick(target_rows[spec.name])
            row = row | {
                column: self.pick(new_ids)
                for column in row
                if column in TABLE_BY_ID_COLUMN and self.chance(0.3)
            }
            random_values = {
                field.name: self.value(field, {})
                for field in spec.value_fields
                if self.chance(0.3)
            }
            values = self.pick(target_rows[spec.name]) | random_values
            payload = {
                name: value
                for name, value in values.items()
                if change_type == "INSERT" or self.chance(0.4)
            }
            header = {
                "request_id": request_id,
                "batch_id": batch_id - 3 * self.chance(0.05),
                "submitted_at": self.time(),
            }
            request = {
                "change_type": change_type,
                "target_table": spec.name,
                "payload": json.dumps(payload, default=str),
            }
            requests.append(
                row
                | header
                | request
                | {"new_id": self.pick([*new_ids, values.get(spec.own_id)])}
            )
        return self.repeated(requests)


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    generator = _ClinicDataGenerator(seed)
    tables = {
        **{name: generator.table(name) for name in TABLE_SIZES},
        "change_request": generator.requests(),
    }
    for parent, column in NESTED.values():
        tables[parent][0].setdefault(column, []).append(None)
    tables["followup_request"] = generator.followups(normalize_tables(tables))
    claims = [
        row if generator.chance(0.7) else generator.row("visit_procedure")
        for row in tables["visit_procedure"]
    ]
    return tables | {
        "claim_line": [
            row | {"claim_line_id": line_id} for line_id, row in enumerate(claims)
        ]
    }
