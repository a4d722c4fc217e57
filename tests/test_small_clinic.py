"""End-to-end tests that insert 20 visits into an empty database and check reports against hand-calculated results.

Names, codes and member IDs are synthetic.
"""

from datetime import date, datetime

import pytest

from tests.support import collect_tuples
from wardlake import reports
from wardlake.loading.direct import RejectedInsertError, create_database, insert_rows
from wardlake.sources import Store, open_tables

NOW = datetime(2026, 3, 29, 2, 30)

# List prices of procedures 1 to 8, and birth dates of patients 1 to 15.
PRICES = [120, 35, 180, 210, 160, 80, 25, 60]
BIRTH_DATES = """
    1982-05-14 1975-11-02 1990-03-22 1968-07-09 1959-12-18 1987-09-01 1979-01-27 1995-06-30
    1963-02-11 1984-08-25 1971-04-03 1992-10-12 1980-06-18 1965-01-05 1957-09-29
""".split()

# Visits 1 to 20: patient, department, start, blood pressure, diagnoses, procedures, billed and paid.
VISITS = [
    (1, 1, "2025-06-01 09:00", (145, 95), [2, 1], [1, 2], (155, 155)),
    (1, 2, "2025-08-15 10:00", (138, 88), [8], [2], (35, 35)),
    (2, 1, "2025-06-05 11:00", (128, 82), [4, 3], [1, 5], (280, 80)),
    (3, 2, "2025-07-01 08:30", (135, 85), [5], [1, 3], (300, 0)),
    (4, 2, "2025-07-12 11:00", (150, 98), [1], [1], (120, 0)),
    (5, 1, "2025-08-10 09:30", (125, 80), [8], [6], None),
    (6, 1, "2025-09-01 14:00", (148, 92), [6], [1, 3], (300, 0)),
    (7, 2, "2025-10-12 10:00", (132, 86), [4], [5], None),
    (8, 1, "2025-11-20 09:00", (120, 78), [8], [8], (60, 60)),
    (9, 3, "2025-12-05 15:00", (122, 80), [7], [1], (120, 120)),
    (10, 2, "2026-01-10 12:00", (142, 90), [2], [1], None),
    (11, 1, "2025-06-18 09:00", (130, 84), [4], [5], (160, 160)),
    (12, 1, "2025-07-22 10:30", (140, 88), [5], [3], None),
    (13, 2, "2025-08-03 08:45", (155, 96), [1], [1], (120, 0)),
    (14, 2, "2025-09-14 11:00", (118, 76), [8], [1], None),
    (15, 1, "2025-10-05 09:30", None, [8], [1], None),
    (3, 1, "2025-11-02 09:15", None, [8], [4], (210, 0)),
    (5, 2, "2025-12-10 10:00", None, [1], [1], None),
    (1, 1, "2026-01-15 09:00", None, [7], [], None),
    (8, 1, "2026-02-01 09:00", None, [4], [], None),
]


def insert(spark, location: str, table: str, columns: str, rows: list[tuple]) -> None:
    df = spark.createDataFrame(
        [(index, *row) for index, row in enumerate(rows)], ["line", *columns.split()]
    )
    insert_rows(location, table, df, ["line"], NOW)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("small_clinic"))
    visits = []
    vitals = []
    diagnoses = []
    procedures = []
    invoices = []
    for visit_id, (
        patient_id,
        dept_id,
        start,
        bp,
        diagnosis_ids,
        procedure_ids,
        amounts,
    ) in enumerate(VISITS, 1):
        visits.append((patient_id, 1, dept_id, start, "OUTPATIENT"))
        vitals += [(visit_id, *bp)] if bp else []
        diagnoses += [(visit_id, diagnosis_id) for diagnosis_id in diagnosis_ids]
        procedures += [
            (visit_id, proc_id, PRICES[proc_id - 1]) for proc_id in procedure_ids
        ]
        invoices += [(visit_id, *amounts)] if amounts else []
    patients = [
        (f"R{n}", "Pat", f"No{n}", dob, "O") for n, dob in enumerate(BIRTH_DATES, 1)
    ]
    price_list = [
        (f"P{n}", f"Test {n}", "OTHER", price) for n, price in enumerate(PRICES, 1)
    ]

    create_database(spark, location)
    for insert_args in [
        (
            "department",
            "dept_code name",
            [(f"BHC-{n}", f"Unit {n}") for n in range(1, 5)],
        ),
        (
            "provider",
            "npi first_name last_name role",
            [("L1", "Doc", "One", "CARDIOLOGIST")],
        ),
        (
            "staff_assignment",
            "provider_id department_id start_date",
            [(1, 1, "2024-01-01")],
        ),
        ("patient", "mrn first_name last_name date_of_birth sex", patients),
        (
            "insurance_plan",
            "payer_name plan_name plan_type",
            [("Fund", "Basic", "PUBLIC")],
        ),
        (
            "insurance_coverage",
            "patient_id plan_id member_id start_date",
            [(1, 1, "M1", "2024-01-01")],
        ),
        (
            "clinical_visit",
            "patient_id provider_id department_id visit_start visit_type",
            visits,
        ),
        ("visit_vitals", "visit_id systolic_bp diastolic_bp", vitals),
        (
            "diagnosis",
            "icd10_code name",
            [(str(n), f"Finding {n}") for n in range(1, 9)],
        ),
        ("visit_diagnosis", "visit_id diagnosis_id", diagnoses),
        ("procedure_master", "proc_code name category base_price", price_list),
        ("visit_procedure", "visit_id procedure_id unit_price", procedures),
        ("invoice", "visit_id total_amount paid_amount", invoices),
        ("invoice_line", "invoice_id description unit_price", [(1, "Visit", 155)]),
    ]:
        insert(spark, location, *insert_args)
    return location


@pytest.mark.parametrize(
    ("bad_row", "fault"),
    [
        ((1, "5", "0"), "visit_id is taken"),
        ((6, "5", "0"), "visit_id is taken"),
        ((99, "5", "0"), "visit_id has no parent"),
        ((8, "5", "6"), "ck_invoice_paid"),
        ((8, "5", None), "paid_amount is null"),
        ((8, "5,00", "0"), "unreadable total_amount"),
    ],
)
def test_invalid_row_rejects_entire_insert(spark, database, bad_row, fault):
    version = Store(spark, database).version
    with pytest.raises(RejectedInsertError, match=f"Row 2 for invoice: {fault}"):
        insert(
            spark,
            database,
            "invoice",
            "visit_id total_amount paid_amount",
            [(6, "80", "0"), bad_row],
        )
    assert Store(spark, database).version == version


def test_insert_rejects_unparseable_foreign_key(spark, database):
    with pytest.raises(RejectedInsertError, match="unreadable procedure_id"):
        insert(
            spark,
            database,
            "invoice_line",
            "invoice_id description unit_price procedure_id",
            [(1, "X", 5, "abc")],
        )


def test_insert_casts_timestamps_and_numbers_to_schema_types(spark, tmp_path):
    create_database(spark, str(tmp_path))
    patient_sql = """
        SELECT 'R1' AS mrn, 'A' AS first_name, 'B' AS last_name, 'F' AS sex,
               TIMESTAMP_NTZ '1990-05-06 07:08:09' AS date_of_birth,
               TIMESTAMP_NTZ '2026-01-02 03:04:05.678' AS created_at
    """
    insert_rows(str(tmp_path), "patient", spark.sql(patient_sql), ["mrn"])
    insert(
        spark,
        str(tmp_path),
        "procedure_master",
        "proc_code name category base_price",
        [("P", "Dear", "ECG", 2e7)],
    )
    db = open_tables(spark, tmp_path)
    [(dob, created_at)] = collect_tuples(db["patient"], "date_of_birth", "created_at")
    assert (dob, created_at) == (date(1990, 5, 6), datetime(2026, 1, 2, 3, 4, 5))
    assert collect_tuples(db["procedure_master"], "base_price") == [(20_000_000,)]


@pytest.mark.parametrize(
    "report", [reports.department_monthly_billing, reports.monthly_department_revenue]
)
def test_monthly_billing(spark, database, report):
    assert collect_tuples(report(spark, database)) == [
        ("Unit 1", "2025-06", 3, 595, 395),
        ("Unit 2", "2025-07", 2, 420, 0),
        ("Unit 2", "2025-08", 2, 155, 35),
        ("Unit 1", "2025-09", 1, 300, 0),
        ("Unit 1", "2025-11", 2, 270, 60),
        ("Unit 3", "2025-12", 1, 120, 120),
    ]


def test_billing_reports(spark, database):
    assert collect_tuples(reports.department_revenue_risk(spark, database)) == [
        ("Unit 1", 11, 6, 1165, 455, 710, "HIGH_OUTSTANDING"),
        ("Unit 2", 8, 4, 575, 35, 540, "HIGH_OUTSTANDING"),
    ]
    pricing = collect_tuples(
        reports.procedure_pricing(spark, database).drop("procedure_name", "base_price")
    )
    assert pricing == [
        ("P4", 210, "AT_BASE"),
        ("P3", 180, "AT_BASE"),
        ("P5", 160, "AT_BASE"),
    ]
    top_visit_ids = [
        visit_id
        for (visit_id,) in collect_tuples(
            reports.top_billed_visits(spark, database), "visit_id"
        )
    ]
    assert top_visit_ids == [3, 12, 1, 4, 5, 14, 2, 7, 17, 9, 10]
    for report in (reports.patient_outstanding, reports.patient_outstanding_correlated):
        balances = collect_tuples(
            report(spark, database), "patient_id", "total_outstanding", "visit_count"
        )
        assert balances == [
            (3, 510, 2),
            (6, 300, 1),
            (2, 200, 1),
            (4, 120, 1),
            (13, 120, 1),
        ]


def test_patient_reports(spark, database):
    bp_trend = collect_tuples(
        reports.patient_bp_trend(spark, database), "systolic_bp", "diastolic_bp"
    )
    assert bp_trend == [bp for _, _, _, bp, *_ in VISITS[:15]]

    utilization = collect_tuples(
        reports.patient_utilization(spark, database).drop("mrn", "patient_name")
    )
    assert utilization[:5] == [
        (1, 3, 3, "143", "HIGH_UTILIZATION"),
        (3, 2, 3, "135", "HIGH_UTILIZATION"),
        (5, 2, 2, "125", "MEDIUM_UTILIZATION"),
        (8, 2, 1, "120", "MEDIUM_UTILIZATION"),
        (2, 1, 2, "128", "LOW_UTILIZATION"),
    ]
    assert utilization[14:] == [(15, 1, 1, "Not recorded", "LOW_UTILIZATION")]

    latest_diagnoses = sorted(
        collect_tuples(
            reports.latest_diagnosis(spark, database), "patient_id", "icd10_code"
        )
    )
    expected = "1:7 2:3 2:4 3:8 4:1 5:1 6:6 7:4 8:4 9:7 10:2 11:4 12:5 13:1 14:8 15:8"
    assert [
        f"{patient_id}:{code}" for patient_id, code in latest_diagnoses
    ] == expected.split()

    ages = sorted(
        collect_tuples(reports.patient_ages(spark, database), "patient_id", "age_years")
    )
    assert [age for _, age in ages] == [
        43,
        50,
        35,
        57,
        66,
        38,
        47,
        30,
        63,
        41,
        54,
        33,
        45,
        61,
        68,
    ]
