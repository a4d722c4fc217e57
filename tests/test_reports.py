"""Tests for the standard reports on small datasets with hand-calculated results. All names are fictitious."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    query_expected_rows,
    failing_writes,
    collect_rows,
    collect_tuples,
    write_tables,
)
from wardlake import plans, reports
from wardlake.reports.catalog import register_catalog
from wardlake.sources import Store

LIST_PRICES = {1: 120, 2: 35, 3: 180, 4: 210}
BIRTH_DATES = {1: date(1982, 5, 14), 2: date(2000, 2, 29), 3: date(2030, 1, 1), 4: None}


def make_visit(
    patient=1,
    department=1,
    start="2025-06-01",
    systolic=(),
    diagnoses=(),
    charges=(),
    bills=(),
) -> dict:
    """Build rows for a visit and its vitals, diagnosis IDs, (procedure, price) charges and (billed, paid) invoices."""
    visit_row = {
        "patient_id": patient,
        "department_id": department,
        "visit_start": datetime.fromisoformat(start),
    }
    return {
        "clinical_visit": [visit_row],
        "visit_vitals": [{"systolic_bp": value} for value in systolic],
        "visit_diagnosis": [
            {"diagnosis_id": diagnosis_id} for diagnosis_id in diagnoses
        ],
        "visit_procedure": [
            {"procedure_id": proc_id, "unit_price": Decimal(price)}
            for proc_id, price in charges
        ],
        "invoice": [
            {"total_amount": Decimal(total), "paid_amount": Decimal(paid)}
            for total, paid in bills
        ],
    }


@pytest.fixture
def clinic_of(tmp_path):
    def write_clinic_tables(*visits: dict) -> str:
        tables = {
            "department": [
                {"department_id": n, "name": f"Unit {n}"} for n in range(1, 8)
            ],
            "patient": [
                {
                    "patient_id": n,
                    "mrn": f"R{n}",
                    "first_name": "Pat",
                    "last_name": f"No{n}",
                    "date_of_birth": dob,
                }
                for n, dob in BIRTH_DATES.items()
            ],
            "diagnosis": [
                {"diagnosis_id": n, "icd10_code": f"X{n}", "name": f"Finding {n}"}
                for n in (1, 2, 3)
            ],
            "procedure_master": [
                {
                    "procedure_id": n,
                    "proc_code": f"P{n}",
                    "name": f"Test {n}",
                    "base_price": Decimal(price),
                }
                for n, price in LIST_PRICES.items()
            ],
        }
        for visit_id, rows_by_table in enumerate(visits, 1):
            for table, rows in rows_by_table.items():
                tables.setdefault(table, []).extend(
                    {"visit_id": visit_id, **row} for row in rows
                )
        for invoice_id, invoice in enumerate(tables.get("invoice", []), 1):
            invoice["invoice_id"] = invoice_id
        return write_tables(tmp_path, tables)

    return write_clinic_tables


def test_revenue_risk_band_boundaries(spark, clinic_of):
    balances = {1: "0.99", 2: "1.00", 3: "200.00", 4: "200.01", 6: "999"}
    billed_visits = [
        make_visit(department=dept_id, bills=[(amount, 0)])
        for dept_id, amount in balances.items()
    ]
    source = clinic_of(
        *billed_visits,
        *[make_visit(department=dept_id) for dept_id in (1, 2, 3, 4, 5, 5)],
    )
    risk_df = reports.department_revenue_risk(spark, source)
    assert collect_tuples(
        risk_df,
        "department_name",
        "total_invoices",
        "total_outstanding",
        "outstanding_risk",
    ) == [
        ("Unit 4", 1, Decimal("200.01"), "HIGH_OUTSTANDING"),
        ("Unit 3", 1, 200, "MEDIUM_OUTSTANDING"),
        ("Unit 2", 1, 1, "MEDIUM_OUTSTANDING"),
        ("Unit 1", 1, Decimal("0.99"), "LOW_OR_NONE"),
        ("Unit 5", 0, None, "LOW_OR_NONE"),
    ]


def test_utilization_weights_readings_by_procedure_count(spark, clinic_of):
    source = clinic_of(
        make_visit(patient=1, systolic=[145], charges=[(1, 120), (2, 35)]),
        make_visit(patient=1, systolic=[138], charges=[(2, 35)]),
        make_visit(patient=2, systolic=[120]),
        make_visit(patient=2, systolic=[121, None]),
        make_visit(patient=3),
    )
    assert collect_tuples(
        reports.patient_utilization(spark, source).drop("mrn", "patient_id")
    ) == [
        ("Pat No1", 2, 3, "143", "HIGH_UTILIZATION"),
        ("Pat No2", 2, 0, "121", "MEDIUM_UTILIZATION"),
        ("Pat No3", 1, 0, "Not recorded", "LOW_UTILIZATION"),
        ("Pat No4", 0, 0, "Not recorded", "LOW_UTILIZATION"),
    ]


def test_pricing_includes_only_procedures_strictly_above_overall_mean(spark, clinic_of):
    source = clinic_of(
        make_visit(
            charges=[
                (1, 120),
                (3, "180.01"),
                (3, 180),
                (3, 180),
                (4, 200),
                (2, 100),
                (9, "-260.01"),
            ]
        )
    )
    pricing_df = reports.procedure_pricing(spark, source)
    assert collect_tuples(
        pricing_df, "proc_code", "avg_charged_price", "pricing_position"
    ) == [
        ("P4", 200, "BELOW_BASE"),
        ("P3", 180, "ABOVE_BASE"),
        ("P1", 120, "AT_BASE"),
    ]


def test_latest_diagnosis_ignores_earlier_visits_and_includes_ties(spark, clinic_of):
    tied = make_visit(patient=2, start="2025-08-01", diagnoses=[2])
    source = clinic_of(
        make_visit(diagnoses=[1]),
        make_visit(start="2025-07-01"),
        make_visit(patient=2, diagnoses=[3]),
        tied,
        tied,
    )
    assert collect_tuples(
        reports.latest_diagnosis(spark, source), "patient_id", "icd10_code"
    ) == [(2, "X2"), (2, "X2")]


def test_top_billed_visits_includes_ties(spark, clinic_of):
    source = clinic_of(
        *[make_visit(bills=[(amount, 0)]) for amount in (7, 9, 6, 8, 7)],
        make_visit(patient=99, bills=[(50, 0)]),
    )
    top_visits_df = reports.top_billed_visits(spark, source)
    assert collect_tuples(top_visits_df, "total_amount", "bill_rank_in_month") == [
        (9, 1),
        (8, 2),
        (7, 3),
        (7, 3),
    ]


@pytest.mark.parametrize(
    "report", [reports.patient_outstanding, reports.patient_outstanding_correlated]
)
def test_outstanding_balance_must_exceed_threshold(spark, clinic_of, report):
    source = clinic_of(
        make_visit(bills=[(100, 0)]),
        make_visit(patient=2, bills=[("110.01", 0), (5, 15)]),
        make_visit(patient=2),
    )
    assert collect_tuples(report(spark, source)) == [
        (2, "R2", "Pat No2", Decimal("100.01"), 2)
    ]


def test_revenue_date_range_includes_full_start_and_end_days(spark, clinic_of):
    starts = [
        "2025-06-09 23:59:59",
        "2025-06-10 00:00",
        "2025-07-20 23:59:59",
        "2025-07-21 00:00",
    ]
    source = clinic_of(*[make_visit(start=start, bills=[(10, 4)]) for start in starts])
    start_date = date(2025, 6, 10)
    end_date = date(2025, 7, 20)
    revenue_df = reports.monthly_department_revenue(
        spark, source, start=start_date, end=end_date
    )
    assert collect_tuples(revenue_df) == [
        ("Unit 1", "2025-06", 1, 10, 4),
        ("Unit 1", "2025-07", 1, 10, 4),
    ]
    assert reports.monthly_department_revenue(
        spark, source, start=end_date, end=start_date
    ).isEmpty()


def test_patient_ages(spark, clinic_of):
    source = clinic_of()
    ages_df = reports.patient_ages(spark, source, as_of=date(2021, 2, 28))
    assert collect_tuples(ages_df, "patient_id", "age_years") == [
        (1, 38),
        (2, 20),
        (3, None),
        (4, None),
    ]
    assert collect_tuples(
        reports.patient_age(spark, source, patient_id=2, as_of=date(2021, 3, 1))
    ) == [(21,)]
    assert collect_tuples(reports.patient_age(spark, source, patient_id=99)) == [
        (None,)
    ]


def test_catalog_exposes_tables_views_and_functions_to_sql(spark, hostile_dir):
    register_catalog(spark, hostile_dir, as_of=date(2026, 2, 28))
    statements = {
        "patient_ages": "SELECT patient_id, mrn, fn_patient_age_years(patient_id) AS age_years FROM patient",
        "monthly_department_revenue": "SELECT * FROM sp_monthly_department_revenue('2025-06-01', '2026-02-28')",
        "department_monthly_billing": "SELECT * FROM vw_department_monthly_billing",
        "patient_bp_trend": "SELECT * FROM vw_patient_bp_trend",
    }
    for name, sql in statements.items():
        assert_same_rows(spark.sql(sql), query_expected_rows(hostile_dir, name))


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("department_monthly_billing", ["billing_month", "department_name"], False),
        ("monthly_department_revenue", ["billing_month", "department_name"], False),
        ("patient_bp_trend", ["patient_id", "visit_date"], False),
        ("department_revenue_risk", ["total_outstanding", "total_billed"], True),
        ("patient_utilization", ["visit_count", "procedure_events"], True),
        ("procedure_pricing", ["avg_charged_price"], True),
        ("latest_diagnosis", ["patient_id"], False),
        ("top_billed_visits", ["visit_month", "bill_rank_in_month"], False),
        ("patient_outstanding", ["total_outstanding"], True),
        ("patient_ages", ["age_years"], True),
    ],
)
def test_reports_are_sorted_with_nulls_lowest(
    spark, hostile_dir, name, columns, descending
):
    rows = collect_rows(getattr(reports, name)(spark, hostile_dir))
    sort_keys = [
        [(row[column] is not None, row[column]) for column in columns] for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_report_run_recomputes_only_missing_or_stale_reports(
    spark, hostile_dir, tmp_path
):
    output = str(tmp_path)
    with failing_writes("latest_diagnosis"), pytest.raises(InterruptedError):
        plans.report_run(spark, hostile_dir, output)
    first_run_files = Store(spark, output).files
    assert len(first_run_files) == 9 and "latest_diagnosis" not in first_run_files

    result_df = plans.report_run(spark, hostile_dir, output, as_of=date(2030, 1, 1))
    assert_same_rows(result_df, query_expected_rows(hostile_dir, "report_run"))
    recomputed = {
        name
        for name, files in Store(spark, output).files.items()
        if files != first_run_files.get(name)
    }
    assert recomputed == {"latest_diagnosis", "patient_ages"}
