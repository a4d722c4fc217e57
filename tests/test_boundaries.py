"""Boundary tests for each job threshold, with hand-computed expected values. All rows are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import collect_tuples, write_tables
from wardlake import clinical, insurance, listings, revenue

START = datetime(2025, 3, 1, 12)


def make_visit(visit_id: int, offset: timedelta, **overrides: object) -> dict:
    return {
        "visit_id": visit_id,
        "patient_id": 1,
        "visit_start": START + offset,
        "visit_status": "COMPLETED",
        **overrides,
    }


def test_emergency_return_window_is_720_hours_inclusive(spark, tmp_path):
    offsets = [timedelta(0), timedelta(hours=720), timedelta(hours=720, seconds=1)]
    visits = [
        make_visit(1, timedelta(0)),
        *[
            make_visit(n, offset, visit_type="EMERGENCY")
            for n, offset in enumerate(offsets, 2)
        ],
    ]
    source_dir = write_tables(tmp_path, {"clinical_visit": visits})
    returns_df = clinical.emergency_returns(spark, source_dir).filter("visit_id = 1")
    assert collect_tuples(
        returns_df, "n_returns", "return_visit_id", "seconds_to_return"
    ) == [(1, 3, 720 * 3600)]


def test_new_episode_starts_when_gap_exceeds_30_days(spark, tmp_path):
    visits = [
        make_visit(1, timedelta(0)),
        make_visit(2, timedelta(30, hours=11)),
        make_visit(3, timedelta(61, hours=-12)),
    ]
    episodes_df = clinical.care_episodes(
        spark, write_tables(tmp_path, {"clinical_visit": visits})
    )
    assert sorted(collect_tuples(episodes_df, "episode_no", "n_visits")) == [
        (1, 2),
        (2, 1),
    ]


def test_rolling_mean_includes_preceding_179_days(spark, tmp_path):
    systolic_by_day = {0: 100, 179: 120, 180: 170}
    tables = {
        "patient": [{"patient_id": 1}],
        "clinical_visit": [make_visit(day, timedelta(day)) for day in systolic_by_day],
        "visit_vitals": [
            {"visit_id": day, "systolic_bp": systolic, "diastolic_bp": 70}
            for day, systolic in systolic_by_day.items()
        ],
    }
    rolling_df = clinical.bp_rolling_change(spark, write_tables(tmp_path, tables))
    assert sorted(collect_tuples(rolling_df, "visit_id", "mean_systolic_180d")) == [
        (0, 100),
        (179, 110),
        (180, 145),
    ]


def test_adjacent_coverages_merge_and_one_day_gap_starts_new_spell(spark, tmp_path):
    periods = [(1, 1, 10), (2, 11, 20), (2, 22, 22)]
    coverages = [
        {
            "plan_id": plan_id,
            "start_date": date(2025, 1, start_day),
            "end_date": date(2025, 1, end_day),
        }
        for plan_id, start_day, end_day in periods
    ]
    source_dir = write_tables(
        tmp_path, {"patient": [{"patient_id": 1, "coverages": coverages}]}
    )
    spells = sorted(
        collect_tuples(
            insurance.coverage_spells(spark, source_dir),
            "spell_end",
            "n_plans",
            "gap_days",
        )
    )
    assert spells == [(date(2025, 1, 20), 2, None), (date(2025, 1, 22), 1, 1)]


def test_aging_bucket_boundaries(spark, tmp_path):
    issue_times = [
        datetime(2026, 3, 31, 23) - timedelta(age)
        for age in (0, 30, 31, 60, 61, 90, 91, -1)
    ]
    invoices = [
        {
            "invoice_id": n,
            "issued_at": issued_at,
            "total_amount": Decimal(2**n),
            "paid_amount": Decimal(0),
        }
        for n, issued_at in enumerate([*issue_times, None])
    ]
    aging_df = revenue.receivables_aging(
        spark, write_tables(tmp_path, {"invoice": invoices})
    )
    expected = {
        "DAYS_0_30": 1 + 2,
        "DAYS_31_60": 4 + 8,
        "DAYS_61_90": 16 + 32,
        "OVER_90": 64,
        "UNDATED": 256,
    }
    assert dict(collect_tuples(aging_df, "age_bucket", "outstanding")) == expected


def test_worklist_sorts_by_largest_balance_then_oldest(spark, tmp_path):
    unpaid = [
        (1, 50, START),
        (2, 70, START),
        (3, 50, START - timedelta(1)),
        (4, 50, None),
        (5, 50, START),
    ]
    invoices = [
        {
            "invoice_id": invoice_id,
            "total_amount": Decimal(total),
            "paid_amount": Decimal(0),
            "issued_at": issued_at,
        }
        for invoice_id, total, issued_at in unpaid
    ]
    worklist_df = listings.collection_worklist(
        spark, write_tables(tmp_path, {"invoice": invoices})
    )
    assert collect_tuples(worklist_df, "invoice_id") == [(2,), (4,), (3,), (1,), (5,)]
