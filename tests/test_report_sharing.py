"""Tests that reports run together reuse samples and joins and return the same rows as standalone runs."""

from datetime import date, datetime
from decimal import Decimal
from unittest import mock

from tests.support import (
    assert_same_rows,
    query_expected_rows,
    write_tables,
    written_plans,
)
from wardlake import plans, reports
from wardlake.reports.catalog import BILLING_TOTALS, REVENUE_FUNCTION, billing_totals
from wardlake.sources import Store, open_tables

MONTHLY_REPORTS = ("department_monthly_billing", "monthly_department_revenue")


def test_report_run_reuses_table_samples_and_monthly_report_join(
    distributed, hostile_dir, tmp_path
):
    db = open_tables(distributed, hostile_dir)
    df_class = type(db["invoice"])
    with mock.patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    ) as sample_spy:
        with written_plans() as query_plans:
            plans.report_run(distributed, db, str(tmp_path))
    sample_plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan().toString()
        for call in sample_spy.call_args_list
    ]
    assert sum("scheduled_start" in plan for plan in sample_plans) == 1
    monthly_plans = [plan for plan in query_plans if "total_billed_amount" in plan]
    assert len(monthly_plans) == 2 and not any(
        "invoice.parquet" in plan for plan in monthly_plans
    )
    for name in (*MONTHLY_REPORTS, "latest_diagnosis"):
        assert_same_rows(
            Store(distributed, str(tmp_path))[name],
            query_expected_rows(hostile_dir, name),
        )

    start, end = date(2025, 7, 10), date(2025, 9, 20)
    sql_rows = distributed.sql(
        f"SELECT * FROM {REVENUE_FUNCTION}('{start}', '{end}')"
    ).collect()
    assert (
        sql_rows
        == reports.monthly_department_revenue(
            distributed, db, start=start, end=end
        ).collect()
    )


def test_preaggregated_totals_match_source_for_dirty_invoices_and_partial_month(
    spark, tmp_path
):
    starts = [
        None,
        *(datetime(2025, 3, day, hour) for day in (9, 10, 20, 21) for hour in (0, 23)),
    ]
    invoices = [
        {"invoice_id": 1, "visit_id": visit_id, "total_amount": amount}
        for visit_id in (None, *range(len(starts) + 1))
        for amount in (None, Decimal("99999999.99"), Decimal("99999999.99"))
    ]
    tables = {
        "department": [
            {"department_id": 1, "name": "Rhythm Unit"},
            {"department_id": 1, "name": None},
        ],
        "clinical_visit": [
            {"visit_id": n, "department_id": 1, "visit_start": ts}
            for n, ts in enumerate(starts)
        ],
        "invoice": invoices,
    }
    db = open_tables(spark, write_tables(tmp_path, tables))
    period = (date(2025, 3, 10), date(2025, 3, 20))
    totals = {BILLING_TOTALS: billing_totals(db, *period)}
    for name, parameters, counts in zip(
        MONTHLY_REPORTS, ({}, dict(zip(("start", "end"), period))), ({3, 24}, {12})
    ):
        standalone_df, shared_df = (
            getattr(reports, name)(spark, source, **parameters)
            for source in (db, totals)
        )
        assert (
            shared_df.dtypes == standalone_df.dtypes
            and standalone_df.dtypes[-1][1] == "decimal(20,2)"
        )
        assert_same_rows(shared_df, standalone_df)
        assert {row.total_invoices for row in shared_df.collect()} == counts
