"""The whole reporting workload from one entry point."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import reports
from wardlake.loading.database import build_database
from wardlake.operators import (
    count_rows,
    estimated_bytes,
    expect_no_hot_key,
    prepare_lookups,
)
from wardlake.reports.catalog import (
    BILLING_TOTALS,
    billing_totals,
    create_billing_view,
    create_blood_pressure_view,
    create_revenue_function,
)
from wardlake.reports.patients import PERIOD_END, PERIOD_START
from wardlake.schema import STORED_TABLES
from wardlake.session import run_concurrently
from wardlake.sources import Source, Store, Tables, materialize, open_tables

_MONTHLY_REPORTS = (
    reports.department_monthly_billing,
    reports.monthly_department_revenue,
)


def _profile_visit_skew(db: Tables) -> None:
    """Find in one scan the hot keys for all the reports' joins of visits."""
    visits = db["clinical_visit"]
    tables = [
        db.ids("patient"),
        db.ids("department"),
        visits.select("patient_id", "visit_start"),
    ]
    prepare_lookups(
        visits,
        tables,
        [
            estimated_bytes(rows)
            for rows in (db["patient"], db["department"], tables[-1])
        ],
    )


def write_reports(
    db: Tables, store: Store, start: date, end: date, as_of: date
) -> list[str]:
    """Write the ten standard reports to ``store``, each as a step of its own, and return their names.

    A report becomes visible only once it is whole. One that an earlier run finished from the same
    tables and parameters is kept. Either way, the session has the two named views afterwards.
    """
    parameters: dict[Callable[..., DataFrame], dict[str, date]] = {
        reports.department_monthly_billing: {},
        reports.patient_bp_trend: {},
        reports.department_revenue_risk: {},
        reports.patient_utilization: {},
        reports.procedure_pricing: {},
        reports.latest_diagnosis: {},
        reports.top_billed_visits: {},
        reports.patient_outstanding: {},
        reports.monthly_department_revenue: {"start": start, "end": end},
        reports.patient_ages: {"as_of": as_of},
    }
    tables = db.fingerprint(STORED_TABLES)
    inputs = {report: f"{tables} {parameters[report]}" for report in parameters}

    def write(source: Source, report: Callable[..., DataFrame]) -> None:
        name = report.__name__
        make = partial(report, db.spark, source, **parameters[report])
        store.run_step(name, inputs[report], lambda: {name: store.write(name, make())})

    def write_monthly() -> None:
        """If both are due, they share one join of invoices to visits. Their names then go back to the tables."""
        both_due = all(
            store.progress.get(report.__name__) != inputs[report]
            for report in _MONTHLY_REPORTS
        )
        source = (
            {BILLING_TOTALS: materialize(billing_totals(db, start, end))}
            if both_due
            else db
        )
        try:
            run_concurrently(db.spark, partial(write, source), _MONTHLY_REPORTS)
        finally:
            create_billing_view(db)
            create_revenue_function(db)

    # The views come first, so that the reports find the tables sampled instead of each sampling them at once.
    _profile_visit_skew(db)
    create_billing_view(db)
    create_blood_pressure_view(db)
    others = [
        partial(write, db, report)
        for report in parameters
        if report not in _MONTHLY_REPORTS
    ]
    run_concurrently(db.spark, lambda job: job(), [write_monthly, *others])
    return [report.__name__ for report in parameters]


def report_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Write every standard report to its own folder, and return the rows and columns that each one holds."""
    store = Store(spark, output)
    written = {
        name: store[name]
        for name in write_reports(open_tables(spark, source), store, start, end, as_of)
    }
    widths = F.map_from_arrays(
        F.lit(list(written)), F.lit([len(rows.columns) for rows in written.values()])
    )
    return count_rows(written, "report_name").withColumn(
        "column_count", widths[F.col("report_name")]
    )


def load_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Build the database from raw tables, write every standard report on it, and return the risk report.

    The reports read only the published tables, so rejected rows and their dependants count nowhere.
    """
    store = build_database(open_tables(spark, source), output)
    published = open_tables(spark, store)
    # The load leaves a visit one invoice and one set of vitals at most.
    for name in ("invoice", "visit_vitals"):
        expect_no_hot_key(published[name], ["visit_id"])
    write_reports(published, store, start, end, as_of)
    risk = store["department_revenue_risk"]
    return risk.orderBy(
        F.desc("total_outstanding"), F.desc("total_billed"), "department_name"
    )
