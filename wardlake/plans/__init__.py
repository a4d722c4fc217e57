"""Resumable multi-stage pipelines that publish tables for downstream consumers."""

from wardlake.plans.databases import named_database
from wardlake.plans.insurance import insurance_load_and_report
from wardlake.plans.reporting import load_and_report, report_run
from wardlake.plans.summaries import monthly_billing_refresh, visit_fact_table

__all__ = [
    "insurance_load_and_report",
    "load_and_report",
    "monthly_billing_refresh",
    "named_database",
    "report_run",
    "visit_fact_table",
]
