"""Operational listings and aggregates for the front desk and the billing office."""

from wardlake.listings.linked import (
    billed_visits,
    invoice_register,
    most_recent_visits,
    patient_balances,
    patient_billed_totals,
    patient_charts,
    visit_balances,
    visit_pressure_labels,
    visits_and_invoices,
)
from wardlake.listings.rankings import (
    collection_worklist,
    monthly_invoice_ranks,
    top_department_invoices,
)
from wardlake.listings.records import (
    alarming_vitals,
    invoice_balances,
    invoice_payment_states,
    large_open_invoices,
    moderate_balances,
    patient_names,
    patients_in_series,
    requested_procedures,
    table_rows,
    unattended_visits,
    unfinished_visits,
    visit_log,
    visit_months,
)
from wardlake.listings.totals import (
    costly_departments,
    daily_invoice_totals,
    department_reach,
    frequent_visitors,
    last_visit_times,
    mean_procedure_prices,
    mean_visit_prices,
    monthly_visit_counts,
    procedures_per_visit,
    provider_caseloads,
    visit_count_distribution,
)

__all__ = [
    "alarming_vitals",
    "billed_visits",
    "collection_worklist",
    "costly_departments",
    "daily_invoice_totals",
    "department_reach",
    "frequent_visitors",
    "invoice_balances",
    "invoice_payment_states",
    "invoice_register",
    "large_open_invoices",
    "last_visit_times",
    "mean_procedure_prices",
    "mean_visit_prices",
    "moderate_balances",
    "monthly_invoice_ranks",
    "monthly_visit_counts",
    "most_recent_visits",
    "patient_balances",
    "patient_billed_totals",
    "patient_charts",
    "patient_names",
    "patients_in_series",
    "procedures_per_visit",
    "provider_caseloads",
    "requested_procedures",
    "table_rows",
    "top_department_invoices",
    "unattended_visits",
    "unfinished_visits",
    "visit_balances",
    "visit_count_distribution",
    "visit_log",
    "visit_months",
    "visit_pressure_labels",
    "visits_and_invoices",
]
