"""The clinic's standard billing and patient reports, also exposed as SQL views and functions.

These reports read the tables as is, without status filtering or deduplication.
"""

from wardlake.reports.billing import (
    department_revenue_risk,
    patient_outstanding,
    patient_outstanding_correlated,
    procedure_pricing,
    top_billed_visits,
)
from wardlake.reports.catalog import (
    department_monthly_billing,
    monthly_department_revenue,
    patient_age,
    patient_bp_trend,
    yearly_collection_rate,
)
from wardlake.reports.patients import (
    latest_diagnosis,
    patient_ages,
    patient_utilization,
)

__all__ = [
    "department_monthly_billing",
    "department_revenue_risk",
    "latest_diagnosis",
    "monthly_department_revenue",
    "patient_age",
    "patient_ages",
    "patient_bp_trend",
    "patient_outstanding",
    "patient_outstanding_correlated",
    "patient_utilization",
    "procedure_pricing",
    "top_billed_visits",
    "yearly_collection_rate",
]
