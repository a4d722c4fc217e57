"""Insurance enrollment, coverage and payer reports."""

from wardlake.insurance.enrollment import coverage_spells, plan_member_months
from wardlake.insurance.in_force import payer_revenue_mix, payer_summary, visit_coverage

__all__ = [
    "coverage_spells",
    "payer_revenue_mix",
    "payer_summary",
    "plan_member_months",
    "visit_coverage",
]
