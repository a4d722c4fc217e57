"""Revenue cycle analytics: charges, claims, receivables and revenue trends."""

from wardlake.revenue.charges import (
    charge_capture_gaps,
    invoice_line_reconciliation,
    price_outliers,
    procedure_bundles,
)
from wardlake.revenue.claims import overclaiming_providers
from wardlake.revenue.receivables import (
    patient_statement,
    receivables_aging,
    time_to_payment_curve,
)
from wardlake.revenue.trends import (
    department_revenue_growth,
    revenue_concentration,
    revenue_rollup,
)

__all__ = [
    "charge_capture_gaps",
    "department_revenue_growth",
    "invoice_line_reconciliation",
    "overclaiming_providers",
    "patient_statement",
    "price_outliers",
    "procedure_bundles",
    "receivables_aging",
    "revenue_concentration",
    "revenue_rollup",
    "time_to_payment_curve",
]
