"""Approximate analytics using sketches and sampling."""

from wardlake.estimates.sampling import invoice_audit_sample
from wardlake.estimates.sketches import (
    approx_distinct_patients,
    approx_frequent_keys,
    approx_invoice_quantiles,
)

__all__ = [
    "approx_distinct_patients",
    "approx_frequent_keys",
    "approx_invoice_quantiles",
    "invoice_audit_sample",
]
