"""Full-table audits of the declared constraints. Each returns a DataFrame of violations, empty if there are none."""

from wardlake.audits.requests import audit_code_prefix, audit_types

__all__ = [
    "audit_code_prefix",
    "audit_types",
]
