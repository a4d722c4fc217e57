"""Table maintenance jobs: deletes, key updates, merges, upserts and retention.

Each job leaves its input unchanged and publishes the modified tables as a single new snapshot. The output
directory can be the source of any other job, which then reads the unmodified tables from the original input.
"""

from wardlake.maintenance.by_keys import delete_by_keys, renumber_ids
from wardlake.maintenance.deletes import (
    delete_cascade,
    delete_restrict,
    delete_set_null,
)
from wardlake.maintenance.invoices import invoice_change_merge
from wardlake.maintenance.patients import (
    merge_duplicate_patients,
    patient_contact_history,
    patient_upsert,
)
from wardlake.maintenance.rekeys import key_change_chains, update_cascade
from wardlake.maintenance.retention import retention_purge

__all__ = [
    "delete_by_keys",
    "delete_cascade",
    "delete_restrict",
    "delete_set_null",
    "invoice_change_merge",
    "key_change_chains",
    "merge_duplicate_patients",
    "patient_contact_history",
    "patient_upsert",
    "renumber_ids",
    "retention_purge",
    "update_cascade",
]
