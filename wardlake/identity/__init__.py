"""Entity resolution for patient records."""

from wardlake.identity.matching import (
    duplicate_patient_candidates,
    patient_identity_clusters,
)

__all__ = ["duplicate_patient_candidates", "patient_identity_clusters"]
