"""Clinical analytics on patient health and care pathways."""

from wardlake.clinical.blood_pressure import (
    bp_control_by_age,
    bp_rolling_change,
    patient_bp_slope,
)
from wardlake.clinical.diagnoses import diagnosis_pairs, diagnosis_prevalence
from wardlake.clinical.pathways import (
    care_episodes,
    cohort_retention,
    diagnostic_funnel,
    emergency_returns,
)

__all__ = [
    "bp_control_by_age",
    "bp_rolling_change",
    "care_episodes",
    "cohort_retention",
    "diagnosis_pairs",
    "diagnosis_prevalence",
    "diagnostic_funnel",
    "emergency_returns",
    "patient_bp_slope",
]
