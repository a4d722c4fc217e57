"""Prediction, segmentation and scoring models, trained on full tables with Spark MLlib.

Each predictive job trains on rows before a cutoff date and scores the later rows as a holdout set. It
publishes its ``predictions`` and a ``quality`` table comparing the model with a naive baseline on that set.
"""

from wardlake.models.anomalies import billing_anomaly_scores
from wardlake.models.complaints import diagnosis_from_complaint
from wardlake.models.demand import visit_demand_forecast
from wardlake.models.outcomes import (
    no_show_model,
    unpaid_invoice_model,
    visit_duration_model,
)
from wardlake.models.segments import patient_segments

__all__ = [
    "billing_anomaly_scores",
    "diagnosis_from_complaint",
    "no_show_model",
    "patient_segments",
    "unpaid_invoice_model",
    "visit_demand_forecast",
    "visit_duration_model",
]
