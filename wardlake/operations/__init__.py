"""Clinic operations reports: staffing, scheduling and occupancy."""

from wardlake.operations.scheduling import (
    appointment_adherence,
    department_peak_occupancy,
    provider_double_booking,
)
from wardlake.operations.staff import provider_productivity, visits_outside_assignment

__all__ = [
    "appointment_adherence",
    "department_peak_occupancy",
    "provider_double_booking",
    "provider_productivity",
    "visits_outside_assignment",
]
