"""Column expressions shared by the jobs. All use Spark built-in functions and run in the JVM."""

from wardlake.functions.calendar import (
    age_in_years,
    calendar_days,
    calendar_months,
    day_number,
    holds_on,
    month_label,
    month_range,
    month_start,
    seconds_between,
)
from wardlake.functions.clinical import (
    CHARGES,
    TOTAL,
    balance,
    charge,
    is_completed,
    is_emergency,
    is_high_pressure,
    is_not_void,
    is_plausible_pressure,
    money_sum,
    patient_name,
)
from wardlake.functions.logic import all_of, any_of, labels_where, ratio_rounded_up
from wardlake.functions.text import (
    fold,
    has_code,
    has_prefix,
    lacks_code,
    number_or_label,
)

__all__ = [
    "CHARGES",
    "TOTAL",
    "age_in_years",
    "all_of",
    "any_of",
    "balance",
    "calendar_days",
    "calendar_months",
    "charge",
    "day_number",
    "fold",
    "has_code",
    "has_prefix",
    "holds_on",
    "is_completed",
    "is_emergency",
    "is_high_pressure",
    "is_not_void",
    "is_plausible_pressure",
    "labels_where",
    "lacks_code",
    "money_sum",
    "month_label",
    "month_range",
    "month_start",
    "number_or_label",
    "patient_name",
    "ratio_rounded_up",
    "seconds_between",
]
