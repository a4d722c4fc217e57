"""Business definitions shared across reports, as column expressions over the clinic schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import has_code, lacks_code

# Result types for sums of amounts (TOTAL) and sums of quantity * price (CHARGES).
TOTAL = "decimal(20,2)"
CHARGES = "decimal(31,2)"

# Blood pressure in mmHg: inclusive ranges of plausible readings, and high blood pressure thresholds.
SYSTOLIC_RANGE = (60, 260)
DIASTOLIC_RANGE = (30, 160)
HIGH_SYSTOLIC = 140
HIGH_DIASTOLIC = 90


def patient_name() -> Column:
    """Concatenate the first and last name as stored, returning null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name").alias("patient_name")


def balance() -> Column:
    """Return an invoice's outstanding balance, or null if either amount is null."""
    return F.col("total_amount") - F.col("paid_amount")


def charge() -> Column:
    """Return quantity times unit price for a performed procedure or an invoice line."""
    return F.col("quantity") * F.col("unit_price")


def money_sum(amount: Column | str, *, or_zero: bool = False) -> Column:
    """Sum amounts exactly, casting to a fixed decimal type so that re-aggregation does not widen it."""
    total = F.sum(amount)
    return (F.coalesce(total, F.lit(0)) if or_zero else total).cast(TOTAL)


def is_completed() -> Column:
    """Check whether the visit status is COMPLETED."""
    return has_code("visit_status", "COMPLETED")


def is_emergency() -> Column:
    """Check whether the visit type is EMERGENCY."""
    return has_code("visit_type", "EMERGENCY")


def is_not_void() -> Column:
    """Check that the invoice status is not VOID. A null status counts as not void."""
    return lacks_code("invoice_status", "VOID")


def is_plausible_pressure(
    systolic_col: str = "systolic_bp", diastolic_col: str = "diastolic_bp"
) -> Column:
    """Check whether a reading is physiologically plausible, returning null if a missing value leaves it unknown."""
    systolic = F.col(systolic_col)
    diastolic = F.col(diastolic_col)
    return (
        systolic.between(*SYSTOLIC_RANGE)
        & diastolic.between(*DIASTOLIC_RANGE)
        & (systolic > diastolic)
    )


def is_high_pressure(reading: Column) -> Column:
    """Check whether a reading struct has ``systolic_bp`` >= 140 or ``diastolic_bp`` >= 90."""
    return (reading["systolic_bp"] >= HIGH_SYSTOLIC) | (
        reading["diastolic_bp"] >= HIGH_DIASTOLIC
    )
