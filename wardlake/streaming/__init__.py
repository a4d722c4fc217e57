"""Structured Streaming jobs that incrementally update stored tables as files arrive in a raw table's folder.

By default, a job processes the files that have arrived since its last run and returns its result table.
No job uses a watermark, because late data must never be dropped. Results are independent of restarts,
arrival order and micro-batch boundaries.
"""

from wardlake.streaming.billing import (
    stream_monthly_billing,
    stream_patient_balances,
    stream_unbilled_visits,
)
from wardlake.streaming.intake import stream_request_intake
from wardlake.streaming.visits import stream_department_arrivals, stream_latest_vitals

__all__ = [
    "stream_department_arrivals",
    "stream_latest_vitals",
    "stream_monthly_billing",
    "stream_patient_balances",
    "stream_request_intake",
    "stream_unbilled_visits",
]
