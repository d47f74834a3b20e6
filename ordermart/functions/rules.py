"""Business rules of the order model: status classes, labels and fixed parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses, by class. Completed orders count in sales; invalid orders are
# excluded from platform income; everything else is still in progress.
DELIVERED = "delivered"
CANCELED = "canceled"
INVALID_STATUSES = ("canceled", "unavailable")
IN_PROGRESS_STATUSES = ("shipped", "invoiced", "processing", "created", "approved")
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")

# Payment type that marks an undefined payment; kept as stored, only flagged.
NOT_DEFINED_PAYMENT = "not_defined"

# Fallback English category labels: no category at all, and a category with no translation.
UNCATEGORIZED = "uncategorized"
UNKNOWN_CATEGORY = "unknown"
FALLBACK_CATEGORIES = (UNCATEGORIZED, UNKNOWN_CATEGORY)

# Place given to a zip prefix that has no geolocation point.
UNKNOWN_PLACE = "unknown"

# Day offsets of the cohort retention report.
RETENTION_OFFSETS = (7, 30, 90)

# Rolling repurchase window length in days.
ROLLING_WINDOW_DAYS = 90

# RFM: frequency score by order count (1 order, 2 orders, 3 or more), the score from
# which a dimension counts as high, and the segment names keyed by (R, F, M) high.
F_SCORE_ONE, F_SCORE_TWO, F_SCORE_MANY = 2, 4, 5
HIGH_SCORE = 4
RFM_SEGMENTS = {
    (True, True, True): "key_value",
    (True, True, False): "general_value",
    (True, False, True): "key_develop",
    (True, False, False): "general_develop",
    (False, True, True): "key_retain",
    (False, True, False): "general_retain",
    (False, False, True): "key_win_back",
    (False, False, False): "general_win_back",
}


def is_valid_order(status: Column) -> Column:
    """1 when the status is known and not invalid (in-progress orders are valid), else 0."""
    return F.when(status.isNotNull() & ~status.isin(*INVALID_STATUSES), F.lit(1)).otherwise(F.lit(0))


def is_income(status: Column) -> Column:
    """Payments that count as platform income: status known and not invalid."""
    return status.isNotNull() & ~status.isin(*INVALID_STATUSES)
