"""Reusable operators that plain Spark does not offer as one call: distributed dense
ranking and exact tiles, size-checked and skew-salted joins, point-in-time joins,
type-2 history merges and report-shaped data checks."""
