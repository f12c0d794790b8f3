"""Scalar column functions shared by the jobs (all JVM-side expressions)."""

from tessera.functions.scalar import (
    calendar_parts,
    lenient_date,
    lenient_int,
    lenient_month,
    lenient_timestamp,
    normalize_rate,
    normalize_text,
    null_safe_flag,
    ratio,
    round_half_up,
    severity_label,
)

__all__ = [
    "calendar_parts", "lenient_date", "lenient_int", "lenient_month", "lenient_timestamp",
    "normalize_rate", "normalize_text", "null_safe_flag", "ratio", "round_half_up",
    "severity_label",
]
