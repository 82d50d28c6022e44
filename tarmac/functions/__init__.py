"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, codegen friendly)."""

from tarmac.functions.parsing import (
    MISSING_TOKENS,
    DECIMAL_PATTERN,
    is_missing,
    parse_decimal,
    parse_iso_date,
    to_measure,
    to_small_int,
    hhmm_hour,
    late_label,
    is_weekend,
    route_key,
    safe_ratio,
    apply_threshold,
    calendar_features,
)

__all__ = [
    "MISSING_TOKENS",
    "DECIMAL_PATTERN",
    "is_missing",
    "parse_decimal",
    "parse_iso_date",
    "to_measure",
    "to_small_int",
    "hhmm_hour",
    "late_label",
    "is_weekend",
    "route_key",
    "safe_ratio",
    "apply_threshold",
    "calendar_features",
]
