"""Column builders shared by the operators and jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from eventlens.functions.columns import (
    avg_gap_days,
    iso_date,
    month_start,
    norm_upper,
    round_half_away,
    utc_day,
    whole_seconds,
)

__all__ = [
    "avg_gap_days",
    "iso_date",
    "month_start",
    "norm_upper",
    "round_half_away",
    "utc_day",
    "whole_seconds",
]
