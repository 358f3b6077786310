"""Status labels: recency bands, thresholds and risk levels.

These are ``Column`` builders, so a report can put several of them into one
aggregate or projection. A NULL input never matches a band and falls to the
last label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: str | dt.date | None) -> Column:
    """A fixed reporting day, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def days_since(latest: str | Column, as_of: str | dt.date | None) -> Column:
    """Whole days from ``latest`` to the reporting day (negative if later)."""
    return F.datediff(as_of_date(as_of), _col(latest))


def recency_status(days: str | Column, active_days: int = 30, dormant_days: int = 60,
                   labels: tuple[str, str, str] = ("Active", "Dormant", "Inactive")) -> Column:
    """Active up to ``active_days`` (future days too), Dormant up to ``dormant_days``."""
    d = _col(days)
    return (F.when(d <= active_days, labels[0])
             .when(d <= dormant_days, labels[1])
             .otherwise(labels[2]))


def threshold_count(value: str | Column, above: float) -> Column:
    """Aggregate: rows strictly above ``above`` (0 when none; NULL never counts)."""
    return F.count_if(_col(value) > F.lit(above))


def risk_level(temperature: str | Column, oxygen: str | Column, fever: float = 100.4,
               low_oxygen: float = 95) -> Column:
    """High Risk on fever, else Medium Risk on low oxygen, else Normal."""
    return (F.when(_col(temperature) > F.lit(fever), "High Risk")
             .when(_col(oxygen) < F.lit(low_oxygen), "Medium Risk")
             .otherwise("Normal"))
