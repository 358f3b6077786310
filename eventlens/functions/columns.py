"""Column expressions for dates, money and labels.

Feeds carry dates as text. A date text is accepted only when, after trimming
white space, it is a real calendar day written ``yyyy-MM-dd``; everything else
(other layouts, en dashes, empty text, 2024-02-30, NULL) becomes NULL. The
pattern is checked before parsing so the result never depends on how lenient
the date parser is, and ``try_to_date`` keeps bad days from raising under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """Strictly parsed ``yyyy-MM-dd`` text as a DATE, NULL when invalid."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone.

    Computed from epoch microseconds (days since 1970-01-01), so it does not
    depend on ``spark.sql.session.timeZone``.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
                                 .cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def whole_seconds(ts: str | Column) -> Column:
    """Epoch seconds of a timestamp, cut down to the whole second."""
    return F.unix_seconds(_col(ts))


def norm_upper(c: str | Column) -> Column:
    """Text trimmed of surrounding spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def round_half_away(total: str | Column, count: str | Column) -> Column:
    """``total / count`` rounded to a whole number, halves away from zero.

    Exact integer arithmetic, so a mean such as 2.5 cannot drift below the half
    through floating point: ``sign(t) * floor((2|t| + n) / 2n)``, the floor
    taken by removing the remainder before an exact decimal division. NULL when
    ``count`` is 0 or NULL.
    """
    t = _col(total).cast("long")
    n = _col(count).cast("long")
    mag = F.abs(t) * 2 + n
    d = n * 2
    q = ((mag - F.pmod(mag, d)).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    return F.when(n > 0, F.signum(t).cast("long") * q)


def avg_gap_days(first: str | Column, last: str | Column, n: str | Column) -> Column:
    """Mean days between consecutive dated rows: (last - first) / (n - 1).

    The consecutive gaps of sorted dates add up to ``last - first``, so this
    equals the mean of the ``lag`` gaps (same-day rows give gaps of 0) while
    needing only a partial aggregate. NULL for a single row.
    """
    span = F.datediff(_col(last), _col(first)).cast("double")
    return F.try_divide(span, (_col(n) - 1).cast("double"))
