"""Display texts used by the dashboard datasets and month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Placeholder shown for a missing or zero figure (U+2014 EM DASH).
PLACEHOLDER = "—"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First instant of the UTC calendar month of ``ts``."""
    return F.date_trunc("month", _col(ts))


def month_text(ts: str | Column) -> Column:
    """UTC calendar month of ``ts`` as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def date_text(ts: str | Column) -> Column:
    """UTC date of ``ts`` as ``yyyy-MM-dd``, or the placeholder when NULL."""
    return F.coalesce(F.date_format(_col(ts), "yyyy-MM-dd"), F.lit(PLACEHOLDER))


def thousands_text(value: str | Column) -> Column:
    """Whole number with a comma every three digits; placeholder for 0 or NULL."""
    v = _col(value)
    return F.when(v.isNull() | (v == 0), F.lit(PLACEHOLDER)).otherwise(F.format_number(v, 0))


def iso_instant(text: str | Column) -> Column:
    """An ISO-8601 text read as an instant, honouring a ``Z`` or ``+hh:mm`` offset."""
    return _col(text).try_cast("timestamp")
