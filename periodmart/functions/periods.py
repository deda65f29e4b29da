"""Period labels: ``yyyyMMdd`` (day), ``yyyyMM`` (month) and ``yyyyMMddHHmmss``.

Labels are parsed to dates before any comparison or arithmetic, so labels of
different grains are never compared as text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAIN_FORMATS = {"D": "yyyyMMdd", "M": "yyyyMM", "S": "yyyyMMddHHmmss"}
_PY_FORMATS = {"D": "%Y%m%d", "M": "%Y%m", "S": "%Y%m%d%H%M%S"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_date(label, grain: str = "D") -> Column:
    """The first day of a period label as a DATE (NULL when it does not parse)."""
    return F.to_date(F.try_to_timestamp(_col(label), F.lit(GRAIN_FORMATS[grain])))


def period_of(ts, grain: str = "D") -> Column:
    """Format a date or timestamp as a period label of the given grain."""
    return F.date_format(_col(ts), GRAIN_FORMATS[grain])


def shift_period(label, n: int, grain: str = "D") -> Column:
    """Move a label by ``n`` days (D) or months (M), keeping its grain."""
    d = period_date(label, grain)
    if grain == "D":
        return period_of(F.date_add(d, n), "D")
    if grain == "M":
        return period_of(F.add_months(d, n), "M")
    ts = F.try_to_timestamp(_col(label), F.lit(GRAIN_FORMATS["S"]))
    return period_of(ts + F.make_interval(secs=F.lit(n)), "S")


def month_label(label) -> Column:
    """The ``yyyyMM`` label of a day label."""
    return period_of(period_date(label, "D"), "M")


def label_to_date(label: str) -> date:
    """Parse a day label on the driver (job parameters only, never table data)."""
    return datetime.strptime(label, _PY_FORMATS["D"]).date()


def date_to_label(d: date) -> str:
    return d.strftime(_PY_FORMATS["D"])


def day_labels(first: str, last: str) -> list[str]:
    """All day labels from ``first`` to ``last`` inclusive (a job parameter range)."""
    start, end = label_to_date(first), label_to_date(last)
    return [date_to_label(start + timedelta(days=i)) for i in range((end - start).days + 1)]


def month_labels(first: str, last: str) -> list[str]:
    """All month labels from ``first`` to ``last`` inclusive, across year ends."""
    start, end = (int(label[:4]) * 12 + int(label[4:6]) - 1 for label in (first, last))
    return [f"{m // 12:04d}{m % 12 + 1:02d}" for m in range(start, end + 1)]


def previous_day_label(label: str) -> str:
    return date_to_label(label_to_date(label) - timedelta(days=1))


def check_day_label(label: str) -> str:
    """Validate a day label given as a job argument and return it."""
    label_to_date(label)
    if len(label) != 8:
        raise ValueError(f"not a yyyyMMdd label: {label!r}")
    return label
