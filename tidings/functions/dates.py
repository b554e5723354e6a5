"""Column expressions for the dates carried by posts and dated lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchors of the month periods used as TF-IDF documents, the reach around
# each anchor, and the period for days no anchor reaches.
DAY_ANCHORS = (15, 20, 25, 30)
DAY_RADIUS = 5
DEFAULT_BUCKET = 30

# How a post's time is written at the start of a dated text line.
DATED_LINE_TIME_FORMAT = "M/d/yyyy HH:mm"

# Accepted forms of a date token, month first, tried in this order.
# Timestamps written to CSV, with microseconds and an explicit zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

DATE_TOKEN_FORMATS = ("M/d/yyyy", "M/d/yy", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_token(value: Column | str) -> Column:
    """Everything before the first space ('' when the value starts with one)."""
    v = _col(value)
    return F.substring_index(v, " ", 1)


def after_date_token(value: Column | str) -> Column:
    """Everything after the first space; null when there is no space."""
    v = _col(value)
    pos = F.instr(v, " ")
    return F.when(pos > 0, F.substring(v, pos + 1, 1 << 30))


def parse_date_token(token: Column | str) -> Column:
    """A calendar date from ``M/d/yyyy``, ``M/d/yy`` (year 20yy) or ``yyyy-MM-dd``.

    Anything else -- day-first dates, ``yyyy/MM/dd``, ``nan``, '' -- gives null.
    """
    t = _col(token)
    written = t.rlike(r"\A([0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})|[0-9]{4}-[0-9]{2}-[0-9]{2})\z")
    return F.when(written, F.coalesce(*[F.call_function("try_to_date", t, F.lit(fmt)) for fmt in DATE_TOKEN_FORMATS]))


def parse_post_time(text: Column | str, optional_utc_suffix: bool = True) -> Column:
    """The UTC instant written as ``yyyy-MM-dd HH:mm:ss``, optionally ending ``+00:00``.

    The form in which timestamps are written to CSV, with a ``T`` and a zone, is
    read too, whatever its fraction of a second. Text that does not parse gives
    null.  The zone is part of the text, so the result does not depend on the session time zone.
    """
    t = _col(text)
    if optional_utc_suffix:
        t = F.regexp_replace(t, r"\+00:00$", "")
    plain = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    written = _col(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z")
    return F.coalesce(plain, F.when(written, _col(text).try_cast("timestamp")))


def day_bucket(
    day: Column | str,
    anchors: Sequence[int] = DAY_ANCHORS,
    radius: int = DAY_RADIUS,
    default: int = DEFAULT_BUCKET,
) -> Column:
    """The first anchor (in the listed order) within ``radius`` of the day of month.

    A null day gives a null bucket, never the default.  Written as a plain
    CASE chain so the result can safely feed later joins and filters.
    """
    d = _col(day)
    expr = F.when(d.isNull(), F.lit(None).cast("int"))
    for a in anchors:
        expr = expr.when(F.abs(F.lit(a) - d) < radius, F.lit(a))
    return expr.otherwise(F.lit(default))


def utc_wall_clock(ts: Column | str) -> Column:
    """Shift an instant so that rendering it in the session zone shows UTC wall time.

    A no-op when the session time zone is UTC.
    """
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


def utc_day_of_month(ts: Column | str) -> Column:
    """The UTC day of month of an instant."""
    return F.dayofmonth(utc_wall_clock(ts))


def dated_line_time(ts: Column | str) -> Column:
    """The time prefix of a dated line: ``M/d/yyyy HH:mm`` in UTC."""
    return F.date_format(utc_wall_clock(ts), DATED_LINE_TIME_FORMAT)
