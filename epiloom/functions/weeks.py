"""Helpers for ISO 8601 epidemiological weeks. Weeks start on Monday, and week 1 contains 4 January."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_sub,
    extract,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    sequence,
    substring,
    weekday,
    weekofyear,
    when,
)

from epiloom.domain import WEEK_COL

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_WEEK_LABEL_PATTERN = _YEAR_PATTERN + "-W[0-9]{2}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date from a string, returning null if it is missing or invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}"), substring(text, 1, 10).try_cast("date")
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return extract(lit("YEAROFWEEK"), day)


def week_columns(day: Column | str) -> dict[str, Column]:
    """Return the ISO year, week number and week start columns, for use with ``withColumns``."""
    return {
        "epi_year": iso_year(day),
        "epi_week": weekofyear(day),
        WEEK_COL: week_start(day),
    }


def week_label(day: Column | str) -> Column:
    """Format a date's ISO week as ``YYYY-Www``."""
    year = iso_year(day).cast("string")
    week = weekofyear(day).cast("string")
    return concat(lpad(year, 4, "0"), lit("-W"), lpad(week, 2, "0"))


def week_start_from_label(label: Column) -> Column:
    """Return the Monday of a ``YYYY-Www`` label, or null if the label is malformed or the week does not exist."""
    matched_label = when(label.rlike(rf"\A{_WEEK_LABEL_PATTERN}\z"), label)
    year = substring(matched_label, 1, 4).cast("int")
    week = substring(matched_label, 7, 2).cast("int")
    monday = date_add(week_start(make_date(year, lit(1), lit(4))), (week - 1) * 7)
    return when(iso_year(monday) == year, monday)


def mondays_between(start: Column, end: Column) -> Column:
    """Return an array of all Mondays from ``start`` to ``end`` inclusive, or null if there are none."""
    first_monday = week_start(date_add(start, 6))
    return when(
        first_monday <= end, sequence(first_monday, end, make_dt_interval(lit(7)))
    )


def in_date_range(day: str, start: date | None, end: date | None) -> Column:
    """Check whether a date is between ``start`` and ``end`` inclusive. Pass None to leave either side unbounded."""
    return (col(day) >= start if start else lit(True)) & (
        col(day) <= end if end else lit(True)
    )


def parse_week(label: str) -> date:
    """Parse a ``YYYY-Www`` job parameter into that week's Monday. Raise ``ValueError`` if the week is invalid."""
    if not re.fullmatch(_WEEK_LABEL_PATTERN, label):
        raise ValueError(f"A week is written YYYY-Www; got {label!r}")
    try:
        return date.fromisocalendar(int(label[:4]), int(label[6:]), 1)
    except ValueError:
        raise ValueError(f"There is no week {label}") from None


def monday_of(day: date) -> date:
    """Truncate a Python date to the Monday of its week, as ``week_start`` does for columns."""
    return day - timedelta(days=day.weekday())
