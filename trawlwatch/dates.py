"""Helpers for parsing and manipulating a job's process dates."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from itertools import groupby

DateLike = date | str
# One or more process dates, or None for all dates in the input.
ProcessDates = DateLike | Collection[DateLike] | None


def as_date(value: DateLike) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value


def as_dates(dates: DateLike | Iterable[DateLike]) -> list[date]:
    """Normalize one or more dates to a sorted, deduplicated list."""
    if isinstance(dates, DateLike):
        return [as_date(dates)]
    return sorted({as_date(value) for value in dates})


def shift_dates(dates: Iterable[date], *offsets: int) -> set[date]:
    """Shift every date by each day offset, dropping results outside the supported date range."""
    ordinals = {day.toordinal() + offset for day in dates for offset in offsets}
    return {
        date.fromordinal(day) for day in ordinals if 1 <= day <= date.max.toordinal()
    }


def date_ranges(dates: DateLike | Iterable[DateLike]) -> list[tuple[date, date]]:
    """Collapse consecutive dates into inclusive (start, end) ranges to keep long lists compact."""
    groups = groupby(
        enumerate(as_dates(dates)), lambda pair: pair[1].toordinal() - pair[0]
    )
    return [
        (days[0], days[-1])
        for days in ([day for _, day in group] for _, group in groups)
    ]


def requested_dates(
    process_date: DateLike | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
) -> list[date]:
    """Return the dates to process, given either a single date or an inclusive range."""
    if process_date is not None:
        if start_date is not None or end_date is not None:
            raise ValueError("give one process date or a date range, not both")
        return [as_date(process_date)]
    if start_date is None or end_date is None:
        raise ValueError("give a process date, or both ends of a date range")
    start = as_date(start_date)
    end = as_date(end_date)
    if start > end:
        raise ValueError(f"the date range {start} to {end} is reversed")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
