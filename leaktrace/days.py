"""Date arithmetic on batch days, which all tables store as ``yyyyMMdd`` strings."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace
from datetime import date


def parse_day(day: str) -> date:
    """Parse a ``yyyyMMdd`` string. Raise ``ValueError`` unless it is a valid eight-digit date."""
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"a day must be written as yyyyMMdd, got {day!r}")
    try:
        return date.fromisoformat(day)
    except ValueError:
        raise ValueError(f"{day!r} is not a calendar day") from None


def _day_from_ordinal(ordinal: int) -> str:
    return date.fromordinal(ordinal).isoformat().replace("-", "")


def resolve_relative_day(text: str, today: date) -> str:
    """Resolve ``today`` or ``yesterday`` to a ``yyyyMMdd`` day. Return any other string unchanged."""
    days_ago = {"today": 0, "yesterday": 1}
    return (
        _day_from_ordinal(today.toordinal() - days_ago[text])
        if text in days_ago
        else text
    )


def shift_day(day: str, offset: int) -> str:
    """Add ``offset`` calendar days to ``day``."""
    return _day_from_ordinal(parse_day(day).toordinal() + offset)


def expand_days(days: Iterable[str], first_offset: int, last_offset: int) -> list[str]:
    """Return the sorted, distinct days ``first_offset`` through ``last_offset`` days after any of ``days``."""
    offsets = range(first_offset, last_offset + 1)
    ordinals = {
        parse_day(day).toordinal() + offset for day in days for offset in offsets
    }
    return [
        _day_from_ordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


@dataclass(frozen=True)
class RunDays:
    """Date parameters for a daily run.

    Attributes:
        business: the reporting day and output partition.
        base: the last day of finalized history; app shares are evaluated on it and the window for priors ends on it.
        after_base: the day whose app shares are compared with the base day's.
        case: the first day whose cases count as current.
        previous: the comparison day for an address's sellers.
        baseline_start: the first day of the baseline window for an address's peak order count.
    """

    business: str
    base: str
    after_base: str
    case: str
    previous: str
    baseline_start: str

    def __post_init__(self) -> None:
        for day in astuple(self):
            parse_day(day)

    @classmethod
    def of(cls, business: str, **overrides: str) -> RunDays:
        """Derive the default run days from a business day. Any of them can be overridden by keyword."""
        base = overrides.get("base", shift_day(business, -2))
        previous_day = shift_day(business, -1)
        defaults = cls(
            business,
            base,
            shift_day(base, 1),
            previous_day,
            previous_day,
            shift_day(business, -7),
        )
        return replace(defaults, **overrides)
