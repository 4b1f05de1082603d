"""Service dates: strict ``YYYYMMDD`` parsing and date windows."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..errors import ParameterError

_EIGHT_DIGITS = re.compile(r"[0-9]{8}")


def parse_day(text: str) -> dt.date:
    """A window bound: exactly eight digits forming a real date, else fail."""
    value = str(text)
    if not _EIGHT_DIGITS.fullmatch(value):
        raise ParameterError(f"date must be YYYYMMDD, got {text!r}")
    try:
        return dt.datetime.strptime(value, "%Y%m%d").date()
    except ValueError:
        raise ParameterError(f"not a calendar date: {text!r}") from None


def strict_date(c: Column | str) -> Column:
    """The date of a ``YYYYMMDD`` text; null unless exactly eight digits forming a real date.

    No trimming: ``' 20270105'``, ``'2027-03-01'`` and ``'20270229'`` all give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[0-9]{8}\\z"), F.try_to_date(c, "yyyyMMdd"))


def midnight_text(c: Column | str) -> Column:
    """A date written as ``YYYY-MM-DD 00:00:00`` (the metadata report's form)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd 00:00:00")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive window of service dates."""

    start: dt.date
    end: dt.date

    @classmethod
    def parse(cls, start: str, end: str) -> "DateWindow":
        return cls(parse_day(start), parse_day(end))

    def _text(self, day: dt.date) -> str:
        return day.strftime("%Y%m%d")

    def holds(self, c: Column | str) -> Column:
        """True where a ``YYYYMMDD`` text is a valid date inside the window.

        The text range test comes first: for valid eight-digit dates text order
        is date order, and a plain string range reaches the Parquet scan as a
        pushed filter, so row groups outside the window are skipped.
        """
        c = F.col(c) if isinstance(c, str) else c
        text_range = c.between(F.lit(self._text(self.start)), F.lit(self._text(self.end)))
        return text_range & strict_date(c).between(F.lit(self.start), F.lit(self.end))

    def on_or_after_start(self, c: Column | str) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        return (c >= F.lit(self._text(self.start))) & (strict_date(c) >= F.lit(self.start))

    def on_or_before_end(self, c: Column | str) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        return (c <= F.lit(self._text(self.end))) & (strict_date(c) <= F.lit(self.end))

    def __str__(self) -> str:
        return f"{self._text(self.start)}..{self._text(self.end)}"
