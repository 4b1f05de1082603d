"""Typed views of the calendar tables, with rows that cannot be typed set aside.

Extraction never re-types a value: cut feeds carry the text they were given.
Analytics over service dates want real dates, so these views turn the
``YYYYMMDD`` columns into dates and split off (quarantine) the rows whose
dates are malformed, naming the failing column(s). Both outputs come from
one flagged plan: the good rows and the quarantined rows are filters of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import strict_date

FAILING = "failing_column"


@dataclass(frozen=True)
class Typed:
    """Rows that could be typed, and the rest with the failing column(s)."""

    rows: DataFrame
    quarantine: DataFrame


def type_dates(df: DataFrame, date_columns: tuple[str, ...]) -> Typed:
    """Turn ``date_columns`` into dates; rows with a non-date value go to quarantine.

    A null counts as unreadable, like any other value that is not eight digits
    forming a real date. The quarantine keeps the raw row plus ``failing_column``
    (comma-separated when several fail).
    """
    parsed = {c: strict_date(c) for c in date_columns}
    failing = F.concat_ws(",", *[F.when(parsed[c].isNull(), F.lit(c)) for c in date_columns])
    flagged = df.withColumn(FAILING, failing)
    good = flagged.where(F.col(FAILING) == "").select(
        [parsed[c].alias(c) if c in parsed else F.col(c) for c in df.columns]
    )
    bad = flagged.where(F.col(FAILING) != "")
    return Typed(good, bad)


def typed_calendar(calendar: DataFrame) -> Typed:
    return type_dates(calendar, ("start_date", "end_date"))


def typed_calendar_dates(calendar_dates: DataFrame) -> Typed:
    return type_dates(calendar_dates, ("date",))
