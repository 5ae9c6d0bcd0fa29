"""Column expressions for the library's domain rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import WIDE_MONEY

# Domain constants: 14-day loans, 5.00 fine per day late, two-year retention,
# eras split at 2000 and 2010, and the fixed "today" of the data set.
LOAN_DAYS = 14
FINE_RATE = Decimal("5.00")
RETENTION_YEARS = 2
ERA_LO, ERA_HI = 2000, 2010
DEFAULT_AS_OF = dt.date(2025, 7, 1)

# Status and kind values, compared exactly.
RETURNED, PENDING, OVERDUE = "Returned", "Pending", "Overdue"
ISSUE, RETURN = "issue", "return"

# Messages of the issue-book job, by outcome.
MSG_NO_STOCK_RECORD = "Error: Book does not exist."
MSG_NOT_AVAILABLE = "Error: Book not available for issuing."
MSG_COULD_NOT_ISSUE = "Error: Could not issue book."
MSG_ISSUED_PREFIX = "Book issued successfully. Transaction ID: "


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def fine_for_days(days: Column, rate: Decimal = FINE_RATE) -> Column:
    """rate x days as decimal(12,2)."""
    return (days.cast("decimal(10,0)") * F.lit(rate)).cast(WIDE_MONEY)


def days_late(due: Column, end: Column) -> Column:
    """Whole days from ``due`` to ``end``, never below 0; 0 when either is NULL."""
    return F.coalesce(F.greatest(F.datediff(end, due), F.lit(0)), F.lit(0))


def computed_fine(due: Column, returned: Column, as_of: dt.date,
                  rate: Decimal = FINE_RATE) -> Column:
    """Fine at ``rate`` per day from the due date to the return date, or to
    ``as_of`` while the loan is out; 0.00 when not late or the due date is NULL."""
    end = F.coalesce(returned, F.lit(as_of))
    return fine_for_days(days_late(due, end), rate)


def returned_late(loans_due: Column, loans_returned: Column) -> Column:
    return loans_returned.isNotNull() & loans_due.isNotNull() & (loans_returned > loans_due)


def era(publication_year: Column, lo: int = ERA_LO, hi: int = ERA_HI) -> Column:
    year = F.year(publication_year)
    return (F.when(year < lo, F.lit("Classic"))
            .when(year.between(lo, hi), F.lit("Standard"))
            .otherwise(F.lit("Modern")))


def month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse re-delivered copies: rows equal in ``key`` are identical copies."""
    return df.dropDuplicates([key])


def distinct_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct non-null key values, deduplicated map-side before any join.

    Semi and anti joins against a fact table should use this: the partial
    aggregation collapses hot keys before the shuffle.
    """
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.select(*cols).filter(cond).distinct()
