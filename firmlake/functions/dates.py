"""Date expressions. The registry stores dates as strings, many of which are invalid."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import ColumnOrName, matches

# Snapshot date of the registry extract. Reports use it as the as-of date for ages and the end of time series.
EXTRACT_DATE = datetime.date(2023, 12, 31)


def parse_registry_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string, returning null unless it is eight digits forming a valid date."""
    return F.when(
        matches(text, "(?!0000)[0-9]{8}"),
        _try_parse_date(text, year_at=1, month_at=5, day_at=7),
    )


def parse_page_date(text: ColumnOrName) -> Column:
    """Parse a ``dd/MM/yyyy`` string, returning null unless it is a valid date in exactly that format."""
    well_formed = matches(text, "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}")
    return F.when(well_formed, _try_parse_date(text, year_at=7, month_at=4, day_at=1))


def format_page_date(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as ``dd/MM/yyyy``, the format used by the publication page."""
    return F.date_format(F.to_date(date_col), "dd/MM/yyyy")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a consecutive calendar month index, for building monthly time series."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def _try_parse_date(
    text: ColumnOrName, year_at: int, month_at: int, day_at: int
) -> Column:
    parts = (
        F.substring(text, year_at, 4),
        F.substring(text, month_at, 2),
        F.substring(text, day_at, 2),
    )
    return F.concat_ws("-", *parts).try_cast("date")
