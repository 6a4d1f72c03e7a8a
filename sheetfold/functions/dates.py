"""Date parsing and UTC date helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    regexp_replace,
    substring,
    unix_seconds,
    weekday,
    when,
)

from sheetfold.functions.text import strip

_YEAR = "(?:19|20)[0-9]{2}"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z"
_US_DATE = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse YYYY-MM-DD (with an optional time) or M/D/YYYY into a date from 1900 to 2099.

    Surrounding whitespace is ignored. Any other input, including invalid dates, returns null.
    """
    text = strip(text)
    iso_date = when(text.rlike(_ISO_DATE), substring(text, 1, 10)).when(
        text.rlike(_US_DATE), regexp_replace(text, _US_DATE, "$3-$1-$2")
    )
    return iso_date.try_cast("date")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def to_utc_month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp as 'YYYY-MM'."""
    return substring(utc_day(instant).cast("string"), 1, 7)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date, weekday(date))
