"""Lenient typing of export text that never fails the job.

Spark 4 runs with ANSI mode on, where a bad cast throws.  Every parser here validates
the text with a regular expression first and then uses a ``try_`` function, so a bad
value becomes NULL whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, since $ would also match before a final line break.
# Integer text: optional sign, digits, optional fraction; the fraction is cut off.
INTEGER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"
# Decimal text: optional sign, digits with an optional fraction (or a bare fraction).
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# The one spelling of not-a-number the export uses.
NAN_TEXT = "NaN"
# Month-first dates: one- or two-digit month and day, four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove the space character at both ends; tabs and other blanks stay."""
    return F.trim(_col(c))


def parse_integer(c: str | Column) -> Column:
    """Text to bigint: the digits before an optional fraction of space-trimmed text.

    ``'12.0'`` and ``' 12 '`` give 12, ``'12.7'`` gives 12, ``'12-1'`` and ``'n/a'`` give NULL,
    and values outside the bigint range give NULL.
    """
    # Text of another form gives no digits, which type to NULL.
    return F.regexp_extract(trim_spaces(c), INTEGER_PATTERN, 1).try_cast("bigint")


def parse_number(c: str | Column) -> Column:
    """Text to double: decimal text with surrounding spaces ignored, ``'NaN'`` as
    not-a-number, anything else (exponents, infinities, words, blanks) NULL."""
    text = trim_spaces(c)
    return (
        F.when(text == F.lit(NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    )


def parse_mdy_date(c: str | Column) -> Column:
    """Text to date for real calendar dates written ``M/d/yyyy``; anything else is NULL.

    ISO dates, two-digit years, surrounding spaces and impossible dates such as
    ``2/30/2021`` all give NULL.
    """
    text = _col(c)
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, MDY_FORMAT))


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date (NULL stays NULL)."""
    return F.trunc(_col(c), "month")


def age_band(c: str) -> Column:
    """The ten-year band an age falls into, by its first year; NULL for NaN and huge ages."""
    band = (F.floor(F.col(c) / 10).cast("double") * 10).try_cast("int")
    return F.when(F.col(c).isNotNull() & ~F.isnan(c), band)
