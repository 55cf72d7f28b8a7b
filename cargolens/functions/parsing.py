"""Strict parsing of landed text fields into typed columns (null on failure, never raising)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extract layout of order and shipping dates: MM/dd/yyyy HH:mm, wall clock.
DATE_LAYOUT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
# An integer, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number: no thousands separators, no exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_wallclock(text: Column) -> Column:
    """``MM/dd/yyyy HH:mm`` text to a zone-less timestamp; null when absent or invalid.

    Built from the date parts, so it never depends on the session time zone
    and impossible dates such as 02/30 give null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_LAYOUT, i).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(text.rlike(DATE_LAYOUT), ts)


def wallclock_invalid(text: Column) -> Column:
    """True when the text is present but is not a valid ``MM/dd/yyyy HH:mm`` date."""
    return text.isNotNull() & parse_wallclock(text).isNull()


def parse_int_text(text: Column) -> Column:
    """Trimmed integer text to int; null when absent or not an integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def parse_amount(text: Column, dtype: str = "decimal(12,2)") -> Column:
    """Trimmed plain decimal text to a decimal; null when absent or malformed."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast(dtype))


def amount_invalid(text: Column) -> Column:
    """True when the text is present but not a plain decimal number, or one too large to be an amount."""
    return text.isNotNull() & parse_amount(text).isNull()
