"""Normalisation expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_key(status: Column | str = "OrderStatus") -> Column:
    """Status trimmed of blanks and lower-cased, so 'Delivered ' and 'delivered' compare equal."""
    col = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(col))


def is_status(name: str, status: Column | str = "OrderStatus") -> Column:
    """True when the normalised status equals ``name`` (null status counts as false)."""
    return F.coalesce(status_key(status) == F.lit(name.lower()), F.lit(False))


def category_key(col: Column | str) -> Column:
    """Category text trimmed and lower-cased (cuisine, vehicle type)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def email_key(col: Column | str = "CustomerEmail") -> Column:
    """Email trimmed and case-folded; null when nothing is left."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    return F.when(F.length(key) > 0, key)


def phone_key(col: Column | str = "CustomerPhone") -> Column:
    """Digits of a phone number before any extension mark, without a leading country 1.

    The digits before the first 'x' or 'X' are kept; a leading '1' is dropped when 11 digits
    remain; the key is used only when at least 10 digits are left.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.regexp_extract(c, r"^([^xX]*)", 1)
    digits = F.regexp_replace(head, r"[^0-9]", "")
    trimmed = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(trimmed) >= 10, trimmed)


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """ISO weekday of a date: 1 for Monday to 7 for Sunday."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.pmod(F.dayofweek(c) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def money_sum(col: Column | str) -> Column:
    """Sum of a decimal(8,2) money column as decimal(18,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(18,2)")).cast("decimal(18,2)")
