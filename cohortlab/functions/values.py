"""Parsing of numeric values recorded as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(value: Column) -> Column:
    """The finite number written in ``value``, else NULL.

    The text is trimmed and a single comma is read as the decimal point
    ("37,5" is 37.5). Empty text, NULL, NaN, infinities and words give NULL.
    """
    t = F.trim(value)
    t = F.regexp_replace(t, r"^([^,]*),([^,]*)$", "$1.$2")
    num = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))), num)


def is_fahrenheit(units: Column) -> Column:
    return F.coalesce(F.lower(units) == F.lit("degf"), F.lit(False))


def to_celsius(value: Column, units: Column) -> Column:
    """Temperatures in degF (any case) converted to Celsius; other values unchanged."""
    return F.when(is_fahrenheit(units), (value - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)).otherwise(value)


def harmonised_units(units: Column) -> Column:
    """``Cel`` for converted temperatures; other units kept exactly."""
    return F.when(is_fahrenheit(units), F.lit("Cel")).otherwise(units)
