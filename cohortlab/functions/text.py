"""Text clean-up expressions for categorical register values and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_or_null(col: Column) -> Column:
    """Trimmed, upper-cased text; NULL when NULL or empty after trimming."""
    t = F.upper(F.trim(col))
    return F.when(t != F.lit(""), t)


def lower_trim(col: Column) -> Column:
    """Trimmed, lower-cased text (NULL stays NULL)."""
    return F.lower(F.trim(col))


def squash_spaces(col: Column) -> Column:
    """Lower-cased text with runs of white space (Unicode, so no-break spaces too)
    collapsed to one space and removed at both ends."""
    one_space = F.regexp_replace(col, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(one_space, r"^ | $", ""))


def same_label(a: Column, b: Column) -> Column:
    """True when two labels agree up to case and spacing; false if either is NULL."""
    return F.coalesce(squash_spaces(a) == squash_spaces(b), F.lit(False))
