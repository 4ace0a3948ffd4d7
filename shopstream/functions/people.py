"""Attributes derived from the user table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_in_years(birthday: Column, as_of: Column) -> Column:
    """Whole 365-day periods from birthday to ``as_of``, truncated toward zero.

    Leap days are ignored on purpose, so an age ticks over a few days before the
    calendar birthday. A birthday after ``as_of`` gives zero or a negative age.
    """
    days = F.datediff(as_of, birthday)
    return F.try_divide(days, F.lit(365)).cast("int")
