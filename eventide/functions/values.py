"""Value expressions for readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_measure(measure: str = "measure") -> Column:
    """The measure, or null when it is null or NaN, so statistics skip it."""
    c = F.col(measure)
    return F.when(~F.isnan(c), c)
