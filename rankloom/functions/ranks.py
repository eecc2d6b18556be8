"""Column expressions for ranking output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def significant_12(rank) -> Column:
    """A rank rounded to 12 significant digits, used as the ordering key of rankings.

    Two ranks that differ only beyond the 12th digit (summation-order noise) compare
    equal, and the page id then decides.
    """
    rank = F.col(rank) if isinstance(rank, str) else rank
    return F.format_string("%.11e", rank).cast("double")


def java_double_text(rank) -> Column:
    """A double as Java prints it (``0.001``, ``9.99E-4``, ``1.0E-4``, ``1.0``)."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    return rank.cast("string")
