"""The lookup join: every key at most once on the right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` on ``left_key = right_key``.

    A key may carry a third of the left rows, as a country does for its units: a plain join is
    what adaptive execution can split at run time, and what it broadcasts when a side is small.
    """
    return left.join(right, F.col(left_key) == F.col(right_key), how)
