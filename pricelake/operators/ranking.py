"""Group-wise minimum and top-k selections that keep ties and stay skew-safe.

Both work on (group, value) counts rather than on raw rows, so a group's work is
bounded by its number of distinct values, not by its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_group_min(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the least non-NULL value of their group (ties kept)."""
    groups = list(groups)
    minima = df.groupBy(*groups).agg(F.min(value).alias(value))
    return df.join(minima, [*groups, value], "left_semi")


def top_k_ranked(df: DataFrame, groups: Sequence[str], value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by ascending ``value`` is at most ``k``; ties share a rank.

    rank = 1 + number of rows in the group with a strictly smaller value. Counts
    per (group, value) are combined map-side, the rank is a running sum over the
    distinct values, and the rows are matched back with an equi-join.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *groups, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("bigint").alias(rank_col)
    ).where(F.col(rank_col) <= k)
    return df.join(ranks, [*groups, value], "inner")
