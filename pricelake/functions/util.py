"""Small helpers shared by the column functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def null_safe_differs(a, b) -> Column:
    """True when two values differ, NULL counting as equal to NULL."""
    return ~as_col(a).eqNullSafe(as_col(b))


def row_hashes(columns: Sequence[str]) -> Column:
    """Two 64-bit hashes of a row's values, ``first`` and ``second``: together they tell rows apart by 16 bytes.

    Hashes pass over NULLs, so which columns are NULL is hashed with them.
    """
    nulls = reduce(Column.bitwiseOR, [F.col(c).isNull().cast("long") * F.lit(1 << k) for k, c in enumerate(columns)])
    return F.struct(F.xxhash64(*columns, nulls).alias("first"), F.xxhash64(nulls, *reversed(columns)).alias("second"))
