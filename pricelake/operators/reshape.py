"""Reshaping: column groups to rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_groups(
    df: DataFrame, ids: Sequence[str], groups: Mapping[str, Mapping[str, Column]], name_col: str
) -> DataFrame:
    """Turn each named group of columns into its own row; NULL groups are kept.

    ``groups`` maps a group name (written to ``name_col``) to its fields. Built as
    ``inline(array(struct, ...))``: a Generate with no shuffle, which keeps NULL
    fields as NULL whatever the nullability of the first group.
    """
    structs = [
        F.struct(F.lit(name).alias(name_col), *[c.alias(field) for field, c in fields.items()])
        for name, fields in groups.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))
