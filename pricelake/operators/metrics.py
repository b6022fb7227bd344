"""Star-schema metric views: a fact, many-to-one dimension joins, dimensions and measures.

A :class:`MetricView` is a plain Python value. :func:`metric_query` turns a choice
of dimensions, measures and an optional filter into one lazy DataFrame:
left joins to only the dimension tables the query needs, a filter, then one
``groupBy().agg()``. Medians are always computed from fact rows, never combined
from the medians of finer groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Join:
    """A many-to-one left join from the fact to one dimension table."""

    name: str
    table: DataFrame
    fact_key: str
    dim_key: str


@dataclass(frozen=True)
class Dimension:
    """A grouping attribute: a column of the fact ('fact') or of a named join."""

    name: str
    source: str
    column: str
    display_name: str = ""


@dataclass(frozen=True)
class Measure:
    """An aggregate over the joined rows; ``build`` maps a column resolver to an aggregate Column."""

    name: str
    build: Callable[[Callable[[str, str], Column]], Column]
    display_name: str = ""


@dataclass(frozen=True)
class MetricView:
    fact: DataFrame
    joins: Sequence[Join]
    dimensions: Sequence[Dimension]
    measures: Sequence[Measure]
    comment: str = ""

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(f"unknown dimension {name!r}")

    def measure(self, name: str) -> Measure:
        for m in self.measures:
            if m.name == name:
                return m
        raise KeyError(f"unknown measure {name!r}")


def count_measure(name: str = "count") -> Measure:
    """Number of fact rows, whatever their values."""
    return Measure(name, lambda col: F.count(F.lit(1)), "Count")


def median_measure(source: str, column: str, name: str = "median_price") -> Measure:
    """Exact median of a column as double: interpolates for even counts, skips NULL."""
    return Measure(name, lambda col: F.median(col(source, column).cast("double")), "Median price")


def _alias(source: str, column: str) -> str:
    return f"{source}__{column}"


def metric_query(
    view: MetricView,
    by: Sequence[str] = (),
    measures: Sequence[str] | None = None,
    where: Callable[[Callable[[str], Column]], Column] | None = None,
    where_dimensions: Sequence[str] = (),
) -> DataFrame:
    """Evaluate measures grouped by any subset of the view's dimensions.

    ``where`` receives a resolver from dimension name to Column and returns a
    predicate applied before grouping; list the dimensions it reads in
    ``where_dimensions`` so their joins are added. Output columns are the chosen
    dimensions then the measures, each carrying its display name as metadata.
    """
    by = list(by)
    measure_names = list(measures) if measures is not None else [m.name for m in view.measures]
    dims = [view.dimension(n) for n in [*by, *where_dimensions]]
    needed_sources = {d.source for d in dims}

    # Measures may read from joins too; resolve lazily and record the sources they use.
    used: set[tuple[str, str]] = set()

    def col(source: str, column: str) -> Column:
        used.add((source, column))
        return F.col(_alias(source, column))

    aggs = [view.measure(n).build(col).alias(n) for n in measure_names]
    needed_sources |= {s for s, _ in used}

    fact_cols = {c for s, c in used if s == "fact"} | {d.column for d in dims if d.source == "fact"}
    joined = view.fact.select(
        *[F.col(c).alias(_alias("fact", c)) for c in sorted(fact_cols)],
        *[F.col(j.fact_key).alias(f"_fk_{j.name}") for j in view.joins if j.name in needed_sources],
    )
    for j in view.joins:
        if j.name not in needed_sources:
            continue
        cols = {d.column for d in dims if d.source == j.name} | {c for s, c in used if s == j.name}
        dim = j.table.select(
            F.col(j.dim_key).alias(f"_dk_{j.name}"), *[F.col(c).alias(_alias(j.name, c)) for c in sorted(cols)]
        )
        joined = joined.join(dim, F.col(f"_fk_{j.name}") == F.col(f"_dk_{j.name}"), "left")

    def dim_col(name: str) -> Column:
        d = view.dimension(name)
        return F.col(_alias(d.source, d.column))

    if where is not None:
        joined = joined.where(where(dim_col))
    group = [dim_col(n).alias(n, metadata={"display_name": view.dimension(n).display_name or n}) for n in by]
    out = joined.groupBy(*group).agg(*aggs) if by else joined.agg(*aggs)
    return out.select(
        *by,
        *[F.col(m).alias(m, metadata={"display_name": view.measure(m).display_name or m}) for m in measure_names],
    )
