"""Repair of reported fuel prices to pence per litre."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.util import as_col


def _dec(v: str) -> Column:
    d = Decimal(v)
    return F.lit(d)


def repair_price(c) -> Column:
    """Rescale a decimal price to pence by its magnitude; first matching band wins.

    NULL or below 0.5 → NULL (out of stock or unusable); below 2.5 → ×100 (pounds);
    below 50 → ×10; up to 500 → unchanged; up to 10,000 (exclusive) → ÷10;
    below 100,000 → ÷100; otherwise ÷1000. Computed in exact decimal arithmetic,
    then made double.
    """
    p = as_col(c)
    return (
        F.when(p.isNull() | (p < _dec("0.5")), F.lit(None).cast("double"))
        .when(p < _dec("2.5"), (p * _dec("100")).cast("double"))
        .when(p < _dec("50"), (p * _dec("10")).cast("double"))
        .when(p <= _dec("500"), p.cast("double"))
        .when(p < _dec("10000"), (p * _dec("0.1")).cast("double"))
        .when(p < _dec("100000"), (p * _dec("0.01")).cast("double"))
        .otherwise((p * _dec("0.001")).cast("double"))
    )


def outrageous(price) -> Column:
    """True when a repaired price is present and outside 50 to 500 pence inclusive."""
    p = as_col(price)
    return p.isNotNull() & ~p.between(50.0, 500.0)
