"""Cheap approximate reports with stated error bounds.

``percentile_approx`` returns a value from the data whose rank is within
``1 / accuracy`` of the requested rank; ``approx_count_distinct`` is
HyperLogLog++ with the given relative standard deviation. Both merge small
sketches map-side, so they cost one shuffle of sketches, not of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.10, 0.25, 0.50, 0.75, 0.90]
# Rank error 1 / ACCURACY, well inside a 1% rank tolerance.
ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 1% keeps estimates within 5% with a wide margin.
RSD = 0.01


def approx_price_quantiles(latest_prices: DataFrame) -> DataFrame:
    """Per fuel: exact count and approximate 10th to 90th percentiles of the latest repaired price."""
    p = latest_prices.where(F.col("price").isNotNull())
    agg = p.groupBy("fuel_type_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", QUANTILES, ACCURACY).alias("q")
    )
    return agg.select(
        "fuel_type_code", "n", *[F.col("q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(QUANTILES)]
    )


def approx_distinct_stations_by_brand(forecourts: DataFrame) -> DataFrame:
    """Per brand (NULL a group of its own): estimated distinct stations over the whole history."""
    return forecourts.groupBy("brand_name").agg(
        F.approx_count_distinct("forecourt_id", RSD).cast("bigint").alias("stations")
    )


def approx_daily_median_price_by_fuel(closing: DataFrame) -> DataFrame:
    """Per fuel and day: exact count and approximate median of the closing prices."""
    return closing.groupBy("fuel_type_code", "day").agg(
        F.count("price").alias("stations"),
        F.percentile_approx("price", 0.5, ACCURACY).alias("approx_median"),
    )
