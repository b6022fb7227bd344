"""Gold layer: latest-state tables that serve as the star schema's fact and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import outward_code, postcode_area
from pricelake.operators.history import END, current, newest_per_key


def postcodes(silver_postcodes: DataFrame) -> DataFrame:
    """One row per non-NULL postcode (compared exactly) from its newest load, with area and outward code.

    Ties within the newest load go to the greatest latitude, then longitude (NULL lowest).
    """
    pc = silver_postcodes.where(F.col("postcode").isNotNull())
    newest = newest_per_key(
        pc.select("postcode", "ingestion_time", "latitude", "longitude"),
        ["postcode"], "ingestion_time", ["latitude", "longitude"],
    )
    return newest.select(
        "postcode",
        postcode_area("postcode").alias("geographic_postcode"),
        outward_code("postcode").alias("outward_postcode"),
        "latitude",
        "longitude",
    )


def fuel_types(silver_fuel_types: DataFrame) -> DataFrame:
    """The distinct fuel-type rows."""
    return silver_fuel_types.select("fuel_type_code", "fuel_type_description").distinct()


def forecourt_type() -> Column:
    """'Motorway', else 'Supermarket', else 'Other'; a NULL flag is not true."""
    return (
        F.when(F.col("motorway_service_station_flag"), F.lit("Motorway"))
        .when(F.col("supermarket_flag"), F.lit("Supermarket"))
        .otherwise(F.lit("Other"))
    )


def active_forecourts(forecourts: DataFrame) -> DataFrame:
    """The current version of every open station, with its type."""
    return (
        forecourts.where(F.col(END).isNull() & ~F.col("temporary_closure") & ~F.col("permanent_closure"))
        .select(
            "entry_timestamp", "forecourt_id", "trading_name", "brand_name",
            "temporary_closure", "permanent_closure",
            forecourt_type().alias("forecourt_type"),
            "postcode", "reported_latitude", "reported_longitude",
        )
        .distinct()
    )


def latest_price_rows(prices: DataFrame) -> DataFrame:
    """The open price version of each station and fuel, which is the one with the greatest price time."""
    return current(prices)


def latest_original_prices(prices: DataFrame) -> DataFrame:
    """Newest reported price per station and fuel."""
    return latest_price_rows(prices).select(
        F.col("price_timestamp").alias("last_update"), "postcode", "forecourt_id", "fuel_type_code", "original_price"
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Newest repaired price per station and fuel."""
    return latest_price_rows(prices).select(
        F.col("price_timestamp").alias("last_update"), "postcode", "forecourt_id", "fuel_type_code", "price"
    )
