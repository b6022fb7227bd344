"""Competitive price reports over the latest prices of open stations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import haversine_km
from pricelake.functions.geo import EARTH_RADIUS_KM
from pricelake.operators.ranking import rows_at_group_min, top_k_ranked
from pricelake.operators.reshape import unpivot_groups
from pricelake.plans.pipeline import Layers
from pricelake.sources.feed import PRICE_ROW_FUELS


def open_station_prices(layers: Layers) -> DataFrame:
    """Latest non-NULL prices of active stations, with station names and postcode area and outward code.

    Both joins are many-to-one on unique dimension keys, so rows never multiply.
    """
    stations = layers.active_forecourts.select(
        "forecourt_id", "trading_name", "brand_name", "reported_latitude", "reported_longitude"
    )
    areas = layers.gold_postcodes.select("postcode", "geographic_postcode", "outward_postcode")
    return (
        layers.latest_prices.where(F.col("price").isNotNull())
        .join(stations, "forecourt_id", "inner")
        .join(areas, "postcode", "left")
    )


def cheapest_by_outward_and_fuel(layers: Layers) -> DataFrame:
    base = open_station_prices(layers).where(F.col("outward_postcode").isNotNull())
    return rows_at_group_min(base, ["outward_postcode", "fuel_type_code"], "price").select(
        "outward_postcode", "fuel_type_code", "forecourt_id", "trading_name", "price"
    )


def top5_cheapest_by_area_and_fuel(layers: Layers, k: int = 5) -> DataFrame:
    base = open_station_prices(layers).where(F.col("geographic_postcode").isNotNull())
    return top_k_ranked(base, ["geographic_postcode", "fuel_type_code"], "price", k, "price_rank").select(
        "geographic_postcode", "fuel_type_code", "forecourt_id", "price", "price_rank"
    )


def price_spread_by_outward_and_fuel(layers: Layers) -> DataFrame:
    base = open_station_prices(layers).where(F.col("outward_postcode").isNotNull())
    return base.groupBy("outward_postcode", "fuel_type_code").agg(
        F.count(F.lit(1)).alias("stations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.max("price") - F.min("price")).alias("spread"),
    )


def brand_premium_by_fuel(layers: Layers) -> DataFrame:
    base = open_station_prices(layers)
    brands = base.groupBy("brand_name", "fuel_type_code").agg(
        F.count(F.lit(1)).alias("stations"), F.median("price").alias("brand_median")
    )
    fuels = base.groupBy("fuel_type_code").agg(F.median("price").alias("fuel_median"))
    return brands.join(fuels, "fuel_type_code").select(
        "brand_name", "fuel_type_code", "stations", "brand_median", "fuel_median",
        (F.col("brand_median") - F.col("fuel_median")).alias("premium"),
    )


def nearest_competitor_price(layers: Layers, radius_km: float = 5.0) -> DataFrame:
    """For each open station and fuel, competitors within ``radius_km`` and the cheapest of them."""
    base = open_station_prices(layers).where("reported_latitude IS NOT NULL AND reported_longitude IS NOT NULL")
    lat, lon = F.col("reported_latitude").cast("double").alias("lat"), F.col("reported_longitude").cast("double").alias("lon")
    return competitors_nearby(base.select("forecourt_id", "fuel_type_code", "price", lat, lon), radius_km)


def competitors_nearby(prices: DataFrame, radius_km: float) -> DataFrame:
    """For each price at a position (``lat``, ``lon``), the stations within the radius that sell the same fuel.

    ``prices`` has one row for each station and fuel. Stations at one position are first brought down to their number
    and their two cheapest, so that many stations without a real position (0, 0) are no work for each other. Positions
    are joined over a grid: each looks only into cells that can hold a point within the radius, on both sides of the
    180th meridian and around the poles, and the exact distance then decides.
    """
    cell = 0.05  # degrees
    around = round(360 / cell)
    reach = radius_km / (2 * math.pi * EARTH_RADIUS_KM / 360) / cell
    rows = math.ceil(reach)
    place = ["fuel_type_code", "lat", "lon"]
    offer = F.struct("price", F.col("forecourt_id").alias("id"))

    places = prices.groupBy(*place).agg(F.count("*").alias("n"), F.min(offer).alias("first"))
    firsts = places.select("fuel_type_code", F.col("first.id").alias("forecourt_id"))
    seconds = prices.join(firsts, ["fuel_type_code", "forecourt_id"], "left_anti").groupBy(*place).agg(F.min(offer).alias("second"))

    places = places.withColumns({"y": F.floor(F.col("lat") / cell), "x": F.pmod(F.floor(F.col("lon") / cell), F.lit(around))})
    # A degree of longitude is shortest at the end of the reach that is nearer to a pole; at the pole, all cells are near.
    widest = F.least(F.abs("lat") + (rows + 1) * cell, F.lit(89.999))
    columns = F.least(F.ceil(F.lit(reach) / F.cos(F.radians(widest))), F.lit(around // 2))
    probes = places.select(*place, F.explode(F.sequence(F.col("y") - rows, F.col("y") + rows)).alias("y"), "x", columns.alias("columns"))
    xs = F.array_distinct(F.transform(F.sequence(F.col("x") - F.col("columns"), F.col("x") + F.col("columns")), lambda x: F.pmod(x, F.lit(around))))
    probes = probes.select(*place, "y", F.explode(xs).alias("x"))
    targets = places.select("fuel_type_code", "y", "x", "n", "first", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    near = probes.join(targets, ["fuel_type_code", "y", "x"]).where(haversine_km("lat", "lon", "to_lat", "to_lon") <= radius_km)
    elsewhere = (F.col("lat") != F.col("to_lat")) | (F.col("lon") != F.col("to_lon"))
    near = near.groupBy(*place).agg(
        F.sum("n").alias("n"), F.min(F.when(elsewhere, F.col("first"))).alias("other"), F.min(F.when(~elsewhere, F.col("first"))).alias("first")
    )
    own = F.when(F.col("first.id") == F.col("forecourt_id"), F.col("second")).otherwise(F.col("first"))
    return (
        prices.join(near.join(seconds, place, "left"), place)
        .withColumn("best", F.least("other", own))
        .select(
            "forecourt_id", "fuel_type_code", "price", (F.col("n") - 1).alias("competitors"),
            F.col("best.price").alias("cheapest_nearby_price"), F.col("best.id").alias("cheapest_nearby_id"),
        )
    )


def fuel_availability_by_area(layers: Layers) -> DataFrame:
    """Per postcode area and fuel: active stations and those with a current price for the fuel.

    One row per station with a flag per fuel, one aggregation per area, then an
    unpivot to one row per fuel; no cross join.
    """
    offered = (
        layers.latest_prices.where(F.col("price").isNotNull())
        .groupBy("forecourt_id")
        .agg(*[F.max(F.col("fuel_type_code") == f).alias(f"has_{f}") for f in PRICE_ROW_FUELS])
    )
    stations = (
        layers.active_forecourts.select("forecourt_id", "postcode")
        .join(layers.gold_postcodes.select("postcode", "geographic_postcode"), "postcode", "left")
        .join(offered, "forecourt_id", "left")
    )
    per_area = stations.groupBy("geographic_postcode").agg(
        F.count(F.lit(1)).alias("active_stations"),
        *[F.count_if(F.coalesce(F.col(f"has_{f}"), F.lit(False))).alias(f"n_{f}") for f in PRICE_ROW_FUELS],
    )
    groups = {f: {"stations_with_fuel": F.col(f"n_{f}")} for f in PRICE_ROW_FUELS}
    return unpivot_groups(per_area, ["geographic_postcode", "active_stations"], groups, "fuel_type_code").select(
        "geographic_postcode", "fuel_type_code", "active_stations", "stations_with_fuel"
    )


def station_location_mismatch(layers: Layers, max_km: float = 2.0) -> DataFrame:
    """Active stations whose reported position is more than ``max_km`` from their postcode's."""
    joined = layers.active_forecourts.join(
        layers.gold_postcodes.select("postcode", "latitude", "longitude"), "postcode", "inner"
    ).where(
        F.col("reported_latitude").isNotNull() & F.col("reported_longitude").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    d = haversine_km("reported_latitude", "reported_longitude", "latitude", "longitude")
    return joined.select("forecourt_id", "postcode", d.alias("distance_km")).where(F.col("distance_km") > max_km)


def unmatched_station_postcodes(layers: Layers) -> DataFrame:
    """Active stations whose postcode is NULL or missing from the postcode dimension."""
    return layers.active_forecourts.join(
        layers.gold_postcodes.select("postcode"), "postcode", "left_anti"
    ).select("forecourt_id", "trading_name", "postcode")
