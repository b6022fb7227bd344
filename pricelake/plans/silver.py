"""Silver layer: clean keys, type-2 histories, quality rules and the per-fuel price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import clean_postcode, outrageous, repair_price
from pricelake.operators.expectations import Expectation, expect_or_drop, expect_or_fail
from pricelake.operators.history import END, START, scd2
from pricelake.operators.reshape import unpivot_groups
from pricelake.sources.feed import FUELS, PRICE_COLUMNS, PRICE_ROW_FUELS, STATION_COLUMNS

# Columns of a prepared change row: the station columns with the new key last.
PREPARED_COLUMNS = [c for c in STATION_COLUMNS if c != "forecourt_id"] + ["forecourt_id"]

STATION_ATTRIBUTES = [
    "entry_timestamp", "forecourt_id", "trading_name", "brand_name",
    "motorway_service_station_flag", "supermarket_flag", "phone_number",
    "temporary_closure", "permanent_closure", "postcode", "address_line_1",
    "address_line_2", "city", "county", "country",
]


def station_key(postcode, trading_name):
    """Stable station key: 64-bit xxHash (seed 42) over clean postcode then raw trading name.

    The source's own id changes over time, so it cannot key the history. A NULL
    value is skipped by the hash, so equal names (or both NULL) at one postcode share a key.
    """
    return F.xxhash64(postcode, trading_name)


def prepare_cdc(bronze_prices: DataFrame) -> DataFrame:
    """Each bronze record with a clean postcode and the stable station key; the source id is dropped."""
    pc = clean_postcode("postcode")
    return bronze_prices.select(
        *[pc.alias("postcode") if c == "postcode" else F.col(c) for c in PREPARED_COLUMNS if c != "forecourt_id"],
        station_key(pc, F.col("trading_name")).alias("forecourt_id"),
    )


def cdc_data(prepared: DataFrame, dedupe: bool = False) -> DataFrame:
    """Station history: key forecourt_id, sequence entry_timestamp, all station columns.

    Bronze records are distinct, and the few that cleaning makes alike collapse with others of their time.
    """
    hist = scd2(prepared, ["forecourt_id"], "entry_timestamp", STATION_COLUMNS, dedupe=dedupe)
    return hist.select(*PREPARED_COLUMNS, START, END)


def with_name_fallback(history: DataFrame) -> DataFrame:
    """Station history with a missing trading name replaced by the brand."""
    return history.withColumn("trading_name", F.coalesce("trading_name", "brand_name"))


def no_qa_entries() -> Expectation:
    """Test sites: names containing 'preprod' or ending in '-new', brands containing 'pre-prod'."""
    return Expectation(
        "no_qa_entries",
        ~F.lower(F.col("trading_name")).contains("preprod")
        & ~F.lower(F.col("trading_name")).endswith("-new")
        & (F.col("brand_name").isNull() | ~F.lower(F.col("brand_name")).contains("pre-prod")),
        "drop",
    )


def no_outrageous_prices() -> Expectation:
    """A repaired price must be NULL or within 50 to 500 pence inclusive; otherwise the update stops."""
    return Expectation("no_outrageous_prices", ~outrageous(F.col("price")), "fail")


def null_price_timestamp() -> Expectation:
    """Price rows without a price time cannot be sequenced, so the price history leaves them out."""
    return Expectation("null_price_timestamp", F.col("price_timestamp").isNotNull(), "drop")

FORECOURT_COLUMNS = [
    "entry_timestamp", "forecourt_id", "trading_name", "brand_name",
    "motorway_service_station_flag", "supermarket_flag", "phone_number",
    "temporary_closure", "permanent_closure", "postcode", "address_line_1",
    "address_line_2", "city", "county", "country", "reported_latitude",
    "reported_longitude", START, END,
]


def forecourts_unfiltered(history: DataFrame) -> DataFrame:
    """Station versions with defaults applied, before the test-site rule."""
    return with_name_fallback(history).select(
        "entry_timestamp", "forecourt_id", "trading_name", "brand_name",
        "motorway_service_station_flag", "supermarket_flag", "phone_number",
        F.coalesce("temporary_closure", F.lit(False)).alias("temporary_closure"),
        F.coalesce("permanent_closure", F.lit(False)).alias("permanent_closure"),
        "postcode", "address_line_1", "address_line_2", "city", "county", "country",
        F.col("latitude").alias("reported_latitude"),
        F.col("longitude").alias("reported_longitude"),
        START, END,
    )


def forecourts(history: DataFrame) -> DataFrame:
    """The cleaned station table: defaults applied, test sites dropped."""
    return expect_or_drop(forecourts_unfiltered(history), no_qa_entries())


def price_rows(history: DataFrame) -> DataFrame:
    """Six rows per station version, one per fuel, with reported and repaired prices (no rule applied)."""
    groups = {f: {"original_price": F.col(f), "price_timestamp": F.col(f"{f}_timestamp")} for f in PRICE_ROW_FUELS}
    rows = unpivot_groups(history, ["forecourt_id", "postcode"], groups, "fuel_type_code")
    return rows.select(
        "forecourt_id", "postcode", "fuel_type_code", "original_price",
        repair_price("original_price").alias("price"),
        "price_timestamp",
    )


def prepare_prices(history: DataFrame) -> DataFrame:
    """Per-fuel price rows; evaluating them fails if any repaired price is outrageous."""
    return expect_or_fail(price_rows(history), no_outrageous_prices())


def prices(prepared_prices: DataFrame) -> DataFrame:
    """Price history: key (forecourt_id, fuel_type_code), sequence price_timestamp."""
    return scd2(prepared_prices, ["forecourt_id", "fuel_type_code"], "price_timestamp", PRICE_COLUMNS)


def postcodes(bronze_postcodes: DataFrame) -> DataFrame:
    """The silver postcode table: bronze rows with longitude before latitude."""
    return bronze_postcodes.select("ingestion_time", "postcode", "longitude", "latitude")


def fuel_types(bronze_fuel_types: DataFrame) -> DataFrame:
    """The silver fuel-type table: bronze rows unchanged."""
    return bronze_fuel_types.select("fuel_type_code", "fuel_type_description")


__all__ = [
    "FUELS", "cdc_data", "no_outrageous_prices", "no_qa_entries", "null_price_timestamp", "forecourts",
    "forecourts_unfiltered", "fuel_types", "postcodes", "prepare_cdc", "prepare_prices", "price_rows", "prices",
    "station_key", "with_name_fallback",
]
