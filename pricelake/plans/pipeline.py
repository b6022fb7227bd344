"""The whole bronze → silver → gold graph as lazily built DataFrames.

:class:`Layers` wires the dataset jobs together from three inputs (landed price
rows, postcode list rows, the fuel lookup). Nothing runs until a DataFrame is
evaluated; each property builds its plan once per instance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricelake.plans import bronze, gold, silver
from pricelake.plans.lake import Lake


@dataclass(frozen=True)
class Inputs:
    price_feed: DataFrame
    postcode_loads: DataFrame
    fuel_types: DataFrame


def read_inputs(spark: SparkSession, base: str) -> Inputs:
    """Landed rows stored as Parquet tables ``price_feed``, ``postcode_loads`` and ``fuel_types`` under ``base``."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")

    return Inputs(read("price_feed"), read("postcode_loads"), read("fuel_types"))


class Layers:
    """Every pipeline table as a DataFrame, derived from :class:`Inputs`.

    ``materialize=True`` writes the bronze price table and both histories with
    ``checkpoint()`` (to the session's checkpoint folder) the first time they are
    used. Their plans branch (history boundaries, shared dimensions), and column
    pruning makes the branches differ, so without a cut each branch would
    recompute the whole chain from the landed rows.
    """

    def __init__(self, inputs: Inputs, materialize: bool = True):
        self.inputs = inputs
        self.materialize = materialize

    def _cut(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        from pricelake.session import checkpoint_dir

        checkpoint_dir(df.sparkSession)
        return df.checkpoint()

    @classmethod
    def from_path(cls, spark: SparkSession, base: str, materialize: bool = True) -> Layers:
        return cls(read_inputs(spark, base), materialize=materialize)

    # bronze
    @cached_property
    def bronze_prices(self) -> DataFrame:
        return self._cut(bronze.prices_raw(self.inputs.price_feed))

    @cached_property
    def bronze_postcodes(self) -> DataFrame:
        return bronze.postcodes(self.inputs.postcode_loads)

    @cached_property
    def bronze_fuel_types(self) -> DataFrame:
        return bronze.fuel_types(self.inputs.fuel_types)

    # silver
    @cached_property
    def prepared_cdc(self) -> DataFrame:
        return silver.prepare_cdc(self.bronze_prices)

    @cached_property
    def cdc_data(self) -> DataFrame:
        return self._cut(silver.cdc_data(self.prepared_cdc))

    @cached_property
    def forecourts(self) -> DataFrame:
        return silver.forecourts(self.cdc_data)

    @cached_property
    def price_rows(self) -> DataFrame:
        return silver.price_rows(self.cdc_data)

    @cached_property
    def prepared_prices(self) -> DataFrame:
        return silver.prepare_prices(self.cdc_data)

    @cached_property
    def prices(self) -> DataFrame:
        return self._cut(silver.prices(self.prepared_prices))

    @cached_property
    def silver_postcodes(self) -> DataFrame:
        return silver.postcodes(self.bronze_postcodes)

    @cached_property
    def silver_fuel_types(self) -> DataFrame:
        return silver.fuel_types(self.bronze_fuel_types)

    # gold
    @cached_property
    def gold_postcodes(self) -> DataFrame:
        return gold.postcodes(self.silver_postcodes)

    @cached_property
    def gold_fuel_types(self) -> DataFrame:
        return gold.fuel_types(self.silver_fuel_types)

    @cached_property
    def active_forecourts(self) -> DataFrame:
        return gold.active_forecourts(self.forecourts)

    @cached_property
    def latest_original_prices(self) -> DataFrame:
        return gold.latest_original_prices(self.prices)

    @cached_property
    def latest_prices(self) -> DataFrame:
        return gold.latest_prices(self.prices)


def _stored(table: str) -> property:
    return property(lambda self: self.lake.read(table))


class StoredLayers(Layers):
    """The pipeline's tables as a refresh stored them; what is not stored is derived from those that are."""

    def __init__(self, lake: Lake):
        self.lake, self.materialize = lake, False

    bronze_prices, bronze_postcodes, bronze_fuel_types = map(_stored, ("bronze.prices_raw", "bronze.postcodes", "bronze.fuel_types"))
    cdc_data, forecourts, prices = map(_stored, ("silver.cdc_data", "silver.forecourts", "silver.prices"))
    silver_postcodes, silver_fuel_types = map(_stored, ("silver.postcodes", "silver.fuel_types"))
    gold_postcodes, gold_fuel_types, active_forecourts = map(_stored, ("gold.postcodes", "gold.fuel_types", "gold.active_forecourts"))
    latest_original_prices, latest_prices = map(_stored, ("gold.latest_original_prices", "gold.latest_prices"))
