"""Tables that gain rows with every run of the incremental refresh, published together with the run's other tables.

Each function takes the lake as the run leaves it, the lake as it was before, and the landed feed rows that the run
applied. Runs are numbered from 1. A run that stopped and was repeated adds its rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.metrics import metric_query
from pricelake.plans import refresh
from pricelake.plans.lake import Lake
from pricelake.plans.metric_views import latest_prices_view
from pricelake.plans.pipeline import StoredLayers

PRICE_CHANGES = "gold.latest_price_changes"
DASHBOARD = "gold.dashboard_figures"
PRICE_COUNTS = "gold.price_counts"
RUN_LOG = "meta.run_log"

#: The dashboard's groupings and the dimensions they use.
GROUPINGS = {
    "type": ["fuel_type_description", "forecourt_type"],
    "brand": ["fuel_type_description", "brand_name"],
    "area": ["fuel_type_description", "geographic_postcode"],
    "total": [],
}
_DIMENSIONS = ["fuel_type_description", "forecourt_type", "brand_name", "geographic_postcode"]


def _add(lake: Lake, table: str, rows: DataFrame) -> None:
    lake.write(rows.select(F.lit(lake.version).alias("run"), "*"), table, replace=[])


def price_changes(lake: Lake, before: Lake, feed: DataFrame) -> None:
    """Which latest prices the run added, changed or removed, with their new values."""
    key, values = ["forecourt_id", "fuel_type_code"], ["last_update", "postcode", "price"]
    old, new = (x.read("gold.latest_prices").select(*key, F.struct(*values).alias(side)) for x, side in ((before, "old"), (lake, "new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    both = old.join(new, key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    _add(lake, PRICE_CHANGES, both.select(*key, change.alias("change"), *[f"new.{c}" for c in values]))


def medians_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count and exact median price of coarser groups, from how often each price occurs in finer ones."""
    return counts.groupBy(*by).agg(F.sum("count").alias("count"), F.percentile(F.col("price").cast("double"), 0.5, F.col("count")).alias("median_price"))


def dashboard_figures(lake: Lake, before: Lake, feed: DataFrame) -> None:
    """The dashboard's counts and medians, from a stored count for each price and finest group."""
    view = latest_prices_view(StoredLayers(lake))
    counts = lake.write(metric_query(view, [*_DIMENSIONS, "price"], ["count"]), PRICE_COUNTS)
    figures = None
    for name, by in GROUPINGS.items():
        unused = {c: F.lit(None).cast("string") for c in _DIMENSIONS if c not in by}
        rows = medians_from_counts(counts, by).withColumns(unused).select(F.lit(name).alias("grouping"), *_DIMENSIONS, "count", "median_price")
        figures = rows if figures is None else figures.unionByName(rows)
    _add(lake, DASHBOARD, figures)


def run_log(lake: Lake, before: Lake, feed: DataFrame) -> None:
    """What the run read, added and set aside, and how many versions both histories hold after it."""
    count = {t: lake.read(t).count() for t in ("bronze.prices_raw", "silver.cdc_data", "silver.forecourts", "silver.prices", refresh.QUARANTINE)}
    had = {t: before.read(t).count() for t in ("bronze.prices_raw", refresh.QUARANTINE)}
    numbers = {
        "new_records": count["bronze.prices_raw"] - had["bronze.prices_raw"],
        "quarantined_rows": count[refresh.QUARANTINE] - had[refresh.QUARANTINE],
        "station_versions": count["silver.cdc_data"],
        "dropped_versions": count["silver.cdc_data"] - count["silver.forecourts"],
        "price_versions": count["silver.prices"],
    }
    read = feed.agg(F.count_distinct("file_name").alias("files_read"), F.count("*").alias("rows_read"))
    _add(lake, RUN_LOG, read.select("*", *[F.lit(n).cast("long").alias(c) for c, n in numbers.items()]))
