"""Runnable jobs: each takes a session and the folder holding the landed tables.

``base`` holds ``price_feed``, ``postcode_loads`` and ``fuel_types`` as Parquet
(one row per landed CSV line, with the file it came from). Every job returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.metrics import metric_query as run_metric_query
from pricelake.plans import approx, feed_reports, market, quality, timeseries
from pricelake.plans import metric_views as mv
from pricelake.plans.pipeline import Layers
from pricelake.session import apply_job_conf


def layers(spark: SparkSession, base: str) -> Layers:
    apply_job_conf(spark)
    return Layers.from_path(spark, base)


# Bronze, silver and gold tables.
def bronze_prices_raw(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).bronze_prices


def bronze_postcodes(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).bronze_postcodes


def bronze_fuel_types(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).bronze_fuel_types


def silver_prepare_cdc(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).prepared_cdc


def silver_cdc_data(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).cdc_data


def silver_forecourts(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).forecourts


def silver_prepare_prices(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).prepared_prices


def silver_prices(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).prices


def silver_postcodes(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).silver_postcodes


def silver_fuel_types(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).silver_fuel_types


def gold_postcodes(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).gold_postcodes


def gold_fuel_types(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).gold_fuel_types


def gold_active_forecourts(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).active_forecourts


def gold_latest_original_prices(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).latest_original_prices


def gold_latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return layers(spark, base).latest_prices


# Metric views.
def metrics_latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return mv.by_fuel_and_type(layers(spark, base))


def metrics_latest_original_prices(spark: SparkSession, base: str) -> DataFrame:
    return mv.by_fuel_and_type(layers(spark, base), original=True)


def metric_query(
    spark: SparkSession,
    base: str,
    view: str = "latest_original_prices",
    by: tuple[str, ...] = ("geographic_postcode", "forecourt_type"),
    where=None,
    where_dimensions: tuple[str, ...] = (),
) -> DataFrame:
    """Any dimensions of either metric view, with an optional filter over dimensions."""
    return run_metric_query(mv.view(layers(spark, base), view), by, where=where, where_dimensions=where_dimensions)


def metrics_by_brand_and_fuel(spark: SparkSession, base: str) -> DataFrame:
    return mv.by_dimensions(layers(spark, base), ["brand_name", "fuel_type_description"])


def metrics_by_area_and_fuel(spark: SparkSession, base: str) -> DataFrame:
    return mv.by_dimensions(layers(spark, base), ["geographic_postcode", "fuel_type_description"])


def metrics_by_outward_and_fuel(spark: SparkSession, base: str) -> DataFrame:
    return mv.by_dimensions(layers(spark, base), ["outward_postcode", "fuel_type_description"])


def metrics_grand_total(spark: SparkSession, base: str) -> DataFrame:
    return mv.by_dimensions(layers(spark, base), [])


def metrics_supermarkets_by_fuel(spark: SparkSession, base: str) -> DataFrame:
    return mv.supermarkets_by_fuel(layers(spark, base))


def metrics_price_map_by_fuel(spark: SparkSession, base: str) -> DataFrame:
    return mv.by_dimensions(layers(spark, base), ["latitude", "longitude", "fuel_type_description"])


def metrics_cleaned_vs_original_by_fuel(spark: SparkSession, base: str) -> DataFrame:
    return mv.cleaned_vs_original_by_fuel(layers(spark, base))


# History reports.
def price_as_of(spark: SparkSession, base: str, instant=timeseries.DEFAULT_AS_OF) -> DataFrame:
    return timeseries.price_as_of(layers(spark, base).prices, instant)


def station_as_of(spark: SparkSession, base: str, instant=timeseries.DEFAULT_AS_OF) -> DataFrame:
    return timeseries.station_as_of(layers(spark, base).forecourts, instant)


def daily_closing_prices(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.daily_closing_prices(layers(spark, base).prices)


def daily_median_price_by_fuel(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.daily_median_price_by_fuel(daily_closing_prices(spark, base))


def weekly_time_weighted_price(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.weekly_time_weighted_price(layers(spark, base).prices)


def price_change_counts(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.price_change_counts(layers(spark, base).prices)


def price_moves(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.price_moves(layers(spark, base).prices)


def rockets_and_feathers(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.rockets_and_feathers(price_moves(spark, base))


def stale_latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.stale_latest_prices(layers(spark, base).latest_prices)


def station_attribute_changes(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.station_attribute_changes(layers(spark, base).cdc_data)


def brand_switches(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.brand_switches(layers(spark, base).cdc_data)


def weekly_closure_counts(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.weekly_closure_counts(layers(spark, base).forecourts)


# Market reports.
def cheapest_by_outward_and_fuel(spark: SparkSession, base: str) -> DataFrame:
    return market.cheapest_by_outward_and_fuel(layers(spark, base))


def top5_cheapest_by_area_and_fuel(spark: SparkSession, base: str) -> DataFrame:
    return market.top5_cheapest_by_area_and_fuel(layers(spark, base))


def price_spread_by_outward_and_fuel(spark: SparkSession, base: str) -> DataFrame:
    return market.price_spread_by_outward_and_fuel(layers(spark, base))


def brand_premium_by_fuel(spark: SparkSession, base: str) -> DataFrame:
    return market.brand_premium_by_fuel(layers(spark, base))


def nearest_competitor_price(spark: SparkSession, base: str) -> DataFrame:
    return market.nearest_competitor_price(layers(spark, base))


def fuel_availability_by_area(spark: SparkSession, base: str) -> DataFrame:
    return market.fuel_availability_by_area(layers(spark, base))


def station_location_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return market.station_location_mismatch(layers(spark, base))


def unmatched_station_postcodes(spark: SparkSession, base: str) -> DataFrame:
    return market.unmatched_station_postcodes(layers(spark, base))


# Quality reports.
def expectation_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.expectation_report(layers(spark, base))


def qa_sites_dropped(spark: SparkSession, base: str) -> DataFrame:
    return quality.qa_sites_dropped(layers(spark, base))


def outrageous_price_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.outrageous_price_rows(layers(spark, base))


def feed_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    return quality.feed_parse_failures(layers(spark, base).inputs.price_feed)


def quarantine_unreadable_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_unreadable_rows(layers(spark, base).inputs.price_feed)


def history_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.history_integrity_check(layers(spark, base))


def dimension_key_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.dimension_key_check(layers(spark, base))


def postcode_reload_changes(spark: SparkSession, base: str) -> DataFrame:
    return quality.postcode_reload_changes(layers(spark, base).silver_postcodes)


# Feed reports.
def feed_timestamp_parsing(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.feed_timestamp_parsing(layers(spark, base).inputs.price_feed)


def flag_parsing(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.flag_parsing(layers(spark, base).inputs.price_feed)


def price_unit_repair(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.price_unit_repair(layers(spark, base).inputs.price_feed)


def postcode_normalization(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.postcode_normalization(layers(spark, base).inputs.price_feed)


def station_keys(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.station_keys(layers(spark, base).bronze_prices)


def node_id_changes(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.node_id_changes(layers(spark, base).bronze_prices)


def station_identity_resolution(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.station_identity_resolution(layers(spark, base).bronze_prices)


def feed_duplicate_rates(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.feed_duplicate_rates(layers(spark, base).inputs.price_feed)


def feed_lag_by_file(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.feed_lag_by_file(layers(spark, base).inputs.price_feed)


def late_records(spark: SparkSession, base: str) -> DataFrame:
    return feed_reports.late_records(layers(spark, base).inputs.price_feed)


# Approximate reports.
def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_price_quantiles(layers(spark, base).latest_prices)


def approx_distinct_stations_by_brand(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_stations_by_brand(layers(spark, base).forecourts)


def approx_daily_median_price_by_fuel(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_median_price_by_fuel(daily_closing_prices(spark, base))


# Refresh jobs: write every table under a fresh folder in the shared checkpoint area.
DEFAULT_WAVE_CUTOFFS = ("2026-02-15 00:00:00", "2026-03-15 00:00:00")


def full_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Build all thirteen tables from every landed row; one row per table with its row count."""
    from pricelake.plans.pipeline import read_inputs
    from pricelake.plans.refresh import full_refresh as run
    from pricelake.session import work_dir

    return run(spark, read_inputs(spark, base), root or work_dir(spark, "full-refresh"))


def incremental_refresh(
    spark: SparkSession, base: str, cutoffs=DEFAULT_WAVE_CUTOFFS, root: str | None = None
) -> DataFrame:
    """Load the landed files in waves split at ``cutoffs``, then the rest; returns the final row counts."""
    from pricelake.plans.pipeline import read_inputs
    from pricelake.plans.refresh import incremental_refresh as run
    from pricelake.session import work_dir

    inputs = read_inputs(spark, base)
    root = root or work_dir(spark, "incremental-refresh")
    for cut in cutoffs:
        run(spark, inputs, root, until=cut)
    return run(spark, inputs, root)


def _after_runs(spark: SparkSession, base: str, cutoffs, report, table: str, root: str | None) -> DataFrame:
    """Apply the landed files in runs split at ``cutoffs``, then the rest, and return what ``report`` stored."""
    from pricelake.plans.lake import Lake
    from pricelake.plans.pipeline import read_inputs
    from pricelake.plans.refresh import incremental_refresh as run
    from pricelake.session import work_dir

    inputs, root = read_inputs(spark, base), root or work_dir(spark, "runs")
    for cut in (*cutoffs, None):
        run(spark, inputs, root, until=cut, reports=[report])
    return Lake(spark, root).read(table)


def latest_price_change_feed(
    spark: SparkSession, base: str, cutoffs=("2026-02-15 00:00:00", "2026-02-16 00:00:00", "2026-02-17 00:00:00"), root: str | None = None
) -> DataFrame:
    """After each run, the latest prices that it added, changed or removed."""
    from pricelake.plans.run_reports import PRICE_CHANGES, price_changes

    return _after_runs(spark, base, cutoffs, price_changes, PRICE_CHANGES, root)


def dashboard_metrics_by_run(spark: SparkSession, base: str, cutoffs=DEFAULT_WAVE_CUTOFFS, root: str | None = None) -> DataFrame:
    """The dashboard's counts and median prices after each run, answered from the stored gold tables."""
    from pricelake.plans.run_reports import DASHBOARD, dashboard_figures

    return _after_runs(spark, base, cutoffs, dashboard_figures, DASHBOARD, root)


def refresh_run_log(spark: SparkSession, base: str, cutoffs=DEFAULT_WAVE_CUTOFFS, root: str | None = None) -> DataFrame:
    """What each run read, added, set aside and dropped."""
    from pricelake.plans.run_reports import RUN_LOG, run_log

    return _after_runs(spark, base, cutoffs, run_log, RUN_LOG, root)


def hot_station_share(spark: SparkSession, base: str) -> DataFrame:
    """The share of bronze rows and history versions that each station holds."""
    return quality.hot_station_share(layers(spark, base))


def delisted_open_stations(spark: SparkSession, base: str) -> DataFrame:
    """Open stations that the feed stopped listing, with the station that took their source id."""
    return quality.delisted_open_stations(layers(spark, base))


def price_history_compaction(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The price history with neighbouring versions of equal price made one, stored as a table of its own."""
    from pricelake.session import work_dir

    path = f"{root or work_dir(spark, 'compact-prices')}/price_intervals"
    timeseries.price_intervals(layers(spark, base).prices).write.parquet(path)
    return spark.read.parquet(path)
