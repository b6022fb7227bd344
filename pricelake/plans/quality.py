"""Data-quality reports: rule violations, unreadable feed values, history and dimension checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import clean_postcode, outrageous, unreadable
from pricelake.operators.history import END, START, previous_in_key
from pricelake.operators.reshape import unpivot_groups
from pricelake.plans import silver
from pricelake.plans.bronze import typed_value
from pricelake.plans.pipeline import Layers
from pricelake.sources.feed import TYPED_COLUMNS, normalize_feed_headers


def expectation_report(layers: Layers) -> DataFrame:
    """Rows breaking each rule in a full refresh, with the rule's action."""
    qa = silver.no_qa_entries()
    ts = silver.null_price_timestamp()
    stations = silver.with_name_fallback(layers.cdc_data).agg(F.count_if(qa.broken()).alias("v")).select(
        F.lit(qa.name).alias("rule_name"), F.lit(qa.action).alias("action"), F.col("v").alias("violations")
    )
    prices = layers.price_rows.agg(
        F.count_if(outrageous(F.col("price"))).alias("o"), F.count_if(ts.broken()).alias("t")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("no_outrageous_prices").alias("rule_name"), F.lit("fail").alias("action"),
                         F.col("o").alias("violations")),
                F.struct(F.lit(ts.name).alias("rule_name"), F.lit(ts.action).alias("action"),
                         F.col("t").alias("violations")),
            )
        )
    )
    return stations.unionByName(prices)


def qa_sites_dropped(layers: Layers) -> DataFrame:
    """Stations whose versions the test-site rule removes, with how many versions each loses."""
    dropped = silver.with_name_fallback(layers.cdc_data).where(silver.no_qa_entries().broken())
    return dropped.groupBy("forecourt_id", "trading_name", "brand_name").agg(
        F.count(F.lit(1)).alias("dropped_versions")
    )


def outrageous_price_rows(layers: Layers) -> DataFrame:
    """The per-fuel rows that would stop an update, for inspection instead of failure."""
    return layers.price_rows.where(outrageous(F.col("price")))


def feed_parse_failures(price_feed: DataFrame) -> DataFrame:
    """Per typed bronze column: rows whose text is present but unreadable, and rows with no text."""
    feed = normalize_feed_headers(price_feed)
    aggs = []
    for src, name, kind in TYPED_COLUMNS:
        aggs.append(F.count_if(unreadable(src, typed_value(src, kind))).alias(f"f_{name}"))
        aggs.append(F.count_if(F.col(src).isNull()).alias(f"n_{name}"))
    totals = feed.agg(*aggs)
    groups = {name: {"failed_rows": F.col(f"f_{name}"), "null_rows": F.col(f"n_{name}")} for _, name, _ in TYPED_COLUMNS}
    return unpivot_groups(totals, [], groups, "column_name")


def quarantine_unreadable_rows(price_feed: DataFrame) -> DataFrame:
    """Every feed row holding a value that cannot be typed, with the failing bronze column names."""
    feed = normalize_feed_headers(price_feed)
    failed = F.array_compact(
        F.array(*[F.when(unreadable(src, typed_value(src, kind)), F.lit(name)) for src, name, kind in TYPED_COLUMNS])
    )
    return (
        feed.select("file_name", "forecourt_update_timestamp", "node_id", failed.alias("failed_columns"))
        .where(F.size("failed_columns") > 0)
    )


def _history_problems(history: DataFrame, table: str, keys: list[str], seq: str) -> DataFrame:
    fuel = F.col("fuel_type_code") if "fuel_type_code" in keys else F.lit(None).cast("string")
    open_count = (
        history.groupBy(*keys).agg(F.count_if(F.col(END).isNull()).alias("_open"))
        .where("_open <> 1")
        .select(*keys, F.lit("open_count").alias("problem"))
    )
    order = history.where(F.col(END).isNotNull() & (F.col(END) <= F.col(START))).select(*keys, F.lit("order").alias("problem"))
    sequence = history.where(~F.col(START).eqNullSafe(F.col(seq))).select(*keys, F.lit("sequence").alias("problem"))
    chained = previous_in_key(history.select(*keys, START, END), keys, [END])
    gaps = chained.where(
        F.col("has_previous") & F.col(f"prev_{END}").isNotNull() & (F.col(f"prev_{END}") != F.col(START))
    ).select(*keys, F.lit("gap_or_overlap").alias("problem"))
    found = reduce(DataFrame.unionByName, [open_count, order, sequence, gaps])
    return found.select(
        F.lit(table).alias("table_name"), "forecourt_id", fuel.alias("fuel_type_code"), "problem"
    ).distinct()


def history_integrity_check(layers: Layers) -> DataFrame:
    """Every key of the two histories that breaks a type-2 invariant, by problem."""
    return _history_problems(layers.cdc_data, "silver_cdc_data", ["forecourt_id"], "entry_timestamp").unionByName(
        _history_problems(layers.prices, "silver_prices", ["forecourt_id", "fuel_type_code"], "price_timestamp")
    )


def dimension_key_check(layers: Layers) -> DataFrame:
    """Per star-schema dimension: rows, keys held by more than one row, NULL keys."""

    def check(name: str, df: DataFrame, key: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(
            F.lit(name).alias("dimension"),
            F.sum("n").cast("bigint").alias("rows"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicated_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        )

    return reduce(
        DataFrame.unionByName,
        [
            check("gold_postcodes", layers.gold_postcodes, "postcode"),
            check("gold_fuel_types", layers.gold_fuel_types, "fuel_type_code"),
            check("gold_active_forecourts", layers.active_forecourts, "forecourt_id"),
        ],
    )


def postcode_reload_changes(silver_postcodes: DataFrame) -> DataFrame:
    """Postcodes whose coordinates differ between their oldest and newest loads."""
    per_load = (
        silver_postcodes.where(F.col("postcode").isNotNull())
        .groupBy("postcode", "ingestion_time")
        .agg(F.max(F.struct("latitude", "longitude")).alias("c"))
    )
    ends = per_load.groupBy("postcode").agg(
        F.min_by(F.struct("ingestion_time", "c"), "ingestion_time").alias("old"),
        F.max_by(F.struct("ingestion_time", "c"), "ingestion_time").alias("new"),
    )
    return ends.where(
        (F.col("old.ingestion_time") != F.col("new.ingestion_time"))
        & (
            ~F.col("old.c.latitude").eqNullSafe(F.col("new.c.latitude"))
            | ~F.col("old.c.longitude").eqNullSafe(F.col("new.c.longitude"))
        )
    ).select(
        "postcode",
        F.col("old.ingestion_time").alias("old_ingestion_time"),
        F.col("old.c.latitude").alias("old_latitude"),
        F.col("old.c.longitude").alias("old_longitude"),
        F.col("new.ingestion_time").alias("new_ingestion_time"),
        F.col("new.c.latitude").alias("new_latitude"),
        F.col("new.c.longitude").alias("new_longitude"),
    )


def hot_station_share(layers: Layers) -> DataFrame:
    """For every station of the bronze table: its rows there and in both histories, and their shares of each table."""
    tables = {"bronze_rows": layers.prepared_cdc, "station_versions": layers.cdc_data, "price_versions": layers.prices}
    counts = [t.groupBy("forecourt_id").agg(F.count("*").alias(c)) for c, t in tables.items()]
    held = reduce(lambda a, b: a.join(b, "forecourt_id", "left"), counts).fillna(0)
    share = {"bronze_rows": "bronze_share", "station_versions": "station_version_share", "price_versions": "price_version_share"}
    columns = [x for c, t in tables.items() for x in (F.col(c), F.try_divide(F.col(c), F.lit(t.count())).alias(share[c]))]
    return held.select("forecourt_id", *columns)


def delisted_open_stations(layers: Layers, days: int = 7) -> DataFrame:
    """Open stations last listed more than ``days`` days before the newest file, and their successors.

    A live station is listed again every day. A successor shares a source id with the station and was listed later;
    of several, the one listed last, then the least id.
    """
    feed = layers.inputs.price_feed
    listed = feed.groupBy("node_id", "trading_name", "location_postcode").agg(F.max("file_landed_at").alias("listed_at"))
    keys = silver.station_key(clean_postcode("location_postcode"), F.col("trading_name"))
    listed = listed.select("node_id", keys.alias("forecourt_id"), "listed_at")
    last = listed.groupBy("forecourt_id").agg(F.max("listed_at").alias("last_listed_at"))
    newest = last.agg(F.max("last_listed_at")).first()[0]
    gone = layers.active_forecourts.join(last, "forecourt_id").where(F.col("last_listed_at") < F.lit(newest) - F.make_dt_interval(F.lit(days)))
    gone = gone.select("forecourt_id", "trading_name", "postcode", "last_listed_at")
    ids = listed.select("node_id", "forecourt_id").distinct()
    others = ids.join(last, "forecourt_id").select("node_id", F.col("forecourt_id").alias("other_id"), F.col("last_listed_at").alias("other_listed_at"))
    later = gone.join(ids, "forecourt_id").join(others, "node_id").where("other_id <> forecourt_id AND other_listed_at > last_listed_at")
    successors = later.groupBy("forecourt_id").agg(F.min(F.struct((-F.unix_micros("other_listed_at")).alias("order"), "other_id")).alias("next"))
    return gone.join(successors, "forecourt_id", "left").select(*gone.columns, F.col("next.other_id").alias("successor_id"))
