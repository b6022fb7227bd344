"""Reports on the landed feed itself: parsing, keys, repeats, lateness and source ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import (
    clean_postcode,
    outward_code,
    parse_decimal,
    parse_feed_timestamp,
    parse_flag,
    postcode_area,
    repair_price,
    row_hashes,
)
from pricelake.operators.graph import bipartite_components
from pricelake.operators.history import max_before
from pricelake.plans.silver import station_key
from pricelake.sources.feed import FUELS, RECORD_COLUMNS, normalize_feed_headers

TIME_COLUMNS = ["forecourt_update_timestamp"] + [f"price_change_effective_timestamp_{f.lower()}" for f in FUELS]
FLAG_COLUMNS = ["is_motorway_service_station", "is_supermarket_service_station", "temporary_closure", "permanent_closure"]
PRICE_TEXT_COLUMNS = [f"fuel_price_{f.lower()}" for f in FUELS]


def _cell_counts(feed: DataFrame, columns: list[str], keep_null: bool) -> DataFrame:
    """Occurrences of each distinct text across several columns (counted map-side before the shuffle)."""
    cells = normalize_feed_headers(feed).select(F.explode(F.array(*columns)).alias("text"))
    if not keep_null:
        cells = cells.where(F.col("text").isNotNull())
    return cells.groupBy("text").agg(F.count(F.lit(1)).alias("occurrences"))


def feed_timestamp_parsing(feed: DataFrame) -> DataFrame:
    """Every distinct feed time text with the UTC instant it denotes (NULL when unreadable)."""
    return _cell_counts(feed, TIME_COLUMNS, keep_null=False).select(
        "text", parse_feed_timestamp("text").alias("parsed"), "occurrences"
    )


def flag_parsing(feed: DataFrame) -> DataFrame:
    """Every distinct flag text, NULL included, with its boolean value."""
    return _cell_counts(feed, FLAG_COLUMNS, keep_null=True).select(
        "text", parse_flag("text").alias("value"), "occurrences"
    )


def price_unit_repair(feed: DataFrame) -> DataFrame:
    """Every distinct reported price text with its decimal value and repaired pence price."""
    counts = _cell_counts(feed, PRICE_TEXT_COLUMNS, keep_null=False)
    value = parse_decimal("text", 10, 4)
    return counts.select("text", value.alias("original_price"), "occurrences").select(
        "text", "original_price", repair_price("original_price").alias("price"), "occurrences"
    )


def postcode_normalization(feed: DataFrame) -> DataFrame:
    """Every distinct raw feed postcode, its clean form, area and outward code."""
    counts = (
        normalize_feed_headers(feed)
        .where(F.col("location_postcode").isNotNull())
        .groupBy(F.col("location_postcode").alias("raw_postcode"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    clean = clean_postcode("raw_postcode")
    return counts.select(
        "raw_postcode",
        clean.alias("clean_postcode"),
        postcode_area(clean).alias("geographic_postcode"),
        outward_code(clean).alias("outward_postcode"),
        "occurrences",
    )


def keyed_bronze(bronze_prices: DataFrame) -> DataFrame:
    """Bronze records with clean postcode and station key, keeping the source id as node_id."""
    pc = clean_postcode("postcode")
    return bronze_prices.select(
        pc.alias("postcode"),
        "trading_name",
        F.col("forecourt_id").alias("node_id"),
        "entry_timestamp",
        station_key(pc, F.col("trading_name")).alias("forecourt_id"),
    )


def station_keys(bronze_prices: DataFrame) -> DataFrame:
    """Every station identity (clean postcode, raw trading name) with its source ids and update span."""
    agg = keyed_bronze(bronze_prices).groupBy("postcode", "trading_name").agg(
        F.count_distinct("node_id").alias("node_ids"),
        F.min("entry_timestamp").alias("first_update"),
        F.max("entry_timestamp").alias("last_update"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.select(
        "postcode", "trading_name", station_key(F.col("postcode"), F.col("trading_name")).alias("forecourt_id"),
        "node_ids", "first_update", "last_update", "records",
    )


def node_id_changes(bronze_prices: DataFrame) -> DataFrame:
    """Per station key, every source id used for it, when, and how many distinct records."""
    return keyed_bronze(bronze_prices).groupBy("forecourt_id", "node_id").agg(
        F.min("entry_timestamp").alias("first_seen"),
        F.max("entry_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
    )


def station_identity_resolution(bronze_prices: DataFrame) -> DataFrame:
    """Station keys grouped into physical stations through shared source ids."""
    pairs = keyed_bronze(bronze_prices).select("forecourt_id", "node_id").distinct()
    labels = bipartite_components(pairs, "forecourt_id", "node_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("keys_in_entity"))
    return labels.join(sizes, "component").select(
        "forecourt_id", F.col("component").alias("entity_id"), "keys_in_entity"
    )


def feed_duplicate_rates(feed: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct raw records, and records not seen in any earlier-landed file."""
    feed = normalize_feed_headers(feed)
    # Only the hashes of records are shuffled, once: by them, all copies of a record come together.
    rows = feed.select("file_name", "file_landed_at", row_hashes(RECORD_COLUMNS).alias("record")).repartition("record")
    per_file = rows.groupBy("file_name", "file_landed_at", "record").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("file_landed_at").over(Window.partitionBy("record"))  # when the record first landed
    joined = per_file.select("file_name", "file_landed_at", "_n", first.alias("_first"))
    return joined.groupBy("file_name", "file_landed_at").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("file_landed_at") == F.col("_first")).alias("new_records"),
    )


def feed_lag_by_file(feed: DataFrame) -> DataFrame:
    """Per landed file: rows, unreadable update times, update span and lag behind landing."""
    feed = normalize_feed_headers(feed)
    t = parse_feed_timestamp("forecourt_update_timestamp")
    agg = feed.select("file_name", "file_landed_at", t.alias("t")).groupBy("file_name", "file_landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("t").isNull()).alias("unreadable_times"),
        F.min("t").alias("oldest_update"),
        F.max("t").alias("newest_update"),
    )
    return agg.withColumn(
        "lag_seconds", (F.unix_seconds("file_landed_at") - F.unix_seconds("newest_update")).cast("bigint")
    )


def late_records(feed: DataFrame) -> DataFrame:
    """Station versions that first landed after a newer version of the same station had landed."""
    feed = normalize_feed_headers(feed)
    pc = clean_postcode("location_postcode")
    keyed = feed.select(
        station_key(pc, F.col("trading_name")).alias("forecourt_id"),
        parse_feed_timestamp("forecourt_update_timestamp").alias("entry_timestamp"),
        "file_landed_at",
    ).where(F.col("entry_timestamp").isNotNull())
    firsts = keyed.groupBy("forecourt_id", "entry_timestamp").agg(F.min("file_landed_at").alias("first_landed_at"))
    with_prior = max_before(firsts, ["forecourt_id"], "first_landed_at", "entry_timestamp", "newest_before")
    return with_prior.where(F.col("newest_before") > F.col("entry_timestamp")).select(
        "forecourt_id", "entry_timestamp", "first_landed_at", "newest_before",
        (F.unix_seconds("first_landed_at") - F.unix_seconds("entry_timestamp")).cast("bigint").alias("delay_seconds"),
    )
