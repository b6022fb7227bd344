"""Bronze layer: landed text typed into columns, nothing cleaned yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import parse_decimal, parse_feed_timestamp, parse_flag, row_hashes
from pricelake.sources.feed import BRONZE_PRICE_COLUMNS, FEED_COLUMNS, normalize_feed_headers


def typed_value(source: str, kind: str) -> Column:
    """The typed bronze value of one feed column."""
    c = F.col(source)
    if kind == "time":
        return parse_feed_timestamp(c)
    if kind == "flag":
        return parse_flag(c)
    if kind == "coord":
        return parse_decimal(c, 15, 10)
    if kind == "price":
        return parse_decimal(c, 10, 4)
    return c


def type_price_feed(feed: DataFrame) -> DataFrame:
    """Type every feed row into the 30 bronze price columns. Extra feed columns are ignored."""
    feed = normalize_feed_headers(feed)
    return feed.select(*[typed_value(src, kind).alias(name) for src, name, kind in FEED_COLUMNS])


#: Hash of a record's source id and the week of its update, by which records are dealt out.
ORIGIN = "_origin"


def origin() -> Column:
    """The value of ``ORIGIN``: a station's records of a week lie together, where what they share takes little room."""
    return F.xxhash64("forecourt_id", F.date_trunc("week", "entry_timestamp"))


def prices_raw(feed: DataFrame) -> DataFrame:
    """The bronze price table: each distinct typed record once.

    Distinctness is over the 30 typed columns (texts such as 'TRUE' and 'true' type alike). Rows are typed before they
    are dealt out, as typed ones take less room, and repeats are dropped after it, in tasks that hold few rows at a time.
    """
    return type_price_feed(feed).repartition(F.xxhash64("last_update_string", "forecourt_id")).distinct()


def new_records(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Each distinct typed record once, without those of ``known``: the ``ORIGIN`` and ``record`` hashes of earlier ones.

    Rows are sorted by station before they are dealt out and stay in that order: repeats and the attributes that a
    station keeps from record to record then lie side by side, and compress to little.
    """
    typed = type_price_feed(feed).withColumn(ORIGIN, origin()).sortWithinPartitions("forecourt_id", "entry_timestamp")
    rows = typed.unionByName(known.withColumnRenamed("record", "_known"), allowMissingColumns=True).repartition(ORIGIN)
    rows = rows.withColumn("_record", F.coalesce("_known", row_hashes(BRONZE_PRICE_COLUMNS)))
    known_first = Window.partitionBy(ORIGIN, "_record").orderBy(F.col("_known").isNull())
    first = rows.withColumn("_place", F.row_number().over(known_first)).where("_place = 1 AND _known IS NULL")
    return first.select(*BRONZE_PRICE_COLUMNS)


def postcodes(loads: DataFrame, load_time: Column | None = None, keep: dict[str, Column] | None = None) -> DataFrame:
    """The bronze postcode table: every list row, with typed coordinates and its load time.

    Columns are bound by position (id, postcode, latitude, longitude); ``load_time``
    defaults to the file's landing time. ``keep`` names further columns to add.
    """
    id_, postcode, lat, lon = loads.columns[:4]
    ingestion = load_time if load_time is not None else F.col("file_landed_at")
    return loads.select(
        ingestion.cast("timestamp").alias("ingestion_time"),
        F.col(postcode).cast("string").alias("postcode"),
        parse_decimal(F.col(lat).cast("string"), 15, 10).alias("latitude"),
        parse_decimal(F.col(lon).cast("string"), 15, 10).alias("longitude"),
        *[value.alias(name) for name, value in (keep or {}).items()],
    )


def fuel_types(lookup: DataFrame) -> DataFrame:
    """The bronze fuel-type table: the lookup's first two columns, bound by position."""
    code, description = lookup.columns[:2]
    return lookup.select(
        F.col(code).cast("string").alias("fuel_type_code"),
        F.col(description).cast("string").alias("fuel_type_description"),
    )
