"""Layout of the station price feed and its reference files.

The feed is a CSV snapshot per landed file. Its headers are dotted names such as
``forecourts.location.postcode``; tables of landed rows use the same names in
lower case, without the leading ``forecourts.`` and with ``_`` for ``.``
(``location_postcode``). :func:`normalize_feed_headers` maps the first form to
the second, so every job below works on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Fuel codes in the order of the bronze price columns.
FUELS = ["E5", "E10", "B7P", "B7S", "B10", "HVO"]
# Fuel codes in the order the price history lists them.
PRICE_ROW_FUELS = ["E5", "E10", "B7S", "B7P", "B10", "HVO"]

# Feed column (landed-table name) → bronze column, in bronze order, with how it is typed.
# Kinds: "text" copied unchanged, "time" feed timestamp, "flag" boolean,
# "coord" decimal(15,10), "price" decimal(10,4).
FEED_COLUMNS: list[tuple[str, str, str]] = [
    ("forecourt_update_timestamp", "last_update_string", "text"),
    ("forecourt_update_timestamp", "entry_timestamp", "time"),
    ("node_id", "forecourt_id", "text"),
    ("trading_name", "trading_name", "text"),
    ("brand_name", "brand_name", "text"),
    ("is_motorway_service_station", "motorway_service_station_flag", "flag"),
    ("is_supermarket_service_station", "supermarket_flag", "flag"),
    ("public_phone_number", "phone_number", "text"),
    ("temporary_closure", "temporary_closure", "flag"),
    ("permanent_closure", "permanent_closure", "flag"),
    ("location_postcode", "postcode", "text"),
    ("location_address_line_1", "address_line_1", "text"),
    ("location_address_line_2", "address_line_2", "text"),
    ("location_city", "city", "text"),
    ("location_county", "county", "text"),
    ("location_country", "country", "text"),
    ("location_latitude", "latitude", "coord"),
    ("location_longitude", "longitude", "coord"),
] + [
    item
    for f in FUELS
    for item in (
        (f"fuel_price_{f.lower()}", f, "price"),
        (f"price_change_effective_timestamp_{f.lower()}", f"{f}_timestamp", "time"),
    )
]

# The 29 required feed columns that make up one raw record, in header order.
RECORD_COLUMNS: list[str] = [src for src, name, _ in FEED_COLUMNS if name != "last_update_string"]

BRONZE_PRICE_COLUMNS: list[str] = [name for _, name, _ in FEED_COLUMNS]

# Bronze columns typed from text (everything except the copied strings).
TYPED_COLUMNS: list[tuple[str, str, str]] = [c for c in FEED_COLUMNS if c[2] != "text"]

# Station history columns, in the order the history lists them.
STATION_COLUMNS = [
    "entry_timestamp", "forecourt_id", "trading_name", "brand_name",
    "motorway_service_station_flag", "supermarket_flag", "phone_number",
    "temporary_closure", "permanent_closure", "postcode", "address_line_1",
    "address_line_2", "city", "county", "country", "latitude", "longitude",
] + [c for f in FUELS for c in (f, f"{f}_timestamp")]

PRICE_COLUMNS = ["forecourt_id", "postcode", "fuel_type_code", "original_price", "price", "price_timestamp"]


def feed_header_to_column(header: str) -> str:
    """Map a dotted CSV header to its landed-table column name."""
    name = header.strip().lower()
    if name.startswith("forecourts."):
        name = name[len("forecourts."):]
    return name.replace(".", "_")


def normalize_feed_headers(df: DataFrame) -> DataFrame:
    """Rename dotted CSV header columns to landed-table names; other columns are kept."""
    renames = {c: feed_header_to_column(c) for c in df.columns if feed_header_to_column(c) != c}
    return df.withColumnsRenamed(renames) if renames else df
