"""Column-level functions: every one builds a native Spark expression, no Python UDFs."""

from pricelake.functions.geo import EARTH_RADIUS_KM, haversine_km
from pricelake.functions.parsing import parse_decimal, parse_feed_timestamp, parse_flag, unreadable
from pricelake.functions.postcode import clean_postcode, outward_code, postcode_area
from pricelake.functions.prices import outrageous, repair_price
from pricelake.functions.util import as_col, null_safe_differs, row_hashes

__all__ = [
    "EARTH_RADIUS_KM",
    "as_col",
    "clean_postcode",
    "haversine_km",
    "null_safe_differs",
    "outrageous",
    "outward_code",
    "parse_decimal",
    "parse_feed_timestamp",
    "parse_flag",
    "postcode_area",
    "repair_price",
    "row_hashes",
    "unreadable",
]
