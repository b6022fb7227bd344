"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes one query's result from the landed tables, registered as
views ``price_feed``, ``postcode_loads`` and ``fuel_types``. Tests run them in
DuckDB and compare with the Spark jobs. DuckDB has no 64-bit xxHash, so inside
this SQL a station is keyed by the pair the hash is built from (clean postcode,
raw trading name); queries that output the hash itself have no entry here.
"""

from __future__ import annotations


def _ts(c: str) -> str:
    """Feed time text → UTC timestamp: wall time minus the GMT offset; NULL when unreadable."""
    pat = "^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT[+-][0-9]{4}"
    return (
        f"(CASE WHEN regexp_matches({c}, '{pat}') THEN "
        f"try_strptime(substr({c}, 5, 20), '%b %d %Y %H:%M:%S') - "
        f"(CASE WHEN substr({c}, 29, 1) = '-' THEN -1 ELSE 1 END) * "
        f"to_minutes(CAST(substr({c}, 30, 2) AS INTEGER) * 60 + CAST(substr({c}, 32, 2) AS INTEGER)) END)"
    )


def _flag(c: str) -> str:
    return f"(CASE WHEN lower({c}) = 'true' THEN true WHEN lower({c}) = 'false' THEN false END)"


def _dec(c: str, p: int, s: int) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({c} AS DECIMAL({p},{s})) END)"
    )


def _clean_pc(c: str) -> str:
    p = f"upper(regexp_replace({c}, '\\s', '', 'g'))"
    return f"(CASE WHEN length({p}) >= 5 THEN substr({p}, 1, length({p}) - 3) || ' ' || substr({p}, length({p}) - 2) ELSE {p} END)"


def _repair(p: str) -> str:
    return (
        f"(CASE WHEN {p} IS NULL OR {p} < 0.5 THEN NULL "
        f"WHEN {p} < 2.5 THEN CAST({p} * 100 AS DOUBLE) "
        f"WHEN {p} < 50 THEN CAST({p} * 10 AS DOUBLE) "
        f"WHEN {p} <= 500 THEN CAST({p} AS DOUBLE) "
        f"WHEN {p} < 10000 THEN CAST({p} * 0.1 AS DOUBLE) "
        f"WHEN {p} < 100000 THEN CAST({p} * 0.01 AS DOUBLE) "
        f"ELSE CAST({p} * 0.001 AS DOUBLE) END)"
    )


FUELS = ["E5", "E10", "B7P", "B7S", "B10", "HVO"]
PRICE_ROW_FUELS = ["E5", "E10", "B7S", "B7P", "B10", "HVO"]

_BRONZE_SELECT = ",\n    ".join(
    [
        "forecourt_update_timestamp AS last_update_string",
        f"{_ts('forecourt_update_timestamp')} AS entry_timestamp",
        "node_id AS forecourt_id",
        "trading_name",
        "brand_name",
        f"{_flag('is_motorway_service_station')} AS motorway_service_station_flag",
        f"{_flag('is_supermarket_service_station')} AS supermarket_flag",
        "public_phone_number AS phone_number",
        f"{_flag('temporary_closure')} AS temporary_closure",
        f"{_flag('permanent_closure')} AS permanent_closure",
        "location_postcode AS postcode",
        "location_address_line_1 AS address_line_1",
        "location_address_line_2 AS address_line_2",
        "location_city AS city",
        "location_county AS county",
        "location_country AS country",
        f"{_dec('location_latitude', 15, 10)} AS latitude",
        f"{_dec('location_longitude', 15, 10)} AS longitude",
    ]
    + [
        x
        for f in FUELS
        for x in (
            f"{_dec(f'fuel_price_{f.lower()}', 10, 4)} AS {f}",
            f"{_ts(f'price_change_effective_timestamp_{f.lower()}')} AS {f}_timestamp",
        )
    ]
)

_STATION_REST = [
    "brand_name", "motorway_service_station_flag", "supermarket_flag", "phone_number", "temporary_closure",
    "permanent_closure", "address_line_1", "address_line_2", "city", "county", "country", "latitude", "longitude",
] + [c for f in FUELS for c in (f, f"{f}_timestamp")]

_PRICE_UNION = "\n    UNION ALL ".join(
    f"SELECT k_pc, k_name, postcode, '{f}' AS fuel_type_code, {f} AS original_price, "
    f"{_repair(f)} AS price, {f}_timestamp AS price_timestamp FROM cdc"
    for f in PRICE_ROW_FUELS
)

# The pipeline as common table expressions; every query below appends its own SELECT.
PIPELINE_CTES = f"""
WITH bronze AS (
  SELECT DISTINCT
    {_BRONZE_SELECT}
  FROM price_feed
),
prepared AS (
  SELECT * EXCLUDE (postcode, last_update_string, forecourt_id),
         {_clean_pc('postcode')} AS postcode,
         {_clean_pc('postcode')} AS k_pc, trading_name AS k_name
  FROM bronze
),
station_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY k_pc, k_name, entry_timestamp
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _STATION_REST)}) AS rn
  FROM prepared WHERE entry_timestamp IS NOT NULL
),
cdc AS (
  SELECT * EXCLUDE (rn), entry_timestamp AS __START_AT,
         lead(entry_timestamp) OVER (PARTITION BY k_pc, k_name ORDER BY entry_timestamp) AS __END_AT
  FROM station_ranked WHERE rn = 1
),
forecourts AS (
  SELECT k_pc, k_name, entry_timestamp, coalesce(trading_name, brand_name) AS trading_name, brand_name,
         motorway_service_station_flag, supermarket_flag, phone_number,
         coalesce(temporary_closure, false) AS temporary_closure,
         coalesce(permanent_closure, false) AS permanent_closure,
         postcode, address_line_1, address_line_2, city, county, country,
         latitude AS reported_latitude, longitude AS reported_longitude, __START_AT, __END_AT
  FROM cdc
  WHERE lower(coalesce(trading_name, brand_name)) NOT LIKE '%preprod%'
    AND lower(coalesce(trading_name, brand_name)) NOT LIKE '%-new'
    AND (brand_name IS NULL OR lower(brand_name) NOT LIKE '%pre-prod%')
),
price_rows AS (
    {_PRICE_UNION}
),
price_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY k_pc, k_name, fuel_type_code, price_timestamp
    ORDER BY postcode DESC NULLS LAST, original_price DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM price_rows WHERE price_timestamp IS NOT NULL
),
prices AS (
  SELECT * EXCLUDE (rn), price_timestamp AS __START_AT,
         lead(price_timestamp) OVER (PARTITION BY k_pc, k_name, fuel_type_code ORDER BY price_timestamp) AS __END_AT
  FROM price_ranked WHERE rn = 1
),
latest AS (
  SELECT price_timestamp AS last_update, postcode, k_pc, k_name, fuel_type_code, original_price, price
  FROM (SELECT *, max(price_timestamp) OVER (PARTITION BY k_pc, k_name, fuel_type_code) AS m FROM prices)
  WHERE price_timestamp = m
),
postcode_rows AS (
  SELECT file_landed_at AS ingestion_time, postcode,
         {_dec('latitude', 15, 10)} AS latitude, {_dec('longitude', 15, 10)} AS longitude
  FROM postcode_loads
),
gold_postcodes AS (
  SELECT postcode,
         nullif(regexp_extract(upper(postcode), '^[A-Z]{{1,2}}'), '') AS geographic_postcode,
         nullif(regexp_extract(upper(postcode), '^[A-Z]{{1,2}}[0-9][0-9A-Z]?'), '') AS outward_postcode,
         latitude, longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY postcode
          ORDER BY ingestion_time DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
        FROM postcode_rows WHERE postcode IS NOT NULL)
  WHERE rn = 1
),
gold_fuel_types AS (
  SELECT DISTINCT fuel_code AS fuel_type_code, fuel_name AS fuel_type_description FROM fuel_types
),
active AS (
  SELECT DISTINCT k_pc, k_name, entry_timestamp, trading_name, brand_name, temporary_closure, permanent_closure,
         CASE WHEN motorway_service_station_flag THEN 'Motorway'
              WHEN supermarket_flag THEN 'Supermarket' ELSE 'Other' END AS forecourt_type,
         postcode, reported_latitude, reported_longitude
  FROM forecourts
  WHERE __END_AT IS NULL AND NOT temporary_closure AND NOT permanent_closure
),
star AS (
  SELECT l.price, l.original_price, l.fuel_type_code, f.fuel_type_description, a.forecourt_type, a.brand_name,
         p.geographic_postcode, p.outward_postcode, p.latitude, p.longitude
  FROM latest l
  LEFT JOIN gold_postcodes p ON l.postcode = p.postcode
  LEFT JOIN gold_fuel_types f ON l.fuel_type_code = f.fuel_type_code
  LEFT JOIN active a ON l.k_pc IS NOT DISTINCT FROM a.k_pc AND l.k_name IS NOT DISTINCT FROM a.k_name
),
open_prices AS (
  SELECT l.*, a.trading_name, a.brand_name, p.geographic_postcode, p.outward_postcode
  FROM latest l
  JOIN active a ON l.k_pc IS NOT DISTINCT FROM a.k_pc AND l.k_name IS NOT DISTINCT FROM a.k_name
  LEFT JOIN gold_postcodes p ON l.postcode = p.postcode
  WHERE l.price IS NOT NULL
)
"""

BRONZE_PRICES_RAW_SQL = PIPELINE_CTES + "SELECT * FROM bronze"

BRONZE_POSTCODES_SQL = PIPELINE_CTES + "SELECT * FROM postcode_rows"

SILVER_POSTCODES_SQL = PIPELINE_CTES + "SELECT ingestion_time, postcode, longitude, latitude FROM postcode_rows"

BRONZE_FUEL_TYPES_SQL = "SELECT fuel_code AS fuel_type_code, fuel_name AS fuel_type_description FROM fuel_types"

SILVER_FUEL_TYPES_SQL = BRONZE_FUEL_TYPES_SQL

GOLD_POSTCODES_SQL = PIPELINE_CTES + "SELECT * FROM gold_postcodes"

GOLD_FUEL_TYPES_SQL = PIPELINE_CTES + "SELECT * FROM gold_fuel_types"


def _metric(dims: list[str], where: str = "") -> str:
    sel = ", ".join(dims)
    group = f"GROUP BY {sel}" if dims else ""
    head = f"{sel}, " if dims else ""
    return (
        PIPELINE_CTES
        + f"SELECT {head}count(*) AS count, median(CAST(price AS DOUBLE)) AS median_price FROM star {where} {group}"
    )


METRICS_LATEST_PRICES_SQL = _metric(["fuel_type_description", "forecourt_type"])

METRICS_LATEST_ORIGINAL_PRICES_SQL = PIPELINE_CTES + """
SELECT fuel_type_description, forecourt_type, count(*) AS count,
       median(CAST(original_price AS DOUBLE)) AS median_price
FROM star GROUP BY fuel_type_description, forecourt_type
"""

METRICS_BY_BRAND_AND_FUEL_SQL = _metric(["brand_name", "fuel_type_description"])
METRICS_BY_AREA_AND_FUEL_SQL = _metric(["geographic_postcode", "fuel_type_description"])
METRICS_BY_OUTWARD_AND_FUEL_SQL = _metric(["outward_postcode", "fuel_type_description"])
METRICS_GRAND_TOTAL_SQL = _metric([])
METRICS_SUPERMARKETS_BY_FUEL_SQL = _metric(["fuel_type_description"], "WHERE forecourt_type = 'Supermarket'")
METRICS_PRICE_MAP_BY_FUEL_SQL = _metric(["latitude", "longitude", "fuel_type_description"])

METRICS_CLEANED_VS_ORIGINAL_BY_FUEL_SQL = PIPELINE_CTES + """
SELECT fuel_type_description, count(*) AS count, median(CAST(price AS DOUBLE)) AS median_price,
       median(CAST(original_price AS DOUBLE)) AS median_original_price
FROM star GROUP BY fuel_type_description
"""

PRICE_SPREAD_BY_OUTWARD_AND_FUEL_SQL = PIPELINE_CTES + """
SELECT outward_postcode, fuel_type_code, count(*) AS stations, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS spread
FROM open_prices WHERE outward_postcode IS NOT NULL GROUP BY outward_postcode, fuel_type_code
"""

BRAND_PREMIUM_BY_FUEL_SQL = PIPELINE_CTES + """
SELECT b.brand_name, b.fuel_type_code, b.stations, b.brand_median, f.fuel_median, b.brand_median - f.fuel_median AS premium
FROM (SELECT brand_name, fuel_type_code, count(*) AS stations, median(price) AS brand_median
      FROM open_prices GROUP BY brand_name, fuel_type_code) b
JOIN (SELECT fuel_type_code, median(price) AS fuel_median FROM open_prices GROUP BY fuel_type_code) f
  USING (fuel_type_code)
"""

FUEL_AVAILABILITY_BY_AREA_SQL = PIPELINE_CTES + """
, station_area AS (
  SELECT a.k_pc, a.k_name, p.geographic_postcode FROM active a LEFT JOIN gold_postcodes p ON a.postcode = p.postcode
), offered AS (
  SELECT DISTINCT k_pc, k_name, fuel_type_code FROM latest WHERE price IS NOT NULL
), areas AS (
  SELECT geographic_postcode, count(*) AS active_stations FROM station_area GROUP BY geographic_postcode
), counts AS (
  SELECT s.geographic_postcode, o.fuel_type_code, count(*) AS n
  FROM station_area s JOIN offered o ON s.k_pc IS NOT DISTINCT FROM o.k_pc AND s.k_name IS NOT DISTINCT FROM o.k_name
  GROUP BY s.geographic_postcode, o.fuel_type_code
), fuels AS (SELECT unnest(['E5', 'E10', 'B7S', 'B7P', 'B10', 'HVO']) AS fuel_type_code)
SELECT a.geographic_postcode, f.fuel_type_code, a.active_stations, coalesce(c.n, 0) AS stations_with_fuel
FROM areas a CROSS JOIN fuels f
LEFT JOIN counts c ON c.geographic_postcode IS NOT DISTINCT FROM a.geographic_postcode AND c.fuel_type_code = f.fuel_type_code
"""

DAILY_CLOSING_CTE = """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-05', DATE '2026-04-27', INTERVAL 1 DAY) t(d)),
closing AS (
  SELECT p.k_pc, p.k_name, p.fuel_type_code, d.day, p.price
  FROM prices p JOIN days d
    ON p.__START_AT <= CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 1 MICROSECOND
   AND (p.__END_AT IS NULL OR CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 1 MICROSECOND < p.__END_AT)
)
"""

DAILY_MEDIAN_PRICE_BY_FUEL_SQL = PIPELINE_CTES + DAILY_CLOSING_CTE + """
SELECT fuel_type_code, day, count(price) AS stations, median(price) AS median_price
FROM closing GROUP BY fuel_type_code, day
"""

WEEKLY_TIME_WEIGHTED_PRICE_SQL = PIPELINE_CTES + """
, weeks AS (SELECT CAST(w AS TIMESTAMP) AS ws FROM range(TIMESTAMP '2026-01-05', TIMESTAMP '2026-04-21', INTERVAL 7 DAY) t(w)),
v AS (SELECT fuel_type_code, price, __START_AT AS s, coalesce(__END_AT, TIMESTAMP '2026-04-27') AS e
      FROM prices WHERE price IS NOT NULL),
o AS (
  SELECT v.fuel_type_code, CAST(w.ws AS DATE) AS week_start, v.price,
         epoch_us(least(v.e, w.ws + INTERVAL 7 DAY)) - epoch_us(greatest(v.s, w.ws)) AS us
  FROM v JOIN weeks w ON v.s < w.ws + INTERVAL 7 DAY AND v.e > w.ws
)
SELECT fuel_type_code, week_start, sum(price * us / 1e6) / sum(us / 1e6) AS weighted_price,
       CAST(sum(us / 1e6) AS BIGINT) AS station_seconds
FROM o WHERE us > 0 GROUP BY fuel_type_code, week_start
"""

ROCKETS_AND_FEATHERS_SQL = PIPELINE_CTES + """
, moves AS (
  SELECT fuel_type_code, price - prev AS change FROM (
    SELECT fuel_type_code, price,
           lag(price) OVER (PARTITION BY k_pc, k_name, fuel_type_code ORDER BY __START_AT) AS prev
    FROM prices)
  WHERE price IS NOT NULL AND prev IS NOT NULL AND price <> prev
)
SELECT fuel_type_code, count(*) FILTER (WHERE change > 0) AS rises, count(*) FILTER (WHERE change < 0) AS cuts,
       avg(change) FILTER (WHERE change > 0) AS mean_rise, avg(-change) FILTER (WHERE change < 0) AS mean_cut
FROM moves GROUP BY fuel_type_code
"""

WEEKLY_CLOSURE_COUNTS_SQL = PIPELINE_CTES + """
, weeks AS (SELECT CAST(w AS TIMESTAMP) AS ws FROM range(TIMESTAMP '2026-01-05', TIMESTAMP '2026-04-21', INTERVAL 7 DAY) t(w)),
at_end AS (
  SELECT CAST(w.ws AS DATE) AS week_start, f.temporary_closure, f.permanent_closure
  FROM forecourts f JOIN weeks w
    ON f.__START_AT <= w.ws + INTERVAL 7 DAY - INTERVAL 1 MICROSECOND
   AND (f.__END_AT IS NULL OR w.ws + INTERVAL 7 DAY - INTERVAL 1 MICROSECOND < f.__END_AT)
)
SELECT week_start,
       count(*) FILTER (WHERE NOT permanent_closure AND NOT temporary_closure) AS open,
       count(*) FILTER (WHERE temporary_closure AND NOT permanent_closure) AS temporarily_closed,
       count(*) FILTER (WHERE permanent_closure) AS permanently_closed
FROM at_end GROUP BY week_start
"""

EXPECTATION_REPORT_SQL = PIPELINE_CTES + """
SELECT 'no_qa_entries' AS rule_name, 'drop' AS action, count(*) AS violations FROM cdc
WHERE NOT coalesce(lower(coalesce(trading_name, brand_name)) NOT LIKE '%preprod%'
    AND lower(coalesce(trading_name, brand_name)) NOT LIKE '%-new'
    AND (brand_name IS NULL OR lower(brand_name) NOT LIKE '%pre-prod%'), false)
UNION ALL
SELECT 'no_outrageous_prices', 'fail', count(*) FROM price_rows WHERE price IS NOT NULL AND NOT (price BETWEEN 50 AND 500)
UNION ALL
SELECT 'null_price_timestamp', 'drop', count(*) FROM price_rows WHERE price_timestamp IS NULL
"""

FEED_TIMESTAMP_PARSING_SQL = f"""
SELECT text, {_ts('text')} AS parsed, count(*) AS occurrences FROM (
  SELECT unnest([forecourt_update_timestamp, {", ".join(f"price_change_effective_timestamp_{f.lower()}" for f in FUELS)}]) AS text
  FROM price_feed)
WHERE text IS NOT NULL GROUP BY text
"""

FLAG_PARSING_SQL = f"""
SELECT text, {_flag('text')} AS value, count(*) AS occurrences FROM (
  SELECT unnest([is_motorway_service_station, is_supermarket_service_station, temporary_closure, permanent_closure]) AS text
  FROM price_feed)
GROUP BY text
"""

PRICE_UNIT_REPAIR_SQL = f"""
SELECT text, original_price, {_repair('original_price')} AS price, occurrences FROM (
  SELECT text, {_dec('text', 10, 4)} AS original_price, count(*) AS occurrences FROM (
    SELECT unnest([{", ".join(f"fuel_price_{f.lower()}" for f in FUELS)}]) AS text FROM price_feed)
  WHERE text IS NOT NULL GROUP BY text)
"""

POSTCODE_NORMALIZATION_SQL = f"""
SELECT raw_postcode, clean_postcode,
       nullif(regexp_extract(clean_postcode, '^[A-Z]{{1,2}}'), '') AS geographic_postcode,
       nullif(regexp_extract(clean_postcode, '^[A-Z]{{1,2}}[0-9][0-9A-Z]?'), '') AS outward_postcode,
       occurrences
FROM (SELECT location_postcode AS raw_postcode, {_clean_pc('location_postcode')} AS clean_postcode, count(*) AS occurrences
      FROM price_feed WHERE location_postcode IS NOT NULL GROUP BY location_postcode)
"""

_RECORD = [
    "forecourt_update_timestamp", "node_id", "trading_name", "brand_name", "is_motorway_service_station",
    "is_supermarket_service_station", "public_phone_number", "temporary_closure", "permanent_closure",
    "location_postcode", "location_address_line_1", "location_address_line_2", "location_city", "location_county",
    "location_country", "location_latitude", "location_longitude",
] + [c for f in FUELS for c in (f"fuel_price_{f.lower()}", f"price_change_effective_timestamp_{f.lower()}")]

FEED_DUPLICATE_RATES_SQL = f"""
WITH per_file AS (
  SELECT file_name, file_landed_at, {", ".join(_RECORD)}, count(*) AS n
  FROM price_feed GROUP BY ALL
), firsts AS (
  SELECT *, min(file_landed_at) OVER (PARTITION BY {", ".join(_RECORD)}) AS first_landed FROM per_file
)
SELECT file_name, file_landed_at, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_records,
       count(*) FILTER (WHERE file_landed_at = first_landed) AS new_records
FROM firsts GROUP BY file_name, file_landed_at
"""

FEED_LAG_BY_FILE_SQL = f"""
SELECT file_name, file_landed_at, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS unreadable_times,
       min(t) AS oldest_update, max(t) AS newest_update,
       CAST(epoch(file_landed_at) - epoch(max(t)) AS BIGINT) AS lag_seconds
FROM (SELECT file_name, file_landed_at, {_ts('forecourt_update_timestamp')} AS t FROM price_feed)
GROUP BY file_name, file_landed_at
"""

_TYPED = [
    ("forecourt_update_timestamp", "entry_timestamp", "time"),
    ("is_motorway_service_station", "motorway_service_station_flag", "flag"),
    ("is_supermarket_service_station", "supermarket_flag", "flag"),
    ("temporary_closure", "temporary_closure", "flag"),
    ("permanent_closure", "permanent_closure", "flag"),
    ("location_latitude", "latitude", "coord"),
    ("location_longitude", "longitude", "coord"),
] + [
    x
    for f in FUELS
    for x in ((f"fuel_price_{f.lower()}", f, "price"), (f"price_change_effective_timestamp_{f.lower()}", f"{f}_timestamp", "time"))
]


def _typed(src: str, kind: str) -> str:
    return {"time": _ts(src), "flag": _flag(src), "coord": _dec(src, 15, 10), "price": _dec(src, 10, 4)}[kind]


FEED_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {src} IS NOT NULL AND {_typed(src, kind)} IS NULL) AS failed_rows, "
    f"count(*) FILTER (WHERE {src} IS NULL) AS null_rows FROM price_feed"
    for src, name, kind in _TYPED
)

POSTCODE_RELOAD_CHANGES_SQL = PIPELINE_CTES + """
, per_load AS (
  SELECT postcode, ingestion_time, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY postcode, ingestion_time
                                 ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM postcode_rows WHERE postcode IS NOT NULL) WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY ingestion_time) AS first_rn,
         row_number() OVER (PARTITION BY postcode ORDER BY ingestion_time DESC) AS last_rn
  FROM per_load
), ends AS (
  SELECT o.postcode, o.ingestion_time AS old_ingestion_time, o.latitude AS old_latitude, o.longitude AS old_longitude,
         n.ingestion_time AS new_ingestion_time, n.latitude AS new_latitude, n.longitude AS new_longitude
  FROM ranked o JOIN ranked n ON o.postcode = n.postcode AND o.first_rn = 1 AND n.last_rn = 1
)
SELECT * FROM ends
WHERE old_ingestion_time <> new_ingestion_time
  AND (old_latitude IS DISTINCT FROM new_latitude OR old_longitude IS DISTINCT FROM new_longitude)
"""

DIMENSION_KEY_CHECK_SQL = PIPELINE_CTES + """
SELECT 'gold_postcodes' AS dimension, count(*) AS rows,
       (SELECT count(*) FROM (SELECT postcode FROM gold_postcodes WHERE postcode IS NOT NULL GROUP BY postcode HAVING count(*) > 1)) AS duplicated_keys,
       count(*) FILTER (WHERE postcode IS NULL) AS null_keys FROM gold_postcodes
UNION ALL
SELECT 'gold_fuel_types', count(*),
       (SELECT count(*) FROM (SELECT fuel_type_code FROM gold_fuel_types WHERE fuel_type_code IS NOT NULL GROUP BY fuel_type_code HAVING count(*) > 1)),
       count(*) FILTER (WHERE fuel_type_code IS NULL) FROM gold_fuel_types
UNION ALL
SELECT 'gold_active_forecourts', count(*),
       (SELECT count(*) FROM (SELECT k_pc, k_name FROM active GROUP BY k_pc, k_name HAVING count(*) > 1)),
       0 FROM active
"""

# Query name → reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "bronze_prices_raw": BRONZE_PRICES_RAW_SQL,
    "bronze_postcodes": BRONZE_POSTCODES_SQL,
    "bronze_fuel_types": BRONZE_FUEL_TYPES_SQL,
    "silver_postcodes": SILVER_POSTCODES_SQL,
    "silver_fuel_types": SILVER_FUEL_TYPES_SQL,
    "gold_postcodes": GOLD_POSTCODES_SQL,
    "gold_fuel_types": GOLD_FUEL_TYPES_SQL,
    "metrics_latest_prices": METRICS_LATEST_PRICES_SQL,
    "metrics_latest_original_prices": METRICS_LATEST_ORIGINAL_PRICES_SQL,
    "metrics_by_brand_and_fuel": METRICS_BY_BRAND_AND_FUEL_SQL,
    "metrics_by_area_and_fuel": METRICS_BY_AREA_AND_FUEL_SQL,
    "metrics_by_outward_and_fuel": METRICS_BY_OUTWARD_AND_FUEL_SQL,
    "metrics_grand_total": METRICS_GRAND_TOTAL_SQL,
    "metrics_supermarkets_by_fuel": METRICS_SUPERMARKETS_BY_FUEL_SQL,
    "metrics_price_map_by_fuel": METRICS_PRICE_MAP_BY_FUEL_SQL,
    "metrics_cleaned_vs_original_by_fuel": METRICS_CLEANED_VS_ORIGINAL_BY_FUEL_SQL,
    "price_spread_by_outward_and_fuel": PRICE_SPREAD_BY_OUTWARD_AND_FUEL_SQL,
    "brand_premium_by_fuel": BRAND_PREMIUM_BY_FUEL_SQL,
    "fuel_availability_by_area": FUEL_AVAILABILITY_BY_AREA_SQL,
    "daily_median_price_by_fuel": DAILY_MEDIAN_PRICE_BY_FUEL_SQL,
    "weekly_time_weighted_price": WEEKLY_TIME_WEIGHTED_PRICE_SQL,
    "rockets_and_feathers": ROCKETS_AND_FEATHERS_SQL,
    "weekly_closure_counts": WEEKLY_CLOSURE_COUNTS_SQL,
    "expectation_report": EXPECTATION_REPORT_SQL,
    "feed_timestamp_parsing": FEED_TIMESTAMP_PARSING_SQL,
    "flag_parsing": FLAG_PARSING_SQL,
    "price_unit_repair": PRICE_UNIT_REPAIR_SQL,
    "postcode_normalization": POSTCODE_NORMALIZATION_SQL,
    "feed_duplicate_rates": FEED_DUPLICATE_RATES_SQL,
    "feed_lag_by_file": FEED_LAG_BY_FILE_SQL,
    "feed_parse_failures": FEED_PARSE_FAILURES_SQL,
    "postcode_reload_changes": POSTCODE_RELOAD_CHANGES_SQL,
    "dimension_key_check": DIMENSION_KEY_CHECK_SQL,
}
