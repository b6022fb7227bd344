"""Edge cases of the column functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.functions import (
    clean_postcode,
    haversine_km,
    outward_code,
    parse_decimal,
    parse_feed_timestamp,
    parse_flag,
    postcode_area,
    repair_price,
)


def values(spark, data, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in data], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_flags(spark):
    got = values(spark, ["true", "TRUE", "False", "yes", "1", " true", None], parse_flag)
    assert got == [True, True, False, None, None, None, None]


def test_feed_timestamps(spark):
    data = [
        "Mon Feb 09 2026 14:30:00 GMT+0000 (Coordinated Universal Time)",
        "Wed Jul 01 2026 10:00:00 GMT+0100 (British Summer Time)",
        "Wed Jul 01 2026 10:00:00 GMT-0500",
        "2026-07-01T10:00:00Z",
        "Xyz Feb 30 2026 10:00:00 GMT+0000",
        "",
        None,
    ]
    got = values(spark, data, parse_feed_timestamp)
    assert got == [
        dt.datetime(2026, 2, 9, 14, 30),
        dt.datetime(2026, 7, 1, 9, 0),
        dt.datetime(2026, 7, 1, 15, 0),
        None,
        None,
        None,
        None,
    ]


def test_decimals(spark):
    got = values(spark, ["145.9", "145.90", "1.45995", "n/a", "145.9p", "", " 1.5", "-2.5", None],
                 lambda c: parse_decimal(c, 10, 4))
    assert got == [Decimal("145.9000"), Decimal("145.9000"), Decimal("1.4600"), None, None, None, None,
                   Decimal("-2.5000"), None]


@pytest.mark.parametrize(
    "raw, clean, area, outward",
    [
        ("sw1a 1aa", "SW1A 1AA", "SW", "SW1A"),
        ("sw1a1aa", "SW1A 1AA", "SW", "SW1A"),
        ("M11AE", "M1 1AE", "M", "M1"),
        (" M1 1AE ", "M1 1AE", "M", "M1"),
        ("12345", "12 345", None, None),
        (None, None, None, None),
    ],
)
def test_postcodes(spark, raw, clean, area, outward):
    df = spark.createDataFrame([(raw,)], "p string")
    found = clean_postcode("p")
    row = df.select(found.alias("c"), postcode_area(found).alias("a"), outward_code(found).alias("o")).first()
    assert (row.c, row.a, row.o) == (clean, area, outward)


PRICE_CASES = [
    (None, None), ("-1", None), ("0", None), ("0.49", None),
    ("0.5", 50.0), ("1.459", 145.9), ("2.5", 25.0), ("4.99", 49.9),
    ("5", 50.0), ("14.59", 145.9), ("50", 50.0), ("145.9", 145.9),
    ("500", 500.0), ("500.01", 50.001), ("1000", 100.0),
    ("1459", 145.9), ("9999", 999.9), ("14590", 145.9), ("145900", 145.9),
]


@pytest.mark.parametrize("text, price", PRICE_CASES)
def test_price_repair(spark, text, price):
    df = spark.createDataFrame([(text,)], "t string").select(F.col("t").cast("decimal(10,4)").alias("p"))
    row = df.select(repair_price("p").alias("p")).first()
    assert row.p == pytest.approx(price) if price is not None else row.p is None


def test_price_repair_is_exact(spark):
    # 1.15 pounds must become exactly 115 pence, not 114.99999999999999.
    df = spark.createDataFrame([(Decimal("1.15"),)], "p decimal(10,4)")
    assert df.select(repair_price("p")).first()[0] == 115.0


def test_haversine(spark):
    df = spark.createDataFrame([(51.5, -0.1, 51.5, -0.1), (0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(0.0)
    assert got[1] == pytest.approx(111.19508, rel=1e-5)
