"""Time-series reports over the price and station histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.history import END, START, as_of, previous_in_key
from pricelake.operators.reshape import unpivot_groups
from pricelake.plans.silver import STATION_ATTRIBUTES

# Calendar of the feed: first and last day of data, and the Mondays that start its weeks.
FIRST_DAY = dt.date(2026, 1, 5)
LAST_DAY = dt.date(2026, 4, 26)
FIRST_WEEK = dt.date(2026, 1, 5)
LAST_WEEK = dt.date(2026, 4, 20)
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0)

PRICE_KEYS = ["forecourt_id", "fuel_type_code"]


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def price_as_of(prices: DataFrame, instant=DEFAULT_AS_OF) -> DataFrame:
    """Every station and fuel's price version in effect at ``instant``."""
    return as_of(prices, instant).select(
        "forecourt_id", "fuel_type_code", "postcode", "original_price", "price", "price_timestamp"
    )


def station_as_of(forecourts: DataFrame, instant=DEFAULT_AS_OF) -> DataFrame:
    """Each station's cleaned attributes in effect at ``instant``."""
    return as_of(forecourts, instant).select(
        "forecourt_id", "entry_timestamp", "trading_name", "brand_name",
        "temporary_closure", "permanent_closure", "postcode",
    )


def daily_closing_prices(prices: DataFrame, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    """Per station, fuel and day, the repaired price in effect at the day's last microsecond.

    Each version expands to the days it closes: from the day it starts to the day
    before the one its successor starts on (an interval that ends exactly at
    midnight does not close that day). No join and no window.
    """
    d0, d1 = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start_day = F.greatest(F.to_date(START), d0)
    end_day = F.least(F.coalesce(F.date_sub(F.to_date(END), 1), d1), d1)
    return (
        prices.select(*PRICE_KEYS, "price", start_day.alias("_from"), end_day.alias("_to"))
        .where(F.col("_from") <= F.col("_to"))
        .select(*PRICE_KEYS, F.explode(F.sequence("_from", "_to")).alias("day"), "price")
    )


def daily_median_price_by_fuel(closing: DataFrame) -> DataFrame:
    """Median closing price across stations per fuel and day."""
    return closing.groupBy("fuel_type_code", "day").agg(
        F.count("price").alias("stations"),
        F.median("price").alias("median_price"),
    )


def weekly_time_weighted_price(prices: DataFrame, first_week=FIRST_WEEK, last_week=LAST_WEEK) -> DataFrame:
    """Each fuel's weekly mean price weighted by the seconds every price was in effect.

    Weeks start on Mondays 00:00 UTC; an open version is taken to end when the last week ends.
    """
    w0 = F.lit(first_week).cast("date")
    w1 = F.lit(last_week).cast("date")
    horizon = F.lit(dt.datetime.combine(last_week + dt.timedelta(days=7), dt.time())).cast("timestamp")
    v = prices.where(F.col("price").isNotNull()).select(
        "fuel_type_code", "price", F.col(START).alias("s"), F.coalesce(F.col(END), horizon).alias("e")
    ).where(F.col("s") < F.col("e"))
    first = F.greatest(F.to_date(F.date_trunc("week", "s")), w0)
    last = F.least(F.to_date(F.date_trunc("week", F.col("e") - F.expr("INTERVAL 1 MICROSECOND"))), w1)
    weeks = v.select("fuel_type_code", "price", "s", "e", first.alias("_a"), last.alias("_b")).where("_a <= _b")
    weeks = weeks.select(
        "fuel_type_code", "price", "s", "e", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    ws = F.col("week_start").cast("timestamp")
    we = F.date_add("week_start", 7).cast("timestamp")
    seconds = (F.unix_micros(F.least("e", we)) - F.unix_micros(F.greatest("s", ws))) / F.lit(1_000_000)
    weighted = weeks.select("fuel_type_code", "week_start", "price", seconds.alias("w")).where("w > 0")
    return weighted.groupBy("fuel_type_code", "week_start").agg(
        (F.sum(F.col("price") * F.col("w")) / F.sum("w")).alias("weighted_price"),
        F.sum("w").cast("bigint").alias("station_seconds"),
    )


def _with_previous_price(prices: DataFrame) -> DataFrame:
    return previous_in_key(prices.select(*PRICE_KEYS, START, "price"), PRICE_KEYS, ["price"])


def price_change_counts(prices: DataFrame) -> DataFrame:
    """Per station and fuel: versions, real price changes, first and last version start."""
    v = _with_previous_price(prices)
    changed = F.col("has_previous") & ~F.col("price").eqNullSafe(F.col("prev_price"))
    return v.groupBy(*PRICE_KEYS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(changed).alias("price_changes"),
        F.min(START).alias("first_price_at"),
        F.max(START).alias("last_price_at"),
    )


def price_moves(prices: DataFrame) -> DataFrame:
    """Every rise and cut: versions whose price and previous price are both present and differ."""
    v = _with_previous_price(prices)
    return v.where(
        F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))
    ).select(
        *PRICE_KEYS,
        F.col(START).alias("changed_at"),
        F.col("prev_price").alias("previous_price"),
        "price",
        (F.col("price") - F.col("prev_price")).alias("change"),
    )


def rockets_and_feathers(moves: DataFrame) -> DataFrame:
    """Per fuel: how often and how far prices rise versus fall."""
    return moves.groupBy("fuel_type_code").agg(
        F.count_if(F.col("change") > 0).alias("rises"),
        F.count_if(F.col("change") < 0).alias("cuts"),
        F.avg(F.when(F.col("change") > 0, F.col("change"))).alias("mean_rise"),
        F.avg(F.when(F.col("change") < 0, -F.col("change"))).alias("mean_cut"),
    )


# Station attributes compared between versions, in reporting order.
COMPARED_ATTRIBUTES = [
    "trading_name", "brand_name", "motorway_service_station_flag", "supermarket_flag", "phone_number",
    "temporary_closure", "permanent_closure", "address_line_1", "address_line_2", "city", "county",
    "country", "latitude", "longitude",
]


def station_attribute_changes(history: DataFrame) -> DataFrame:
    """Station versions that changed any non-price attribute, naming the changed attributes."""
    v = previous_in_key(history.select("forecourt_id", START, *COMPARED_ATTRIBUTES), ["forecourt_id"], COMPARED_ATTRIBUTES)
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in COMPARED_ATTRIBUTES])
    )
    return (
        v.where("has_previous")
        .select("forecourt_id", F.col(START).alias("changed_at"), changed.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def brand_switches(history: DataFrame) -> DataFrame:
    """Station versions whose brand differs from the previous version's."""
    v = previous_in_key(history.select("forecourt_id", START, "brand_name"), ["forecourt_id"], ["brand_name"])
    return v.where(F.col("has_previous") & ~F.col("brand_name").eqNullSafe(F.col("prev_brand_name"))).select(
        "forecourt_id",
        F.col(START).alias("changed_at"),
        F.col("prev_brand_name").alias("old_brand"),
        F.col("brand_name").alias("new_brand"),
    )


def weekly_closure_counts(forecourts: DataFrame, first_week=FIRST_WEEK, last_week=LAST_WEEK) -> DataFrame:
    """At the end of each week, stations open, temporarily closed and permanently closed.

    Each version expands to the weeks whose last microsecond it covers; the
    counts are then one aggregation per week.
    """
    w0, w1 = F.lit(first_week).cast("date"), F.lit(last_week).cast("date")
    first = F.greatest(F.to_date(F.date_trunc("week", START)), w0)
    last = F.least(F.coalesce(F.date_sub(F.to_date(F.date_trunc("week", END)), 7), w1), w1)
    status = (
        F.when(F.col("permanent_closure"), F.lit("permanently_closed"))
        .when(F.col("temporary_closure"), F.lit("temporarily_closed"))
        .otherwise(F.lit("open"))
    )
    weeks = (
        forecourts.select(status.alias("status"), first.alias("_a"), last.alias("_b"))
        .where("_a <= _b")
        .select("status", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    )
    counts = weeks.groupBy("week_start").agg(
        F.count_if(F.col("status") == "open").alias("open"),
        F.count_if(F.col("status") == "temporarily_closed").alias("temporarily_closed"),
        F.count_if(F.col("status") == "permanently_closed").alias("permanently_closed"),
    )
    return counts.select("week_start", "open", "temporarily_closed", "permanently_closed")


def stale_latest_prices(latest: DataFrame, days: int = 7) -> DataFrame:
    """Latest prices older than ``days`` days before the newest last_update in the table.

    The newest time is a scalar subquery: Spark evaluates the one-value aggregate
    first and uses it as a constant, so the table is neither joined nor shuffled.
    """
    newest = latest.select(F.max("last_update")).scalar()
    age = F.floor((F.unix_micros(newest) - F.unix_micros("last_update")) / F.lit(86_400_000_000)).cast("bigint")
    return latest.where(F.col("last_update") < newest - F.expr(f"INTERVAL {days} DAYS")).select(
        "forecourt_id", "fuel_type_code", "last_update", age.alias("age_days")
    )


__all__ = [
    "STATION_ATTRIBUTES", "brand_switches", "daily_closing_prices", "daily_median_price_by_fuel",
    "price_as_of", "price_change_counts", "price_moves", "rockets_and_feathers", "stale_latest_prices",
    "station_as_of", "station_attribute_changes", "unpivot_groups", "weekly_closure_counts",
    "weekly_time_weighted_price",
]


def price_intervals(prices: DataFrame) -> DataFrame:
    """One row for each run of neighbouring versions with equal price: when it held, and how many versions it joins.

    A running count of price changes numbers the runs; like the history itself, it is built inside days and carried
    over them, so that no station's whole history meets in one task.
    """
    changed = F.when(F.col("has_previous") & F.col("price").eqNullSafe(F.col("prev_price")), 0).otherwise(1)
    versions = previous_in_key(prices.select(*PRICE_KEYS, START, END, "price"), PRICE_KEYS, ["price"])
    versions = versions.withColumn("changed", changed).withColumn("day", F.date_trunc("day", START))
    inside = F.sum("changed").over(Window.partitionBy(*PRICE_KEYS, "day").orderBy(START))
    days = versions.groupBy(*PRICE_KEYS, "day").agg(F.sum("changed").alias("changes"))
    earlier = F.sum("changes").over(Window.partitionBy(*PRICE_KEYS).orderBy("day")) - F.col("changes")
    numbered = versions.withColumn("inside", inside).join(days.select(*PRICE_KEYS, "day", earlier.alias("earlier")), [*PRICE_KEYS, "day"])
    return numbered.groupBy(*PRICE_KEYS, (F.col("earlier") + F.col("inside")).alias("run")).agg(
        F.min(START).alias("valid_from"),
        F.when(F.count_if(F.col(END).isNull()) == 0, F.max(END)).alias("valid_to"),
        F.first("price").alias("price"),
        F.count("*").alias("versions"),
    ).drop("run")
