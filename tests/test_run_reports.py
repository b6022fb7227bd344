"""Tables that grow with each run, and reports on stations and price intervals, against plain recomputations."""

import itertools

import pandas as pd
import pytest

from pricelake import jobs

CUTS = ("2026-02-10", "2026-02-11", None)


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def _rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_price_intervals(spark, base):
    key = lambda r: (r.forecourt_id, r.fuel_type_code)
    versions = sorted(jobs.silver_prices(spark, base).collect(), key=lambda r: (*key(r), r["__START_AT"]))
    want = []
    for _, own in itertools.groupby(versions, key):
        for price, run in itertools.groupby(own, lambda r: r.price):
            run = list(run)
            want.append((*key(run[0]), run[0]["__START_AT"], run[-1]["__END_AT"], price, len(run)))
    assert sorted(map(tuple, jobs.price_history_compaction(spark, base).collect())) == sorted(want)


def test_station_shares_and_delisted_stations(spark, base):
    shares = jobs.hot_station_share(spark, base).toPandas()
    assert shares[["bronze_share", "station_version_share", "price_version_share"]].sum().round(9).tolist() == [1, 1, 1]
    assert shares.price_versions.sum() == jobs.silver_prices(spark, base).count()

    feed = jobs.layers(spark, base).inputs.price_feed.selectExpr("node_id", "trading_name", "location_postcode AS postcode", "file_landed_at")
    from pricelake.functions import clean_postcode
    from pricelake.plans.silver import station_key

    rows = feed.select("node_id", station_key(clean_postcode("postcode"), feed.trading_name).alias("id"), "file_landed_at").toPandas()
    last = rows.groupby("id").file_landed_at.max()
    want = {}
    for i in (r.forecourt_id for r in jobs.gold_active_forecourts(spark, base).collect()):
        if last[i] < rows.file_landed_at.max() - pd.Timedelta(days=7):
            others = set(rows[rows.node_id.isin(rows[rows.id == i].node_id)].id) - {i}
            later = sorted((-last[o].value, o) for o in others if last[o] > last[i])
            want[i] = later[0][1] if later else None
    assert {r.forecourt_id: r.successor_id for r in jobs.delisted_open_stations(spark, base).collect()} == want
