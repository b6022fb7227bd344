"""Queries without reference SQL, checked against brute-force versions over the same tables."""

import math

import pandas as pd
import pytest

from pricelake import jobs
from pricelake.functions.geo import EARTH_RADIUS_KM
from pricelake.plans.market import competitors_nearby


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_competitor_matches_all_pairs(spark, base):
    got = jobs.nearest_competitor_price(spark, base).collect()
    lp = jobs.gold_latest_prices(spark, base).toPandas()
    act = jobs.gold_active_forecourts(spark, base).toPandas()
    rows = lp[lp.price.notna()].merge(act[["forecourt_id", "reported_latitude", "reported_longitude"]], on="forecourt_id")
    rows = rows[rows.reported_latitude.notna() & rows.reported_longitude.notna()]
    expected = {}
    recs = rows.to_dict("records")
    for r in recs:
        near = [o for o in recs if o["fuel_type_code"] == r["fuel_type_code"] and o["forecourt_id"] != r["forecourt_id"]
                and _km(float(r["reported_latitude"]), float(r["reported_longitude"]),
                        float(o["reported_latitude"]), float(o["reported_longitude"])) <= 5.0]
        best = min(((o["price"], o["forecourt_id"]) for o in near), default=(None, None))
        expected[(r["forecourt_id"], r["fuel_type_code"])] = (len(near), best[0], best[1])
    assert len(got) == len(expected)
    for g in got:
        n, p, i = expected[(g.forecourt_id, g.fuel_type_code)]
        assert g.competitors == n
        assert (g.cheapest_nearby_price is None and p is None) or g.cheapest_nearby_price == pytest.approx(p)
        assert g.cheapest_nearby_id == i


def test_competitors_at_one_position_across_the_meridian_and_at_a_pole(spark):
    places = [(0.0, 0.0)] * 300 + [(0.0, 0.03), (51.5, -0.1), (51.5, -0.1), (10.0, 179.99), (10.0, -179.99), (89.99, 10.0), (89.99, -170.0), (60.0, 5.0)]
    rows = [(k, fuel, float(100 + k * 7 % 13), lat, lon) for k, (lat, lon) in enumerate(places) for fuel in ("E10", "B7") if k % 5 or fuel == "E10"]
    found = competitors_nearby(spark.createDataFrame(rows, "forecourt_id long, fuel_type_code string, price double, lat double, lon double"), 5.0)
    expected = []
    for k, fuel, price, lat, lon in rows:
        near = [(p, j) for j, f, p, a, b in rows if j != k and f == fuel and _km(lat, lon, a, b) <= 5]
        expected.append((k, fuel, price, len(near), *min(near, default=(None, None))))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def _open_prices(spark, base):
    lp = jobs.gold_latest_prices(spark, base).toPandas()
    act = jobs.gold_active_forecourts(spark, base).toPandas()[["forecourt_id", "trading_name"]]
    pc = jobs.gold_postcodes(spark, base).toPandas()[["postcode", "geographic_postcode", "outward_postcode"]]
    return lp[lp.price.notna()].merge(act, on="forecourt_id").merge(pc, on="postcode", how="left")


def test_top5_ranks(spark, base):
    got = jobs.top5_cheapest_by_area_and_fuel(spark, base).toPandas()
    rows = _open_prices(spark, base).dropna(subset=["geographic_postcode"])
    rows["price_rank"] = rows.groupby(["geographic_postcode", "fuel_type_code"])["price"].rank(method="min").astype(int)
    want = rows[rows.price_rank <= 5]
    key = ["geographic_postcode", "fuel_type_code", "forecourt_id"]
    m = got.merge(want[key + ["price_rank"]], on=key, suffixes=("", "_want"))
    assert len(got) == len(want) == len(m)
    assert (m.price_rank == m.price_rank_want).all()


def test_cheapest_keeps_ties(spark, base):
    got = jobs.cheapest_by_outward_and_fuel(spark, base).toPandas()
    rows = _open_prices(spark, base).dropna(subset=["outward_postcode"])
    mins = rows.groupby(["outward_postcode", "fuel_type_code"])["price"].transform("min")
    assert len(got) == int((rows.price == mins).sum())


def test_identity_resolution_law(spark, base):
    got = jobs.station_identity_resolution(spark, base).toPandas()
    pairs = jobs.node_id_changes(spark, base).toPandas()[["forecourt_id", "node_id"]]
    # Union-find over the same pairs.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, n in pairs.itertuples(index=False):
        parent[find(("f", f))] = find(("n", n))
    comp = {}
    for f in pairs.forecourt_id.unique():
        comp.setdefault(find(("f", f)), []).append(f)
    expect = {f: (min(m), len(m)) for m in comp.values() for f in m}
    assert len(got) == len(expect)
    for r in got.itertuples():
        assert (r.entity_id, r.keys_in_entity) == expect[r.forecourt_id]


def test_approx_quantiles_within_rank_error(spark, base):
    got = jobs.approx_price_quantiles(spark, base).toPandas().set_index("fuel_type_code")
    lp = jobs.gold_latest_prices(spark, base).toPandas().dropna(subset=["price"])
    for fuel, g in lp.groupby("fuel_type_code"):
        vals = sorted(g.price)
        n = len(vals)
        assert got.loc[fuel, "n"] == n
        for q in (0.10, 0.25, 0.50, 0.75, 0.90):
            v = got.loc[fuel, f"p{int(round(q * 100))}"]
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_approx_distinct_within_tolerance(spark, base):
    got = jobs.approx_distinct_stations_by_brand(spark, base).collect()
    exact = {}
    for r in jobs.silver_forecourts(spark, base).select("brand_name", "forecourt_id").distinct().collect():
        exact[r.brand_name] = exact.get(r.brand_name, 0) + 1
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.brand_name]
        assert abs(r.stations - e) <= (2 if e < 40 else 0.05 * e)


def test_daily_closing_matches_as_of(spark, base):
    import datetime as dt

    day = dt.date(2026, 2, 10)
    closing = jobs.daily_closing_prices(spark, base).where(f"day = DATE'{day}'").toPandas()
    at = jobs.price_as_of(spark, base, dt.datetime(2026, 2, 10, 23, 59, 59, 999999)).toPandas()
    assert len(closing) == len(at)


def test_incremental_refresh_counts_equal_full(spark, base):
    full = jobs.full_refresh(spark, base).toPandas().set_index("table_name")
    inc = jobs.incremental_refresh(spark, base).toPandas().set_index("table_name")
    assert full.row_count.to_dict() == inc.row_count.to_dict()
