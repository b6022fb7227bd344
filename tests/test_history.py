"""Type-2 history: the worked scenario and its order, batching and replay properties."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pricelake.operators.history import END, START, as_of, max_before, previous_in_key, scd2, splice

SCHEMA = "k string, t timestamp, p double"
COLS = ["k", "t", "p"]


def ts(h, m=0, day=1):
    return dt.datetime(2026, 1, day, h, m)


BATCH1 = [("s", ts(10), 140.0), ("s", ts(12), 144.0), ("s", ts(12), 144.0)]
BATCH2 = [("s", ts(11), 142.0), ("s", ts(12), 145.0), ("s", ts(13), 145.0), ("s", None, None)]
EXPECTED = [(140.0, ts(10), ts(11)), (142.0, ts(11), ts(12)), (145.0, ts(12), ts(13)), (145.0, ts(13), None)]


def history(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = scd2(df, ["k"], "t", COLS)
    return sorted((r.p, r[START], r[END]) for r in out.collect())


def test_scenario(spark):
    assert history(spark, BATCH1 + BATCH2) == EXPECTED


def test_incremental_merge_equals_full(spark):
    first = scd2(spark.createDataFrame(BATCH1, SCHEMA), ["k"], "t", COLS).drop(START, END)
    merged = first.unionByName(spark.createDataFrame(BATCH2, SCHEMA))
    out = scd2(merged, ["k"], "t", COLS)
    assert sorted((r.p, r[START], r[END]) for r in out.collect()) == EXPECTED


def test_order_and_replay_do_not_matter(spark):
    rows = BATCH1 + BATCH2
    for seed in range(3):
        shuffled = rows[:] + rows[: seed + 1]
        random.Random(seed).shuffle(shuffled)
        assert history(spark, shuffled) == EXPECTED


def test_hot_key_across_buckets(spark):
    # One key with a version every 7 minutes over two days: many hour buckets.
    rows = [("hot", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=7 * i), float(i % 5)) for i in range(420)]
    rows += [("cold", ts(1), 1.0), ("cold", ts(5, day=2), 2.0)]
    out = scd2(spark.createDataFrame(rows, SCHEMA), ["k"], "t", COLS, bucket="hour").collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r[START], r[END]))
    for k, spans in by_key.items():
        spans.sort()
        assert sum(e is None for _, e in spans) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2
        assert spans[-1][1] is None
    assert len(by_key["hot"]) == 420


def test_conflict_keeps_greatest(spark):
    rows = [("s", ts(9), 150.0), ("s", ts(9), None), ("s", ts(9), 149.0)]
    assert history(spark, rows) == [(150.0, ts(9), None)]


def test_as_of_half_open(spark):
    hist = scd2(spark.createDataFrame(BATCH1 + BATCH2, SCHEMA), ["k"], "t", COLS)
    assert [r.p for r in as_of(hist, ts(11)).collect()] == [142.0]
    assert [r.p for r in as_of(hist, ts(10, 59)).collect()] == [140.0]
    assert as_of(hist, ts(9)).count() == 0


def test_previous_in_key_crosses_buckets(spark):
    rows = [("a", ts(1), 1.0), ("a", ts(1, day=3), 2.0), ("a", ts(2, day=3), 3.0), ("b", ts(4), 9.0)]
    hist = scd2(spark.createDataFrame(rows, SCHEMA), ["k"], "t", COLS)
    got = sorted((r.k, r.p, r.prev_p, r.has_previous) for r in previous_in_key(hist, ["k"], ["p"]).collect())
    assert got == [("a", 1.0, None, False), ("a", 2.0, 1.0, True), ("a", 3.0, 2.0, True), ("b", 9.0, None, False)]


def test_max_before(spark):
    rows = [("a", ts(1), ts(5)), ("a", ts(2), ts(3)), ("a", ts(3, day=2), ts(1)), ("a", ts(1), ts(9))]
    df = spark.createDataFrame(rows, "k string, o timestamp, v timestamp")
    got = sorted((r.o, r.v, r.m) for r in max_before(df, ["k"], "o", "v", "m").collect())
    assert got == [(ts(1), ts(5), None), (ts(1), ts(9), None), (ts(2), ts(3), ts(9)), (ts(3, day=2), ts(1), ts(9))]


def test_null_sequence_dropped(spark):
    assert history(spark, [("s", None, 1.0)]) == []
    assert F is not None


def test_splice_marks_what_changes(spark):
    stored = scd2(spark.createDataFrame([("s", ts(9), 139.0), *BATCH1], SCHEMA), ["k"], "t", COLS)
    new = spark.createDataFrame([("s", ts(11), 142.0), ("s", ts(12), 145.0), ("s", ts(12), 144.0)], SCHEMA)
    since = new.groupBy("k").agg(F.min("t").alias("since"), F.lit(False).alias("whole"))
    got = splice(stored, new, since, ["k"], "t", COLS)
    assert sorted((r.p, r.t, r[END], r.gone, r.gone_end, r.added, r.replaced) for r in got.collect()) == [
        (140.0, ts(10), ts(11), True, ts(12), True, False),  # ends earlier
        (142.0, ts(11), ts(12), False, None, True, False),
        (145.0, ts(12), None, True, None, True, True),
    ]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan  # stored and new rows meet in one pass


def test_versions_of_a_week_stay_together(spark):
    # Neighbouring versions are mostly alike: apart, each would take its full size in shuffles and files.
    rows = [(f"k{i % 3}", ts(0, day=5) + dt.timedelta(hours=10 * i), 1.0) for i in range(30)]  # two weeks, from a Monday on
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = scd2(spark.createDataFrame(rows, SCHEMA), ["k"], "t", COLS)
        found = out.select("k", "t", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(found) == 30
    assert len({(r.k, r.t.isocalendar().week, r.task) for r in found}) == 6  # one task for each of three keys and two weeks
