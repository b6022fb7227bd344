"""Quality rules: drop counts, failure under pruning, and the unpivot NULL regression."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricelake.operators.expectations import ExpectationFailed, ensure, expect_or_drop, expect_or_fail
from pricelake.operators.reshape import unpivot_groups
from pricelake.plans import silver


def test_qa_rule(spark):
    rows = [
        ("High Street", None, True), ("Site-Newport", "Acme", True), (None, "Acme", True),
        ("My PreProd Site", "Acme", False), ("Site-NEW", "Acme", False),
        ("High Street", "Pre-Prod Fuels", False), (None, None, False),
    ]
    df = spark.createDataFrame(rows, "trading_name string, brand_name string, keep boolean")
    df = silver.with_name_fallback(df)
    kept = expect_or_drop(df, silver.no_qa_entries()).collect()
    assert all(r.keep for r in kept) and len(kept) == sum(r[2] for r in rows)
    assert [r.trading_name for r in kept if r.brand_name == "Acme"] == ["Site-Newport", "Acme"]


def test_fail_rule_raises_even_when_column_pruned(spark):
    df = spark.createDataFrame([(1, 145.9), (2, 25.0)], "id int, price double")
    checked = expect_or_fail(df, silver.no_outrageous_prices())
    with pytest.raises(PySparkException, match="no_outrageous_prices"):
        checked.select("id").count()
    with pytest.raises(ExpectationFailed, match="no_outrageous_prices"):
        ensure(df, silver.no_outrageous_prices())
    ok = spark.createDataFrame([(1, 145.9), (2, None)], "id int, price double")
    assert expect_or_fail(ok, silver.no_outrageous_prices()).count() == 2


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id int, a double, b double").withColumn(
        "a_nn", F.coalesce("a", F.lit(0.0))
    )
    out = unpivot_groups(df, ["id"], {"A": {"v": F.col("a_nn")}, "B": {"v": F.col("b")}, "C": {"v": F.col("a")}}, "g")
    assert sorted((r.g, r.v) for r in out.collect()) == [("A", 0.0), ("B", 2.0), ("C", None)]
