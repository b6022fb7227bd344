"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from pricelake import jobs
from pricelake.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    got = getattr(jobs, name)(spark, base).toPandas()
    want = duckdb_result(base, REFERENCE_SQL[name])
    assert_same_rows(got, want)
