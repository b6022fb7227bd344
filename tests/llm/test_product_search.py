import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import product_search
from pricelake.llm.product_search import top_products

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, length double"


def _table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, 1, "x", 0.5) for i, v in zip(ids, vectors)], SCHEMA)


def _expected(vectors, ids, every, k):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in zip(ids, vectors) if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    rows = []
    for q, a in whole:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(b) == len(a))
            rows += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(rows)


def _vectors(kind, n=700):
    r = np.random.default_rng(5)
    made = r.normal(size=(n, 16))
    if kind == "long and short":
        made *= np.exp(r.normal(size=(n, 1)) * 2)
    if kind == "narrow":
        made = made * 0.02 + r.normal(size=(4, 16))[r.integers(0, 4, n)]
        made /= np.linalg.norm(made, axis=1, keepdims=True)
    if kind == "negative":
        made = -np.abs(made) * np.where(np.arange(n) % 7 == 0, -1, 1)[:, None]
    return made.astype(np.float32).tolist()


@pytest.mark.parametrize("kind", ["plain", "long and short", "narrow", "negative"])
@pytest.mark.parametrize("first, block", [(1_024, 8_192), (20, 64)])
def test_equals_all_products(spark, monkeypatch, kind, first, block):
    monkeypatch.setattr(product_search, "FIRST_VECTORS", first)
    monkeypatch.setattr(product_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(product_search, "BLOCK_QUERIES", block)
    vectors = _vectors(kind)
    vectors += [vectors[0]] * 30 + [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0], [3.0, 1.0], [5e5] * 16]
    ids = [*range(len(vectors) - 1), None]
    got = top_products(_table(spark, vectors, ids), F.col("vec_id") % 10 == 0).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == _expected(vectors, ids, 10, 5)


def test_few_and_no_vectors(spark):
    assert top_products(_table(spark, []), F.lit(True)).count() == 0
    two = top_products(_table(spark, [[1.0], [2.0], [3.0]], [1, 1, 2]), F.col("vec_id") == 2).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(two, key=lambda r: r["rank"])] == [(1, 1, 512 * 768), (2, 1, 256 * 768)]
