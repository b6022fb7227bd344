import math
import re
from collections import Counter

import pytest

from pricelake.llm import ranked_search as module
from pricelake.llm.ranked_search import ranked_search
from tests.llm.texts import ODD, prose, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(docs, items, k=10):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, length, df = len(counted), sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            if s > 0 and i is not None:
                scores.append((-s, i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("shard, bundle, shared", [(8_192, 256, 2_000_000), (40, 7, 0)])
def test_equals_plain_scoring(spark, monkeypatch, shard, bundle, shared):
    monkeypatch.setattr(module, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(module, "BUNDLE_ITEMS", bundle)
    monkeypatch.setattr(module, "SHARED_TERMS", shared)
    common = "the of AND Élan a1 "
    texts = [*ODD, *(common * (k % 4) + prose(k, 20 + k % 90, 600) for k in range(400)), *[common + prose(5, 40, 600)] * 60]
    ids = [*range(len(texts) - 3), None, 7, 7]
    asked = [None, "", "zz-none", common, *(common + prose(k + (k % 2) * 900, 30, 600) for k in range(25))]
    rename = {"doc_id": "item_id"}
    got = ranked_search(table(spark, texts, ids), table(spark, asked).withColumnsRenamed(rename)).select("item_id", "rank", "doc_id", "score")
    assert sorted(map(tuple, got.collect())) == _expected(list(zip(ids, texts)), list(enumerate(asked)))


def test_empty_tables(spark):
    empty, items = table(spark, []), table(spark, ["a b"]).withColumnRenamed("doc_id", "item_id")
    assert ranked_search(empty, items).count() == 0
    assert ranked_search(table(spark, ["a b"]), items.where("false")).count() == 0
