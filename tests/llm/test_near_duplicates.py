import random
import re

import numpy as np
import pytest

from pricelake.llm.near_duplicates import JoinSettings, _branches, drop_near_duplicates, near_duplicates
from tests.llm.texts import ODD, prose, table


def _grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _changed(text, n, seed):
    r, words = random.Random(seed), text.split()
    for _ in range(n):
        words[r.randrange(len(words))] = f"w{r.random()}"
    return " ".join(words)


def _expected(texts):
    sets = [_grams(t) for t in texts]
    links = [[j for j, b in enumerate(sets) if a and b and j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        new = [min([group[i], *(group[j] for j in own)]) for i, own in enumerate(links)]
        if new == group:
            break
        group = new
    return group, [len(x) for x in links]


@pytest.mark.parametrize("settings", [JoinSettings(), JoinSettings(small=10, depth=2, block=16, block_grams=3000)])
def test_equals_all_pairs(spark, settings):
    base = [prose(k, 30 + 12 * k) for k in range(25)]
    shared = " ".join(prose(999, 25).split())
    texts = [t for t in ODD if not t or len(t) < 10000] + base + [_changed(b, k % 5, k * 31 + i) for k, b in enumerate(base) for i in range(3)]
    texts += [f"{shared} {prose(5000 + k, 15)}" for k in range(90)] + [_changed(base[20], 2, 700 + k) for k in range(80)] + base[:4] * 6
    group, links = _expected(texts)
    rows = near_duplicates(table(spark, texts), settings).orderBy("doc_id").collect()
    assert [r.n_links for r in rows] == links
    assert [r.class_id for r in rows] == group
    if settings == JoinSettings():
        assert sorted(r.doc_id for r in drop_near_duplicates(table(spark, texts)).collect()) == sorted(set(group))


def test_repeated_and_null_ids_and_empty_table(spark):
    a, b = prose(1, 60), prose(2, 60)
    kept = drop_near_duplicates(table(spark, [a, a, b, b, None, "", a], [1, 1, 1, 2, 3, None, None]))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(True, 0, ""), (False, 1, a), (False, 1, b), (False, 3, "")])
    assert kept.columns == table(spark, []).columns
    assert near_duplicates(table(spark, [])).count() == 0


def test_texts_that_share_a_passage_part_after_one_split():
    """Pairs at the threshold still meet as often as without the passage."""
    rng, texts, places = np.random.default_rng(5), 2000, 128
    common = np.arange(places) < 50
    sketches = rng.integers(0, 256, (texts, places), np.uint8)
    sketches[:, common] = 7
    sketches[1::2, :102] = sketches[::2, :102]  # neighbours agree on 0.8 of all places
    row, taken = _branches(np.full(texts, 3, np.uint64), sketches, 0.8, np.repeat(common[None], texts, 0))
    assert np.unique(taken, return_counts=True)[1].max() < 50
    met = 0
    for path in range(200):
        row, taken = _branches(np.full(2, path, np.uint64), sketches[:2], 0.8, np.repeat(common[None], 2, 0))
        met += len(np.intersect1d(taken[row == 0], taken[row == 1])) > 0
    assert met / 200 > 0.52  # 0.63 on average
