import random
import re
from collections import Counter

import pytest

from pricelake.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import ODD, prose, table


def _expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for k in range(window)}
        kept.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return kept


def _texts(seed):
    r = random.Random(seed)
    passages = [prose(1000 + k, r.randint(8, 90)) for k in range(12)]
    made = [" ".join(r.choice([prose(seed * 100 + k * 9 + j, r.randint(0, 60)), r.choice(passages)]) for j in range(6)) for k in range(60)]
    for k in range(20):  # parts of passages, starting and ending anywhere
        words = r.choice(made).split()
        a = r.randint(0, len(words) // 2)
        made.append(f"\n {prose(k, 5)}\n" + "  ".join(words[a:a + r.randint(5, 120)]) + "\t")
    return made + made[:5] * 3 + ["a b " * 50, "x y z " * 40, "a b " * 51]


@pytest.mark.parametrize("window, seed", [(35, 1), (35, 2), (8, 3), (2, 4), (1, 5)])
def test_equals_a_count_of_all_windows(spark, window, seed):
    texts = _texts(seed) + [t for t in ODD if not t or len(t) < 10000]
    expected = _expected(texts, window)
    for r in remove_repeated_passages(table(spark, texts), window).collect():
        n, gone, kept = expected[r.doc_id]
        assert (int(r.n_words), r.n_removed) == (n, gone)
        assert re.findall(r"[^\x20\x09-\x0D]+", r.kept_text or "") == kept
        assert r.score == 0.5 and (r.kept_text is None) == (texts[r.doc_id] is None)
        if not gone:
            assert r.kept_text == texts[r.doc_id]


def test_repeated_and_null_ids(spark):
    same, other = prose(1, 50), prose(2, 50)
    docs = table(spark, [same, same, other, prose(3, 50), None], [7, 7, 7, None, None])
    got = sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (50, 0), (50, 0), (50, 50), (50, 50)]


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0
