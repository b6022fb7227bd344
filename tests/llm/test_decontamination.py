import re
from collections import Counter

from pricelake.llm.decontamination import find_leaks
from tests.llm.texts import ODD, prose, table


def _grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def _expected(texts, items):
    found = {}
    for i, text in enumerate(texts):
        own = _grams(text)
        for j, item in enumerate(items):
            want = Counter(_grams(item))
            n = sum(want.values())
            best = max((sum((Counter(own[k:k + n]) & want).values()) for k in range(max(1, len(own) - n + 1))), default=0) if n else 0
            if n and best / (2 * n - best) >= 0.8:
                found[i, j] = best / (2 * n - best)
    return found


def test_equals_a_comparison_of_all_windows(spark):
    items = [prose(k, 15 + 3 * k) for k in range(14)] + ["one two", None, "", prose(3, 24)]
    cut = [" ".join(w for i, w in enumerate(t.split()) if i not in (k % 9, 4)) for k, t in enumerate(items[:14])]
    around = [f"{prose(100 + k, 40)}, {t.upper()}! {prose(200 + k, 30)}" for k, t in enumerate(items[:14])]
    edges = [f"{prose(300 + k, 9)} {' '.join(t.split()[k % 4:])} {prose(400 + k, 30)}" for k, t in enumerate(items[:14])]
    texts = [t for t in ODD if not t or len(t) < 10000] + around + cut + edges + [prose(k, 400) for k in range(50, 70)] + around[:2] + [items[5] + " " + items[6]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = find_leaks(table(spark, texts), benchmark).collect()
    expected = _expected(texts, items)
    assert len(got) == len(expected) > 30
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(v, 9) for k, v in expected.items()}


def test_repeated_and_null_ids_and_empty_tables(spark):
    leak = prose(1, 30)
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    got = find_leaks(table(spark, [leak, leak, "x " + leak, leak, None], [1, 1, 1, None, 2]), benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in got) == [(0, 1), (1, 1), (1, 1)]
    assert find_leaks(table(spark, []), benchmark).count() == 0
    assert find_leaks(table(spark, [leak]), benchmark.limit(0)).count() == 0


def test_long_texts_and_items(spark):
    items = [prose(1, 40), prose(2, 36_000)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [" ".join([items[0]] * 2_000), f"{prose(3, 35_980)} {items[0]} {prose(4, 500)}", f"{prose(5, 30_000)} {items[1]}"]
    got = find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.similarity) for r in got) == [(0, 0, 0, 1.0), (1, 0, 35_980, 1.0), (2, 1, 30_000, 1.0)]


def test_a_text_of_many_short_items(spark):
    words = prose(1, 80_000).split()
    items = [" ".join(words[k:k + 40]) for k in range(0, 80_000, 40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = find_leaks(table(spark, [" ".join(items)]), benchmark).collect()
    assert sorted((r.item_id, r.start_word, r.similarity) for r in got) == [(k, 40 * k, 1.0) for k in range(2_000)]
