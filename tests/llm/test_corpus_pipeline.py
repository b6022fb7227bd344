"""Each stage with null and repeated ids, odd texts and no texts at all; then all stages in turn."""

import numpy as np
import pytest

import corpus_pipeline as pipeline
from pricelake.llm.pieces import load_tokenizer, read_tokenizer
from tests.llm.texts import ODD, prose, table

GOOD = [prose(k, 90 + k) for k in range(12)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    table(spark, [prose(900, 40), None]).select("doc_id", "text").toDF("item_id", "text").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_rules_keep_good_texts_whatever_their_ids(spark, base):
    ids = [None, 1, 1, *range(100, 109), *range(200, 200 + len(ODD) + 1)]
    docs = table(spark, [*GOOD, *ODD, "again and again " * 60], ids)
    kept = pipeline.keep_good_texts(spark, docs, base)
    assert kept.columns == docs.columns and _rows(kept) == sorted(zip(ids, GOOD), key=repr)


def test_one_of_each_group_stays(spark, base):
    docs = table(spark, [GOOD[0], GOOD[0] + " x", GOOD[1], GOOD[1], GOOD[2], None], [5, 3, None, 9, None, None])
    kept = pipeline.keep_one_of_each_group(spark, docs, base)
    assert kept.columns == docs.columns and _rows(kept) == sorted([(3, GOOD[0] + " x"), (9, GOOD[1]), (None, GOOD[2]), (None, None)], key=repr)


def test_repeated_passages_are_cut(spark, base):
    passage = prose(77, 50)
    docs = table(spark, [f"{GOOD[0]} {passage}", f"{passage} {GOOD[1]}", passage, GOOD[2], None, ""], [None, 1, 1, None, 2, 3])
    kept = pipeline.cut_repeated_passages(spark, docs, base)
    assert kept.columns == docs.columns
    assert [(i, t.strip()) for i, t in _rows(kept)] == sorted([(None, GOOD[0]), (1, GOOD[1]), (None, GOOD[2])], key=repr)
    assert all(r.n_chars == len(r.text) for r in kept.collect())


def test_only_leaked_rows_go(spark, base):
    leak = f"{GOOD[3]} {prose(900, 40)}"
    docs = table(spark, [leak, GOOD[4], leak, GOOD[5], None], [None, None, 7, 7, None])
    kept = pipeline.drop_benchmark_leaks(spark, docs, base)
    assert kept.columns == docs.columns and _rows(kept) == sorted([(None, GOOD[4]), (7, GOOD[5]), (None, None)], key=repr)


def test_stages_follow_each_other(spark, base):
    passage = prose(78, 60)
    texts = [GOOD[0], GOOD[0], f"{GOOD[1]} {passage}", f"{GOOD[2]} {passage}", f"{GOOD[3]} {prose(900, 40)}", GOOD[4], None, "short"]
    table(spark, texts).write.parquet(f"{base}/documents.parquet")
    library = load_tokenizer(read_tokenizer("word_bpe_49k.json"))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pipeline.run(spark, base).collect()}
    assert got == {k: library.encode(t, add_special_tokens=False).ids for k, t in {0: GOOD[0], 2: GOOD[1], 3: GOOD[2], 5: GOOD[4]}.items()}


def test_stages_accept_an_empty_table(spark, base):
    for name, stage in pipeline.STAGES:
        assert stage(spark, table(spark, []), base).count() == 0, name
