"""Held-out accuracy and odd rows of the learned operators; words and labels are made up for the tests."""

import random

import numpy as np

from pricelake.llm.languages import identify_languages, learn_profiles
from pricelake.llm.site_quality import site_quality
from pricelake.llm.toxicity import ToxicitySettings, label_model, learn_toxicity, score_toxicity
from tests.llm.texts import ODD, prose, table


def test_languages(spark):
    ends = {"aa": "ing tion th wh", "bb": "ung keit sch tz", "cc": "eau eux ê oi"}
    r = random.Random(1)
    rows = [(k, " ".join(r.choice("lmnprst") + r.choice(e.split()) for _ in range(40)), lang) for k, (lang, e) in enumerate(list(ends.items()) * 30)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12", "bb"), (902, "abc", None)], "doc_id long, text string, lang string")
    profiles = learn_profiles(docs.where("doc_id % 2 = 0"))
    got = {x.doc_id: x for x in identify_languages(docs, profiles).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and len(got) == 93
    assert identify_languages(table(spark, ODD), learn_profiles(docs.limit(0))).where("lang_pred = 'und' AND score = 0").count() == len(ODD)
    assert identify_languages(table(spark, ODD), profiles).where("score BETWEEN 0 AND 1").count() == len(ODD)


def test_label_model_finds_accuracies():
    r = np.random.default_rng(2)
    toxic = r.random(20_000) < 0.1
    fires = np.where(toxic[:, None], r.random((20_000, 6)) < [0.8, 0.7, 0.6, 0.7, 0.5, 0.6], r.random((20_000, 6)) < 0.02).astype(float)
    patterns, back, counts = np.unique(fires, axis=0, return_inverse=True, return_counts=True)
    assert ((label_model(patterns, counts, 0.1)[back.ravel()] > 0.5) == toxic).mean() > 0.98


def test_toxicity(spark):
    r = random.Random(4)
    marks = ["zorgan", "zorgul", "blimpt", "krudge", "fnarl"]
    rows = []
    for k in range(600):
        words = prose(k, 80).split()
        for _ in range(4 if k % 6 == 0 else 0):
            words.insert(r.randrange(80), r.choice(marks) + r.choice(["", "s", "ed"]))
        rows.append(" ".join(words))
    labels = spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(600)], "doc_id long, toxic int")
    docs = table(spark, rows)
    model = learn_toxicity(docs.where("doc_id < 400"), labels.where("doc_id < 400"), ToxicitySettings())
    got = score_toxicity(docs, model).where("doc_id >= 400").collect()
    assert np.mean([x.predicted == int(x.doc_id % 6 == 0) for x in got]) > 0.97
    assert score_toxicity(table(spark, ODD), model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    empty = learn_toxicity(docs.limit(0), labels.limit(0))
    assert score_toxicity(docs.limit(3), empty).where("predicted = 0").count() == 3


def test_site_quality(spark):
    texts = [prose(k, 100) if k % 4 else "buy now cheap deal " * 40 for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(100)], "doc_id long, quality int")
    got = site_quality(table(spark, texts), labels).collect()
    assert len(got) == 200 and np.mean([x.kept == (x.doc_id % 4 > 0) for x in got]) > 0.98
    assert site_quality(table(spark, ODD), labels.limit(0)).count() == len(ODD)
    assert site_quality(table(spark, []), labels).count() == 0
