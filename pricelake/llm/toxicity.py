"""Toxicity scores by weak supervision.

Many weak voters, none of them reliable alone, look for signs of toxic text: lexicons of words and word
beginnings, and patterns such as shouting or masked swear words. Each either fires on a text or not. A
label model estimates, from how voters agree over the whole corpus, how often each fires on toxic and on
other texts, and how far voters repeat each other; correlated voters then count less. Its posteriors are
the labels from which a linear classifier over word beginnings learns to score any text.

The lexicons come from a bounded number of labelled texts: the features that are far more frequent in
toxic ones. They are dealt into several voters, so that agreement between voters can be measured.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches
from pricelake.llm.hashing import Block, blocks, mix
from pricelake.llm.logistic import fit_logistic, sigmoid

LEXICONS = 9
#: Masked swear words, insults aimed at the reader, and shouting.
PATTERNS = (re.compile(rb"\b[a-zA-Z]\*{2,}[a-zA-Z]*"), re.compile(rb"(?i)\byou(?:'re| are)? (?:a |an |all )?(?:idiots?|morons?|losers?|scum|trash|stupid|pathetic|worthless)\b"), re.compile(rb"(?:\b[A-Z]{4,}\b[ !]+){4}"))
VOTERS = LEXICONS + len(PATTERNS)


@dataclass(frozen=True)
class ToxicitySettings:
    training_rows: int = 20_000  # labelled texts for the lexicons, and texts with posterior labels for the classifier
    lexicon: int = 3_000
    features: int = 500
    least_texts: int = 3  # in which a feature must occur
    least_odds: float = 3.9  # log of how many times more frequent it must be in toxic texts


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; features are whole words and their first 4, 5 and 6 bytes, without case for ASCII."""
    data = block.data.copy()
    upper = (data >= 65) & (data <= 90)
    data[upper] += 32
    lower, words = Block(block.first, data, block.offsets), block.words
    size, found, owner = words.end - words.start, [], []
    letters = np.zeros(256, bool)
    letters[97:123] = letters[128:] = True
    last = letters[data[words.end - 1]] if len(size) else np.zeros(0, bool)
    for kind, length in enumerate((4, 5, 6, None)):
        on = size >= length if length else np.ones(len(size), bool)
        end = words.start[on] + length if length else words.end - (~last & (size > 1))
        found.append(mix(lower.span_hashes(words.start[on], end), 20 + kind))
        owner.append(words.text_of[on])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(owner) > 0) | (found[1:] != found[:-1])
    return owner[new], found[new].view(np.int64)


def _known(found: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values a sorted table holds, and their places in it."""
    at = np.searchsorted(table, found)
    at[at == len(table)] = 0
    return (table[at] == found if len(table) else np.zeros(len(found), bool)), at


def _telling_features(texts: DataFrame, settings: ToxicitySettings, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that set toxic texts apart, from rows of (text, p): sorted hashes and their log odds."""

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        p, parts = batch.column(1).to_numpy(), []
        for block in blocks(batch.column(0)):
            owner, found = _features(block)
            parts.append((found, p[block.first + owner]))
        found, back = np.unique(np.concatenate([f for f, _ in parts]), return_inverse=True)
        weight = np.concatenate([w for _, w in parts])
        return {"feature": found, "toxic": np.bincount(back, weight, len(found)), "n": np.bincount(back, minlength=len(found)).astype(float)}

    total = texts.agg(F.sum("p"), F.count("*")).first()
    if not total[1] or not total[0] or total[0] >= total[1]:
        return np.zeros(0, np.int64), np.zeros(0)
    sums = map_batches(texts, count, "feature long, toxic double, n double").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("n").alias("n"))
    odds = F.log((F.col("t") + 0.1) / total[0]) - F.log((F.col("n") - F.col("t") + 0.5) / (total[1] - total[0]))
    telling = sums.where(F.col("t") >= settings.least_texts).withColumn("odds", odds).where(F.col("odds") > settings.least_odds)
    rows = telling.orderBy(F.desc(F.col("odds") * F.sqrt("t")), "feature").limit(limit).select("feature", "odds").collect()
    rows.sort()
    return np.array([r.feature for r in rows], np.int64), np.array([r.odds for r in rows])


def _votes(texts: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """(text, votes): bit j of ``votes`` is set if voter j fires."""
    voter = (mix(lexicon.view(np.uint64), 77) % np.uint64(LEXICONS)).astype(np.int64)

    def vote(batch: pa.RecordBatch) -> dict[str, object]:
        votes = np.zeros(batch.num_rows, np.int64)
        for block in blocks(batch.column(0)):
            owner, found = _features(block)
            on, at = _known(found, lexicon)
            if on.any():
                np.bitwise_or.at(votes, block.first + owner[on], 1 << voter[at[on]])
            for i in range(block.n):
                text = block.text(i)
                for j, pattern in enumerate(PATTERNS):
                    if pattern.search(text):
                        votes[block.first + i] |= 1 << (LEXICONS + j)
        return {"text": batch.column(0), "votes": votes}

    return map_batches(texts, vote, "text string, votes long")


def label_model(patterns: np.ndarray, counts: np.ndarray, prior: float, steps: int = 200) -> np.ndarray:
    """The chance that texts with each vote pattern are toxic.

    ``patterns`` holds 0 and 1 by pattern and voter, ``counts`` the texts with each pattern. Fits how often
    each voter fires on toxic and on other texts by expectation maximisation; then measures how voters
    depend on each other beyond that, divides each one's weight by its correlations, and fits again.
    """
    share = counts / max(1, counts.sum())
    weight = np.ones(patterns.shape[1])
    fires = patterns.any(1)
    p = np.where(fires, 0.9 * np.minimum(1, patterns.sum(1) / 2), prior / 10)
    for attempt in range(2):
        for _ in range(steps):
            toxic, other = share * p, share * (1 - p)
            base = np.clip(toxic.sum(), 1e-4, 0.5)
            on = np.clip((toxic @ patterns + 1e-5) / (toxic.sum() + 2e-5), 1e-4, 1 - 1e-4)
            off = np.clip((other @ patterns + 1e-6) / (other.sum() + 2e-5), 1e-6, 1 - 1e-4)
            off = np.minimum(off, on)  # a voter that fires is never a sign of clean text
            odds = patterns * np.log(on / off) + (1 - patterns) * np.log((1 - on) / (1 - off))
            new = sigmoid(np.log(base / (1 - base)) + odds @ weight)
            done, p = np.abs(new - p).max() < 1e-7, new
            if done:
                break
        if not attempt:
            rest = patterns - (p[:, None] * on + (1 - p[:, None]) * off)
            cov = (rest * share[:, None]).T @ rest
            spread = np.sqrt(np.diag(cov) + 1e-12)
            weight = 1 / np.maximum(1, np.clip(cov / np.outer(spread, spread), 0, 1).sum(1))
    return p


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of a linear classifier over sorted feature hashes."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def learn_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings(), label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from labelled texts and from how voters agree over all of ``docs``.

    Ids serve only to find a text's label and to choose the bounded samples. Without toxic labels, the
    model scores every text 0.
    """
    order = lambda c: (F.xxhash64(F.lit(c), "id", "text"), "id")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("p"))
    chosen = known.where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(settings.training_rows)
    lexicon, _ = _telling_features(texts.join(F.broadcast(chosen), "id").select("text", "p"), settings, settings.lexicon)
    if not len(lexicon):
        return ToxicityModel(lexicon, np.zeros(0), -40.0)

    voted = _votes(texts.select("text"), lexicon)
    seen = sorted(tuple(r) for r in voted.groupBy("votes").count().collect())  # at most 2**VOTERS rows
    votes, counts = np.array([v for v, _ in seen]), np.array([n for _, n in seen], float)
    base = known.agg(F.avg("p")).first()[0]
    p = label_model((votes[:, None] >> np.arange(VOTERS) & 1).astype(float), counts, base)

    posterior = docs.sparkSession.createDataFrame(list(zip(votes.tolist(), p.tolist())), "votes long, p double")
    part = min(1.0, settings.training_rows / max(1.0, counts.sum()))
    sample = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < int(part * (1 << 20)) + 1).select("text")
    sample = _votes(sample, lexicon).join(F.broadcast(posterior), "votes").select("text", "p")
    features, _ = _telling_features(sample, settings, settings.features)

    def pick(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [np.zeros(0, np.int64)] * batch.num_rows
        for block in blocks(batch.column(0)):
            owner, found = _features(block)
            on, at = _known(found, features)
            cuts = np.searchsorted(owner[on], np.arange(1, block.n))
            rows[block.first:block.first + block.n] = np.split(at[on], cuts)
        return {"at": pa.array([r.tolist() for r in rows], pa.list_(pa.int64())), "p": batch.column(1)}

    rows = map_batches(sample, pick, "at array<long>, p double").groupBy("at").agg(F.count("*").alias("n"), F.avg("p").alias("p")).collect()
    x, y = np.zeros((len(rows), len(features))), np.array([r.p for r in rows])
    for k, r in enumerate(rows):
        x[k, r["at"]] = 1
    weights, intercept = fit_logistic(x, y, penalty=0.1)
    return ToxicityModel(features, np.maximum(weights, 0), min(intercept, -2.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1.

    Returns one row for each input row: the id, ``score`` and ``predicted`` (1 for a score of at least one
    half). Null texts count as empty and get the score of a text without signs. Null and repeated ids are
    passed on; other columns are ignored.
    """

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        scores = np.full(batch.num_rows, model.intercept)
        for block in blocks(batch.column(1)):
            owner, found = _features(block)
            on, at = _known(found, model.features)
            scores[block.first:block.first + block.n] += np.bincount(owner[on], model.weights[at[on]] if len(model.weights) else None, block.n)
        scores = sigmoid(scores)
        return {id_col: batch.column(0), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), score, f"`{id_col}` {kind}, score double, predicted int")
