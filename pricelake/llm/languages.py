"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A trigram's vector is the product of its
letters' vectors, each rotated by its place, so that the same letters in another order give an unrelated
vector. A text's vector is the sum of those of its trigrams; a language's prototype is the sum over its
training texts, each scaled to length one. The closest prototype by cosine names the language.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches

DIMENSIONS = 1_024
TEXTS_AT_ONCE = 128
_SYMBOLS = 64  # a gap, the letters a to z, and the other letters by a hash


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """A symbol for every code point; 0 for what is not a letter."""
    codes = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)]).astype(np.int32)
    codes *= 27 + np.arange(len(codes), dtype=np.int32) * 7 % (_SYMBOLS - 27)
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return codes


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))


def _vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' vectors, scaled to length one, and which texts have a letter."""
    parts = [np.append(_codes()[np.frombuffer(t.lower().encode("utf-32-le", "replace"), np.uint32)], 0) for t in texts]
    size = np.cumsum([0, *map(len, parts)])
    codes, owner = np.concatenate([[0], *parts]), np.repeat(np.arange(len(texts)), np.diff(size))
    owner = np.append(0, owner)
    on = np.ones(len(codes), bool)
    on[1:] = (codes[1:] > 0) | (codes[:-1] > 0)  # a gap counts once, however long
    codes, owner = codes[on], owner[on]
    grams, owner = (codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:], owner[1:-1]
    used, column = np.unique(grams, return_inverse=True)
    counts = np.bincount(owner * len(used) + column, minlength=len(texts) * len(used)).reshape(len(texts), -1).astype(np.float32)
    v = _letters()
    bound = np.roll(v, 2, 1)[used // _SYMBOLS**2] * np.roll(v, 1, 1)[used // _SYMBOLS % _SYMBOLS] * v[used % _SYMBOLS]
    made = counts @ bound.astype(np.float32)
    return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9), np.array([p.any() for p in parts])


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototypes of languages, one row each, without what all of them share."""

    names: list[str]
    prototypes: np.ndarray
    shared: np.ndarray


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Learn a prototype for each non-null language from all given texts that have a letter."""

    def add(batch: pa.RecordBatch) -> dict[str, object]:
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
        names = sorted(set(langs))
        total = np.zeros((len(names), DIMENSIONS))
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            vectors, some = _vectors(texts[k:k + TEXTS_AT_ONCE])
            for i, name in enumerate(names):
                total[i] += vectors[some & (langs[k:k + TEXTS_AT_ONCE] == name)].sum(0)
        return {"lang": pa.array(np.repeat(names, DIMENSIONS), pa.string()), "place": np.tile(np.arange(DIMENSIONS), len(names)), "value": total.ravel()}

    labelled = docs.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sums = map_batches(labelled, add, "lang string, place long, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")).select("lang", "v.value").orderBy("lang").collect()
    rows = [r for r in rows if any(r.value)]
    made = np.array([r.value for r in rows]).reshape(len(rows), DIMENSIONS)
    made /= np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9)
    shared = made.mean(0) if len(rows) > 1 else np.zeros(DIMENSIONS)
    made = made - shared
    return LanguageProfiles([r.lang for r in rows], made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9), shared)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language of every text.

    Returns one row for each input row: the id, ``lang_pred`` and ``score``, the cosine of the text with
    the chosen prototype (0 to 1). Texts that are null or have no letter, and all texts if there is no
    profile, are ``und`` with score 0. Equally close languages: the first by name. Null and repeated ids
    are passed on; other columns are ignored.
    """

    def name(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        langs, scores = [], []
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            vectors, some = _vectors(texts[k:k + TEXTS_AT_ONCE])
            if not profiles.names:
                some[:], near = False, np.zeros((len(vectors), 1))
            else:
                vectors = vectors - profiles.shared
                near = vectors @ profiles.prototypes.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            best = near.argmax(1)
            langs += [profiles.names[b] if ok else "und" for b, ok in zip(best, some)]
            scores.append(np.where(some, np.clip(near.max(1), 0, 1), 0.0))
        return {id_col: batch.column(0), "lang_pred": pa.array(langs, pa.string()), "score": np.concatenate(scores)}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), name, f"`{id_col}` {kind}, lang_pred string, score double")
