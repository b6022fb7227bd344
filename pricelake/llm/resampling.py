"""Drawing the documents that most resemble a target text collection, by hashed word features.

Features are runs of consecutive words, hashed into buckets by their CRC-32. A bucket's gain is the logarithm
of how much more often the target has its features than the corpus; a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest sums draws documents without replacement,
each with a chance in proportion to the exponential of its weight.

Words are recognised by an Aho-Corasick automaton of the words that recur, each between two spaces. A match
hands over the word's checksum and length; checksums of neighbouring words are put together to those of
longer runs without going back to the text. Every Python worker builds its automaton from the texts it reads,
up to a fixed size. Words outside it are hashed one by one, so what it holds changes the speed alone.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches, small_batches, stored
from pricelake.llm.crc import SPACE, joined_crc32
from pricelake.llm.hashing import Block, blocks

AUTOMATON_WORDS = 100_000

#: Letters and digits of ASCII in lower case and all bytes of other characters; the rest parts words.
_FOLDED = np.array([b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in bytes(range(256)).lower()], np.uint8)


class WordScanner:
    """Finds the checksum and length in bytes of every word of a block of texts."""

    def __init__(self, limit: int = AUTOMATON_WORDS):
        import ahocorasick

        self.automaton, self.limit = ahocorasick.Automaton(ahocorasick.STORE_INTS), limit
        self.payloads = np.zeros((0, 2), np.int64)
        self.seen: dict[bytes, tuple[int, int]] = {}  # words to be added

    def _learn(self) -> None:
        first = len(self.payloads)
        for k, word in enumerate(self.seen):
            self.automaton.add_word(f" {word.decode('latin-1')} ", first + k)
        self.payloads = np.concatenate([self.payloads, np.array(list(self.seen.values()), np.int64)])
        self.automaton.make_automaton()
        self.seen.clear()

    def scan(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Checksums and lengths of all words in order; those of text i are ``bounds[i]:bounds[i+1]``."""
        spaced = np.insert(_FOLDED[block.data], block.offsets, 32)
        inside = spaced != 32
        after_word = np.concatenate([[True], inside[:-1]])
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        bounds = np.searchsorted(starts, block.offsets + np.arange(len(block.offsets)))
        line = spaced[inside | after_word]  # single spaces between words
        gaps, line = np.flatnonzero(line == 32), line.tobytes()
        word = np.full(len(starts), -1)
        if len(self.payloads):
            found = np.fromiter(chain.from_iterable(self.automaton.iter(line.decode("latin-1"))), np.int64).reshape(-1, 2)
            word[np.searchsorted(gaps, found[:, 0]) - 1] = found[:, 1]
        new = np.flatnonzero(word < 0)
        payloads = self.payloads[word] if len(self.payloads) else np.zeros((len(word), 2), np.int64)
        if len(new):
            words = [line[a + 1:b] for a, b in zip(gaps[new].tolist(), gaps[new + 1].tolist())]
            payloads[new, 0] = list(map(zlib.crc32, words))
            payloads[new, 1] = list(map(len, words))
            room = self.limit - len(self.payloads) - len(self.seen)
            if room > 0:
                again = [w for w, n in Counter(words).items() if n > 1 and w not in self.seen][:room]
                self.seen.update((w, (zlib.crc32(w), len(w))) for w in again)
                if len(self.seen) > len(self.payloads) // 4:
                    self._learn()
        return payloads[:, 0].astype(np.uint32), payloads[:, 1], bounds


@lru_cache(maxsize=1)
def _scanner() -> WordScanner:
    return WordScanner()


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: the features' buckets, the text each belongs to, and the texts' word counts."""
    for block in blocks(texts):
        crc, length, bounds = _scanner().scan(block)
        text = np.repeat(np.arange(block.n), np.diff(bounds))
        run, found, owner = crc, [crc % np.uint32(buckets)], [text]
        for k in range(1, longest):
            run = joined_crc32(run[:-1], joined_crc32(np.full(len(crc) - k, SPACE) if len(crc) > k else crc[:0], crc[k:], length[k:]), length[k:] + 1)
            whole = text[:-k] == text[k:]
            found.append((run % np.uint32(buckets))[whole])
            owner.append(text[k:][whole])
        yield np.concatenate(found).astype(np.int64), np.concatenate(owner), np.diff(bounds)


def feature_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket; every task hands on one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in _features(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    small_batches(texts.sparkSession)
    counted, total = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")), np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row for each bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket: 1000 times the logarithm of its share in the target over that in the corpus, rounded down."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(seed: int, doc_id: object) -> int:
    """Gumbel noise, in thousandths, that depends on the seed and the document's id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with ``min_words`` words.

    Features are runs of 1 to ``longest`` words (letters and digits; only A to Z are lower-cased). Returns one row
    for each input row: the id, ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank``, which counts
    drawn documents from the highest score, ties by the smaller id and null for others. Null texts have no features
    and weight 0. Rows that repeat an id have the same noise and are drawn one by one, null ids last among equals.
    An empty target or corpus has no effect but smoothing. Other columns are ignored. The scores are found when this
    is called.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets, text_col), feature_counts(target, longest, buckets, target_text_col))

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        features, weight, words = [], [], []
        for found, text, n_words in _features(batch.column(1), longest, buckets):
            n = np.bincount(text, minlength=len(n_words))
            total = np.zeros(len(n_words), np.int64)
            np.add.at(total, text, gains[found])
            features.append(n)
            weight.append(total // np.maximum(n, 1))
            words.append(n_words)
        weight = np.concatenate(weight)
        noise = np.array([_noise(seed, i) for i in batch.column(0).to_pylist()], np.int64)
        return {"id": batch.column(0), "n_features": np.concatenate(features), "weight": weight, "score": weight + noise, "long_enough": np.concatenate(words) >= min_words}

    kind = docs.schema[id_col].dataType.simpleString()
    scored = stored(map_batches(docs.select(id_col, text_col), score, f"id {kind}, n_features long, weight long, score long, long_enough boolean"), "scores")
    # Whole scores span some ten thousand values, so a running sum over their counts places any number of documents.
    levels = scored.where("long_enough").groupBy("score").agg(F.count("*").alias("n"))
    higher = levels.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("higher"))
    drawn = scored.where("long_enough").count() * percent // 100
    higher = higher.where(F.col("higher") < drawn)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    near = scored.where("long_enough").join(F.broadcast(higher), "score").withColumn("rank", place + F.col("higher"))
    lowest = higher.agg(F.min("score")).first()[0]
    rest = scored.where(~F.col("long_enough") | F.lit(lowest is None) | (F.col("score") < F.lit(lowest)))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    ranked = near.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return ranked.unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))
