"""Removal of passages that occur more than once in a corpus, word for word.

A run of words can only be repeated if each half of it is. The search therefore goes by doubling
lengths: runs of half the length are counted first, and only where one is found twice is it extended to
the full length and counted again. Two things keep this small:

* Of the half-length runs inside a full-length window, only the one with the least hash is counted, its
  seed. Equal windows have equal seeds, and neighbouring windows mostly share theirs, so about one word
  in ten starts a seed that is counted.
* Windows that share a seed form a stretch. A stretch that is repeated as a whole needs its windows
  looked at in one of its copies only, so large groups of copies cost no more than one of them.

Longer lengths need no look: every word of a longer repeated run lies in a repeated window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm.batches import map_batches, stored
from pricelake.llm.hashing import blocks, run_hashes

_TAG = 20  # bits of a second hash of the text that every position carries


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each i, the first position of the least of ``values[i:i + width]``, while that is complete."""
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def _positions(starts: np.ndarray, lengths: np.ndarray | int, tag: np.ndarray) -> np.ndarray:
    return (tag.astype(np.int64) << (63 - _TAG)) | (starts.astype(np.int64) * 1024 + lengths)


def _split(position: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    place = position & ((1 << (63 - _TAG)) - 1)
    return position >> (63 - _TAG), place // 1024, place % 1024


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows with ``_key`` and ``_tag``, which tell them apart; equal rows share them."""
    return docs.withColumns({"_key": F.xxhash64(id_col, text_col), "_tag": F.hash(text_col).bitwiseAND((1 << _TAG) - 1)})


def _stretches(texts: DataFrame, window: int) -> DataFrame:
    """(key, position, seed, whole): each stretch of windows with its seed's hash and that of all its words."""
    half = (window + 1) // 2

    def find(batch: pa.RecordBatch) -> dict[str, object]:
        made = [[], [], [], []]
        keys, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for block in blocks(batch.column(2)):
            words = block.words
            n = len(words.start)
            if n < window:
                continue
            place = np.arange(n - half + 1)
            seeds = run_hashes(words.hashes, place, place + half)
            seed_at = _first_least(seeds, window - half + 1)
            at = np.flatnonzero(np.arange(len(seed_at)) + window <= words.bounds[1:][words.text_of[:len(seed_at)]])
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (seed_at[at[1:]] != seed_at[at[:-1]])
            first = np.flatnonzero(new)
            length, low = np.diff(np.append(first, len(at))), at[first]
            text = words.text_of[low]
            made[0].append(keys[block.first + text])
            made[1].append(_positions(low - words.bounds[text], length, tags[block.first + text]))
            made[2].append(seeds[seed_at[low]].view(np.int64))
            made[3].append(run_hashes(words.hashes, low, low + length - 1 + window).view(np.int64))
        return {c: np.concatenate(x) if x else np.zeros(0, np.int64) for c, x in zip(("key", "position", "seed", "whole"), made)}

    return map_batches(texts.select("_key", "_tag", "_text"), find, "key long, position long, seed long, whole long")


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value of ``column`` occurs more than once."""
    return rows.join(rows.groupBy(column).count().where("count > 1").select(column), column, "left_semi")


def _windows(texts: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """(key, position, hash, copies): every window of the stretches that have to be looked at."""

    def hashed(batch: pa.RecordBatch) -> dict[str, object]:
        made = [[], [], [], []]
        keys, tags, todo = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
        for block in blocks(batch.column(2)):
            words = block.words
            starts = []
            for i in range(block.n):
                row, tag_i = todo[block.first + i].values, tags[block.first + i]
                tag, low, length = _split(row.field(0).to_numpy())
                own = tag == tag_i
                low, length = low[own], length[own]
                at = np.repeat(low - np.cumsum(length) + length, length) + np.arange(length.sum())
                starts.append(at + words.bounds[i])
                made[0].append(np.full(len(at), keys[block.first + i]))
                made[1].append(_positions(at, 1, np.full(len(at), tag_i)))
                made[3].append(np.repeat(row.field(1).to_numpy()[own], length))
            starts = np.concatenate(starts)
            made[2].append(run_hashes(words.hashes, starts, starts + window).view(np.int64))
        return {c: np.concatenate(x) for c, x in zip(("key", "position", "hash", "copies"), made)}

    todo = stretches.groupBy("key").agg(F.collect_list(F.struct("position", "copies")).alias("todo"))
    joined = texts.join(todo, texts["_key"] == todo["key"]).select("_key", "_tag", "_text", "todo")
    return map_batches(joined, hashed, "key long, position long, hash long, copies int")


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", names: tuple[str, str, str] = ("kept_text", "n_words", "n_removed")) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words found anywhere else in the corpus.

    Words are the runs of characters between spaces and control characters U+0009 to U+000D. All copies
    of a passage go, also within one text and in rows that repeat an id. Returns all columns of ``docs``
    (one that has a name in ``names`` is replaced) and, under ``names``, the text that is left with its own spacing, the number of words and how many of
    them were removed. Null texts have no words and stay null; texts shorter than ``window`` words stay
    as they are. Hashes have 64 bits. Needs 1 <= ``window`` <= 1000.
    """
    kept_name, words_name, removed_name = names
    docs = docs.drop(*names)
    texts = _keyed(docs.select(id_col, text_col), id_col, text_col).select("_key", "_tag", F.col(text_col).alias("_text"))
    stretches = stored(_repeated(_stretches(texts, window), "seed"), "stretches").drop("seed")

    copies = stretches.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "position")).alias("one"))
    counted = stretches.join(copies, "whole").select("key", "position", "n", (F.struct("key", "position") == F.col("one")).alias("one"))
    todo = counted.where("one OR n = 1").select("key", "position", F.least("n", F.lit(2)).cast("int").alias("copies"))

    windows = _windows(texts, todo, window)
    repeated = windows.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    single = windows.where("copies = 1").join(repeated, "hash", "left_semi").select("key", "position")
    covered = counted.where("n > 1").select("key", "position").unionByName(single)
    covered = covered.groupBy("key").agg(F.collect_list("position").alias("_covered")).withColumnRenamed("key", "_covered_key")

    columns = docs.columns
    rows = _keyed(docs, id_col, text_col)
    rows = rows.join(covered, rows["_key"] == covered["_covered_key"], "left").select(*[F.col(f"`{c}`") for c in columns], "_tag", "_covered")

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        texts, tags, lists = batch.column(columns.index(text_col)), batch.column(len(columns)).to_numpy(), batch.column(len(columns) + 1)
        kept: list[bytes | None] = []
        n_words, n_removed = [], []
        for block in blocks(texts):
            words = block.words
            for i in range(block.n):
                n = int(words.bounds[i + 1] - words.bounds[i])
                found, text, removed = lists[block.first + i].values, block.text(i), 0
                if found is not None:
                    tag, low, length = _split(found.to_numpy())
                    own = tag == tags[block.first + i]
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, low[own], 1)
                    np.add.at(change, low[own] + length[own] - 1 + window, -1)
                    gone = np.cumsum(change)[:n] > 0
                    removed = int(gone.sum())
                    if removed:
                        base = block.offsets[i]
                        starts = np.append(words.start[words.bounds[i]:words.bounds[i + 1]], block.offsets[i + 1]) - base
                        turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                        text = (text[:starts[0]] if not gone[0] else b"") + b"".join(text[starts[a]:starts[b]] for a, b in zip(turns[::2], turns[1::2]))
                kept.append(text)
                n_words.append(n)
                n_removed.append(removed)
        valid = texts.is_valid().to_pylist()
        made = {c: batch.column(k) for k, c in enumerate(columns)}
        return made | {
            kept_name: pa.array([t if ok else None for t, ok in zip(kept, valid)], pa.binary()).cast(pa.string()),
            words_name: pa.array(n_words, pa.int64()),
            removed_name: pa.array(n_removed, pa.int64()),
        }

    schema = T.StructType([*docs.schema.fields, T.StructField(kept_name, T.StringType()), T.StructField(words_name, T.LongType()), T.StructField(removed_name, T.LongType())])
    return map_batches(rows, cut, schema)
