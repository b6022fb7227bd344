"""A read-only dictionary from words to token ids, as a minimal acyclic automaton in one file.

Words that end alike share their last states, so the automaton is far smaller than the word list. Each
transition holds how many words come before those behind it; the sums along a word's path number the
words in sorted order, and the number leads to the word's ids. The file is mapped into memory, so the
Python workers of a machine share one copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import SparkSession

from pricelake.session import work_dir

_PARTS = ("keys", "targets", "before", "final", "at", "ids")


def build_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, ids) pairs with distinct, non-empty words into the file's content."""
    entries = sorted(entries)
    known: dict[tuple, int] = {}  # finished states by what can follow them
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[tuple[list[bool], dict[int, int]]] = [([False], {})]  # the last word's states, not yet finished

    def finish(depth: int, word: bytes) -> None:
        for k in range(len(path) - 1, depth, -1):
            (final,), arcs = path.pop()
            state = (final, tuple(sorted(arcs.items())))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1][word[k - 1]] = known[state]

    last = b""
    for word, _ in entries:
        shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        finish(shared, last)
        path += [([False], {}) for _ in word[shared:]]
        path[-1][0][0] = True
        last = word
    finish(0, last)
    states.append((path[0][0][0], tuple(sorted(path[0][1].items()))))

    behind, keys, targets, before = [], [], [], []
    for n, (final, arcs) in enumerate(states):  # every state comes after those it leads to
        words = int(final)
        for symbol, target in arcs:
            keys.append(n << 8 | symbol)
            targets.append(target)
            before.append(words)
            words += behind[target]
        behind.append(words)
    parts = {
        "keys": keys, "targets": targets, "before": before, "final": [f for f, _ in states],
        "at": np.cumsum([0, *(len(ids) for _, ids in entries)]), "ids": [i for _, ids in entries for i in ids],
    }
    arrays = [np.array(parts[p], np.int64) for p in _PARTS]
    return np.concatenate([np.array([len(a) for a in arrays], np.int64), *arrays]).tobytes()


class Lexicon:
    """Looks up many words at once in a mapped lexicon file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        ends = len(_PARTS) + np.cumsum(data[:len(_PARTS)])
        for name, start, end in zip(_PARTS, [len(_PARTS), *ends], ends):
            setattr(self, name, data[start:end])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 for words that the lexicon lacks."""
        size = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(size) - size
        data = np.frombuffer(b"".join(words), np.uint8)
        number, state = np.zeros(len(words), np.int64), np.full(len(words), len(self.final) - 1)
        live, depth = np.flatnonzero(size), 0
        while len(live) and len(self.keys):
            key = state[live] << 8 | data[start[live] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key
            state[live[~there]] = -1
            live, arc = live[there], arc[there]
            number[live] += self.before[arc]
            state[live] = self.targets[arc]
            depth += 1
            live = live[size[live] > depth]
        found = (state >= 0) & (size > 0) & (self.final[state] > 0)
        return np.where(found, number, -1)

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.at[number]:self.at[number + 1]]


def share_file(spark: SparkSession, data: bytes, name: str) -> str:
    """Write a file to the cluster's shared folder and have Spark bring it to every executor.

    Returns the name to pass to ``SparkFiles.get`` inside a task.
    """
    name = f"{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name
