"""Small documents made up for the tests: prose from a fixed word list, copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string"


def prose(seed: int, n: int = 120, vocabulary: int = 4000) -> str:
    r = random.Random(seed)
    words = ["".join(random.Random(k).choices("abcdefghilmnoprstuvé", k=2 + k % 9)) for k in range(vocabulary)]
    return " ".join(r.choices(words, k=n))


#: Texts that are null, empty, blank, tiny, long or in other scripts.
ODD = [None, "", " \n\t ", "a", "é", "one two three", "x" * 5000, "a b " * 30000, "日本語 テキスト です", "a b c \x1c d", "'s 're  \n\n end ", "<|endoftext|> x <|startoftext|>", "İstanbul ΣΑΣ ς", "\x00 null byte", "👩‍👩‍👧 emoji 1234567 ..."]


def table(spark, texts, ids=None):
    """A documents table with two columns whose names clash with those of results."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", None, 0.5, "x") for i, t in zip(ids, texts)], SCHEMA)
