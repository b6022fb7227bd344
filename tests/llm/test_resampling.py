import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm.crc import joined_crc32
from pricelake.llm.hashing import blocks
from pricelake.llm.resampling import WordScanner, resample
from tests.llm.texts import ODD, prose, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(rows, target, longest):
    corpus, wanted = Counter(), Counter()
    for _, t in rows:
        corpus.update(_features(t, longest)[1])
    for t in target:
        wanted.update(_features(t, longest)[1])
    size, aim, made = corpus.total(), wanted.total(), []
    for i, text in rows:
        words, found = _features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10000) / ((corpus[b] + 1) * (aim + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        made.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= 20])
    drawn = sorted((r for r in made if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for k, r in enumerate(drawn[:10 * len(drawn) // 100]):
        r[4] = k + 1
    return sorted((tuple(r[:5]) for r in made), key=repr)


def test_joined_checksums():
    parts = [b"", b"a", b"some words", bytes(range(256)) * 300]
    pairs = [(a, b) for a in parts for b in parts]
    got = joined_crc32(np.array([zlib.crc32(a) for a, _ in pairs], np.uint32), np.array([zlib.crc32(b) for _, b in pairs], np.uint32), np.array([len(b) for _, b in pairs]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("limit", [0, 5, 100_000])
def test_scanner_finds_every_word(limit):
    scanner, texts = WordScanner(limit), [t or "" for t in ODD] + [prose(k % 9, 300) for k in range(40)]
    for _ in range(3):
        for block in blocks(pa.array(texts), 4_000):
            crc, length, bounds = scanner.scan(block)
            for i in range(block.n):
                words = [w.encode() for w in _features(block.text(i).decode(), 1)[0]]
                a, b = bounds[i], bounds[i + 1]
                assert crc[a:b].tolist() == list(map(zlib.crc32, words)) and length[a:b].tolist() == list(map(len, words))
    assert len(scanner.payloads) <= limit


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_counting(spark, longest):
    texts = [*ODD, "Ünder ÉCOLE it's 12,000 a-b", *(prose(k, 15 + k) for k in range(150)), *[prose(3, 60)] * 40]
    ids = [*range(len(texts) - 3), None, 7, 7]
    target = [prose(500 + k, 50) for k in range(5)] + [None, ""]
    got = resample(table(spark, texts, ids), table(spark, target), longest=longest)
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(list(zip(ids, texts)), target, longest)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert resample(empty, table(spark, ["a b"])).count() == 0
    rows = resample(table(spark, [prose(1, 30)] * 10), empty).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0] * 9 + [1]
