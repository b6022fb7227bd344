import random
import re
from collections import Counter

from pricelake.llm.compression_rules import compression_rules
from tests.llm.texts import ODD, prose, table


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


def test_statistics_equal_a_plain_count(spark):
    lines = "\n".join([prose(3, 9), "", prose(4, 5), prose(3, 9), "  ", "# *", "# *", prose(3, 9)])
    texts = [*ODD, lines, lines + "\r\n", prose(1), prose(2, 70) + " " + prose(2, 70), prose(5, 9) * 9]
    got = {r.doc_id: r for r in compression_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == _expected(text), text


def test_prose_stays_and_repeats_and_noise_go(spark):
    r = random.Random(1)
    noise = " ".join("".join(chr(r.randint(0x4E00, 0x9FFF)) for _ in range(8)) for _ in range(400))
    half = prose(9, 3000) + " " + " ".join(f"{k % 7} same words here {k % 5}" for k in range(5000))
    texts = [prose(k, n) for k, n in enumerate((60, 200, 1000, 20000))] + ["The same line. " * 100, noise, half]
    kept = [r.kept for r in compression_rules(table(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [True] * 4 + [False] * 3


def test_empty_table(spark):
    assert compression_rules(table(spark, [])).count() == 0
