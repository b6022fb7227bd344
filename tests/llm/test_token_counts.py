import numpy as np
import pytest

from pricelake.llm.pieces import SPACED, WORDS, Splitter, load_tokenizer, read_tokenizer
from pricelake.llm.token_counts import PrefixCounter, token_counts
from tests.llm.texts import ODD, prose, table

TEXTS = [prose(1, 40), "  Don't   we're\n\n 'll they'd 've \t x²  3½ ", "naïve—façade… 12345 !!??", *[t for t in ODD if t and len(t) < 100]]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("byte_bpe_50k.json")


def test_every_prefix_equals_an_encoding_of_it(definition):
    counter, library = PrefixCounter(definition), load_tokenizer(definition)
    for text in TEXTS:
        for k, n in enumerate(counter.prefixes(text)):
            assert n == len(library.encode(text[:k], add_special_tokens=False).ids), (text[:k], k)


def test_counts_and_cuts_equal_the_library(spark, definition):
    library = load_tokenizer(definition)
    texts = [*ODD, *TEXTS, prose(7, 3000)]
    for r in token_counts(table(spark, texts), budgets=(3, 512)).collect():
        text = texts[r.doc_id] or ""
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), count(text))
        for cut, budget in ((r.chars_3, 3), (r.chars_512, 512)):
            assert count(text[:cut]) <= budget
            assert all(count(text[:k]) > budget for k in range(cut + 1, min(len(text), cut + 40) + 1))


@pytest.mark.parametrize("name, plain", [("byte_bpe_50k.json", SPACED), ("word_bpe_49k.json", WORDS)])
def test_plain_patterns_cut_as_the_library(name, plain):
    library = load_tokenizer(read_tokenizer(name))
    for text in [*TEXTS, "".join(map(chr, range(0x20, 0x250))), "'S 'T a'RE 1'm"]:
        own = library.normalizer.normalize_str(text) if library.normalizer else text
        if "<|" not in text:
            assert Splitter(library, plain).pieces(text) == [own[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(own)]


def test_every_capital_is_cut_as_the_library_does():
    library = load_tokenizer(read_tokenizer("word_bpe_49k.json"))
    for letter in map(chr, range(0x41, 0x250)):
        own = library.normalizer.normalize_str(f"a{letter}b {letter}1")
        assert Splitter(library, WORDS).pieces(f"a{letter}b {letter}1") == [own[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(own)]


@pytest.mark.parametrize("budget", [1, 2, 3, 7, 20, 64])
def test_cuts_equal_the_last_prefix_within_the_budget(definition, budget):
    counter = PrefixCounter(definition)
    gaps = ["a    b     c\n\n\n\n d      e" * 3, "'re 've  'll   x" * 4, "    ", "x     " * 9, "naïve   façade … 日本語    テ"]
    for text in [*TEXTS, *gaps, *(prose(k, 30) for k in range(20))]:
        counts = counter.prefixes(text)
        assert counter.total_and_cuts(text, [budget]) == (counts[-1], [np.flatnonzero(counts <= budget)[-1]]), text
