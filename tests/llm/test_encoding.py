import random
import zlib

import numpy as np
import pytest

from pricelake.llm.lexicon import Lexicon, build_lexicon
from pricelake.llm.pieces import load_tokenizer, read_tokenizer
from pricelake.llm.token_files import document_positions, read_token_files, write_token_files
from pricelake.llm.word_encoding import encode_documents
from tests.llm.texts import ODD, prose, table

TEXTS = [*ODD, *(prose(k, 200) for k in range(12)), "Don't 12 STOP!!", "été x", "''s 't"]


def test_lexicon_numbers_its_words_and_shares_endings(tmp_path):
    r = random.Random(3)
    words = sorted({bytes(r.choices(b"abc", k=r.randint(1, 7))) for _ in range(900)})
    path = tmp_path / "words"
    path.write_bytes(build_lexicon((w, [k, k + 1][: 1 + k % 2]) for k, w in enumerate(words)))
    lexicon = Lexicon(str(path))
    asked = [*words, b"", b"x", b"abcabcabcabc", *(w + b"a" for w in words)]
    numbers = {w: k for k, w in enumerate(words)}
    assert lexicon.find(asked).tolist() == [numbers.get(w, -1) for w in asked]
    assert lexicon.ids_of(5).tolist() == [5, 6]
    assert len(lexicon.final) < len({w[:k] for w in words for k in range(len(w) + 1)}) / 2


@pytest.mark.parametrize("lexicon_words", [0, 50, 10_000])
def test_ids_and_text_equal_the_library(spark, lexicon_words):
    library = load_tokenizer(read_tokenizer("word_bpe_49k.json"))
    for r in encode_documents(table(spark, TEXTS), lexicon_words, decode=True).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, tmp_path):
    library = load_tokenizer(read_tokenizer("byte_bpe_50k.json"))
    ids = list(range(len(TEXTS)))[::-1]
    ids[3] = None
    write_token_files(table(spark, TEXTS, ids), str(tmp_path / "tokens"))
    files = read_token_files(spark, str(tmp_path / "tokens"))
    start = 0
    rows = sorted(document_positions(files).collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    for r, (_, text) in zip(rows, sorted(zip(ids, TEXTS), key=lambda p: -1 if p[0] is None else p[0]), strict=True):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert files.where("doc_id = 5").count() == 1


def test_empty_table(spark, tmp_path):
    assert encode_documents(table(spark, []), decode=True).count() == 0
    write_token_files(table(spark, []), str(tmp_path / "tokens"))
    assert document_positions(read_token_files(spark, str(tmp_path / "tokens"))).count() == 0
