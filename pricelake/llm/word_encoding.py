"""Byte-pair encoding and decoding with a lexicon of the corpus' frequent words.

A pass over the corpus counts its words. The most frequent ones are encoded once and compiled into a
lexicon that all tasks share; only words outside it are merged piece by piece, exactly as the
tokenizer does.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches, small_batches, stored
from pricelake.llm.lexicon import Lexicon, build_lexicon, share_file
from pricelake.llm.pieces import WORDS, PieceEncoder, Splitter, load_tokenizer, merge_piece, read_tokenizer

KEPT_WORDS = 200_000


def frequent_words(docs: DataFrame, definition: str, n: int, text_col: str = "text") -> DataFrame:
    """The most frequent pieces of all texts: ``n`` or fewer, as those that tie across the limit are left out.

    How many pieces occur how often tells where the limit lies, so that no sorted list of all pieces is needed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = Splitter(load_tokenizer(shared.value), WORDS), Counter()

        def flush() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part in splitter.segments(text or "")[::2]:
                    counts.update(splitter.pieces(part))
                if len(counts) > KEPT_WORDS:
                    yield flush()
        yield flush()

    small_batches(docs.sparkSession)
    counted = stored(docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    levels = counted.groupBy("n").agg(F.count("*").alias("words")).withColumn("so_far", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = levels.where(F.col("so_far") <= n).agg(F.min("n")).first()[0]
    return counted.where(F.col("n") >= F.lit(least)).select("word")


def compile_lexicon(words: DataFrame, definition: str) -> bytes:
    """The lexicon file of a bounded number of words, made in one task to keep the driver free of it."""
    shared = words.sparkSession.sparkContext.broadcast(definition)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        entries = ((w.encode(), merge_piece(tokenizer, w)) for batch in batches for w in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([build_lexicon(entries)], pa.binary())], ["lexicon"])

    made = words.repartition(1).mapInArrow(build, "lexicon binary").collect()
    return bytes(made[0][0]) if made else build_lexicon([])


class WordEncoder(PieceEncoder):
    """Encodes texts word by word; new words are looked up in the lexicon before they are merged."""

    def __init__(self, definition: str, lexicon: str):
        super().__init__(definition, WORDS)
        self.lexicon = Lexicon(lexicon)
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def prepare(self, texts: list[list]) -> None:
        new = list({p for own in texts for part in own[::2] for p in part} - self._ids.keys())
        for word, number in zip(new, self.lexicon.find([w.encode() for w in new]).tolist()):
            if number >= 0:
                self._ids[word] = array("I", self.lexicon.ids_of(number).tolist()).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer's decoder makes of ids, special tokens included."""
        numbers = array("I", ids).tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, numbers))


@lru_cache(maxsize=2)
def _encoder(definition: str, lexicon: str) -> WordEncoder:
    return WordEncoder(definition, lexicon)


def encode_documents(docs: DataFrame, lexicon_words: int = 50_000, tokenizer: str = "word_bpe_49k.json", folder: str | None = None, decode: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, and decode it again if ``decode`` is set.

    The corpus' ``lexicon_words`` most frequent words make the lexicon; its size changes the speed, not
    the ids. Returns one row for each input row: the id, ``n_tokens``, ``ids`` (binary, little-endian
    unsigned 32-bit integers) and, with ``decode``, ``decoded``. Special strings inside a text become
    the token they stand for. Null texts count as empty and have no ids. Null and repeated ids are passed
    on; other columns are ignored. The words are counted when this is called.
    """
    definition = read_tokenizer(tokenizer, folder)
    spark = docs.sparkSession
    file = share_file(spark, compile_lexicon(frequent_words(docs, definition, lexicon_words, text_col), definition), "words")
    shared = spark.sparkContext.broadcast(definition)

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        encoder = _encoder(shared.value, SparkFiles.get(file))
        texts, ids = batch.column(1).to_pylist(), []
        for k in range(0, len(texts), 256):
            ids += encoder.encode([t or "" for t in texts[k:k + 256]])
        made = {id_col: batch.column(0), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
        return made | ({"decoded": pa.array(map(encoder.decode, ids), pa.string())} if decode else {})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), encode, f"`{id_col}` {kind}, n_tokens long, ids binary" + ", decoded string" * decode)
