"""Quality rules from how well a text compresses.

Prose compresses to a typical share of its size. Text that repeats itself compresses far better;
random strings, encoded data and noise compress far worse. The share also depends on length, since a
compressor learns as it reads, so each length has its own band of accepted ratios.

Besides the whole text, fixed chunks of it are compressed one by one: a long text whose parts are
each repetitive, or that is prose only in its first half, fails by its chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelake.llm.batches import map_batches
from pricelake.llm.hashing import IS_SPACE, Block, blocks, mix

#: Smallest size in UTF-8 bytes, least and greatest accepted ratio of compressed to original size.
BANDS = ((0, 0.30, 1.50), (300, 0.30, 0.90), (1_000, 0.25, 0.75), (4_000, 0.20, 0.72), (20_000, 0.15, 0.70))
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class CompressionRules:
    """Limits of the rules; the defaults suit prose in alphabetic scripts."""

    bands: tuple[tuple[int, float, float], ...] = BANDS
    chunk_bytes: int = 4_096
    max_bad_chunks: float = 0.3  # share of a text's bytes in chunks outside their band
    min_words: int = 50
    max_repeated: float = 0.5  # share of words in three-word windows that occur again
    level: int = 3


_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _repeats(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each row, how many rows of its group have its hash."""
    _, back, count = np.unique(hashes ^ mix(groups.astype(np.uint64), 7), return_inverse=True, return_counts=True)
    return count[back]


def text_statistics(block: Block) -> dict[str, np.ndarray]:
    """Counts of words, characters, symbols and repeats for every text of a block."""
    words, data = block.words, block.data
    n_words = np.diff(words.bounds)

    at, runs = words.runs(3)
    again = at[_repeats(words.text_of[at], runs) > 1]
    repeated = np.zeros(len(words.start), bool)
    for k in range(3):
        repeated[again + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    line_text = np.searchsorted(block.offsets, start, "right") - 1
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, start)], block.offsets[line_text + 1])
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, line_text = start[full], end[full], line_text[full]
    lines = np.bincount(line_text, minlength=block.n)
    distinct = np.unique(block.span_hashes(start, end) ^ mix(line_text.astype(np.uint64), 7), return_index=True)[1]

    return {
        "n_words": n_words,
        "word_chars": block.totals(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": block.totals(_IS_SYMBOL[data]),
        "n_dup_lines": lines - np.bincount(line_text[distinct], minlength=block.n),
        "n_repeat_words": np.bincount(words.text_of[repeated], minlength=block.n),
    }


def compression_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: CompressionRules = CompressionRules()) -> DataFrame:
    """Judge every text by its compression ratios.

    Returns one row for each input row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words or mostly repeats), ``kept``,
    ``ratio`` (compressed to original size) and ``bad_chunks`` (share of bytes in chunks outside their
    band). A null text counts as empty: no words, ratio 0, rejected. Rows with null or repeated ids are
    judged like any other; other columns are ignored.
    """

    def judge(batch: pa.RecordBatch) -> dict[str, object]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=rules.level).compress
        sizes, low, high = (np.array(x) for x in zip(*rules.bands))

        def outside(size: np.ndarray, ratio: np.ndarray) -> np.ndarray:
            band = np.searchsorted(sizes, size, "right") - 1
            return (ratio < low[band]) | (ratio > high[band])

        parts = []
        for block in blocks(batch.column(1)):
            size = np.diff(block.offsets)
            ratio, bad = np.zeros(block.n), np.zeros(block.n)
            for i in np.flatnonzero(size):
                text = block.text(i)
                ratio[i] = len(compress(text)) / len(text)
                if len(text) >= 2 * rules.chunk_bytes:
                    chunks = [text[k:k + rules.chunk_bytes] for k in range(0, len(text), rules.chunk_bytes)]
                    own = np.array([len(x) for x in chunks])
                    bad[i] = own[outside(own, np.array([len(compress(x)) for x in chunks]) / own)].sum() / len(text)
                else:
                    bad[i] = outside(size[i], ratio[i])
            made = text_statistics(block)
            failed = (made["n_words"] < rules.min_words) | (made["n_repeat_words"] > rules.max_repeated * made["n_words"])
            kept = ~failed & ~outside(size, ratio) & (bad <= rules.max_bad_chunks)
            parts.append(made | {"base_failed": failed, "kept": kept, "ratio": ratio, "bad_chunks": bad})
        return {id_col: batch.column(0)} | {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col),
        judge,
        f"`{id_col}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, bad_chunks double",
    )
