"""Exact token counts of texts and of all their prefixes.

For byte-pair encoding, the encoding of a prefix ends in exactly one token, and what stands before
that token is itself the encoding of a shorter prefix. Going through a piece of text once, from left
to right, therefore gives the token count at every prefix: the last token is the one vocabulary
entry ending here that can follow the last token of the prefix before it. How many tokens a text
has, and where it must end to keep within a budget, are then read off without encoding again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelake.llm.batches import map_batches
from pricelake.llm.pieces import SPACED, Splitter, byte_letters, load_tokenizer, read_tokenizer

KEPT_PIECES = 600_000
LONGEST_TOKEN = 256  # in characters, or more
_GAP = re.compile(r"\s{2,}(?=\S)")


class PrefixCounter:
    """Token counts at every prefix, for a byte-level tokenizer; those of pieces are kept between texts."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.splitter = Splitter(self.tokenizer, SPACED)
        self.letters = byte_letters()
        self._endings: dict = {}  # the vocabulary as a tree read from the last letter; "" leads to the token's id
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            node = self._endings
            for letter in reversed(token):
                node = node.setdefault(letter, {})
            node[""] = number
        self._follows: dict[int, bool] = {}
        self._counts: dict[str, bytes | array] = {}

    def _can_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` can come right after ``before`` in an encoding; -1 stands for its start."""
        if len(self._follows) > KEPT_PIECES:
            self._follows.clear()
        text = self.tokenizer.id_to_token(token)
        if before >= 0:
            text = self.tokenizer.id_to_token(before) + text
        made = [t.id for t in self.tokenizer.model.tokenize(text)]
        known = self._follows[(before + 1) << 32 | token] = made == ([before, token] if before >= 0 else [token])
        return known

    def piece(self, piece: str) -> Sequence[int]:
        """Token counts after each character of one piece."""
        if piece in ("'re", "'ve", "'ll"):
            return [1, 2, self._walk(piece)[-1]]  # cut short, these are two pieces
        count = self._walk(piece)
        return count[1:] if piece.isascii() else [count[k] for k in np.cumsum([len(c.encode()) for c in piece])]

    def _walk(self, piece: str) -> bytes | array:
        """Token counts of all prefixes of a piece, by bytes; found once and kept."""
        known = self._counts.get(piece)
        if known is not None:
            return known
        shown = piece.encode().decode("latin-1").translate(self.letters)
        endings, follows = self._endings, self._follows.get
        last, count = [-1], [0]
        for end in range(1, len(shown) + 1):
            node, start = endings, end
            while True:
                start -= 1
                node = node[shown[start]]
                token = node.get("")
                if token is not None:
                    before = last[start]
                    fits = follows((before + 1) << 32 | token)
                    if fits or fits is None and self._can_follow(before, token):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
        if len(self._counts) >= KEPT_PIECES:
            self._counts.clear()
        made = self._counts[piece] = bytes(count) if count[-1] < 128 and len(count) < 256 else array("I", count)
        return made

    def totals(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece."""
        found = list(map(self._counts.get, pieces))
        return [(self._walk(p) if x is None else x)[-1] for p, x in zip(pieces, found)]

    def total(self, text: str) -> int:
        """Tokens of a whole text."""
        return sum(1 if k % 2 else sum(self.totals(self.splitter.pieces(part))) for k, part in enumerate(self.splitter.segments(text)))

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of ``text[:k]`` for every k from 0 to the length."""
        parts = self.splitter.segments(text)
        if len(parts) > 1:  # a special string that is cut short is ordinary text
            made = [self.prefixes(parts[0])]
            done = parts[0]
            for special, after in zip(parts[1::2], parts[2::2]):
                made.append(np.array([self.total(done + special[:k]) for k in range(1, len(special) + 1)]))
                made.append(self.prefixes(after)[1:] + made[-1][-1])
                done += special + after
            return np.concatenate(made)
        counts, base = [0], 0
        for piece in self.splitter.pieces(text):
            own = self.piece(piece)
            counts += [base + x for x in own]
            base += own[-1]
        for gap in _GAP.finditer(text):  # a text that ends in several spaces has them in one piece
            counts[gap.end()] = counts[gap.start()] + self._walk(gap[0])[-1]
        return np.array(counts)

    def _cut(self, text: str, budget: int) -> int:
        """Where a text with special strings must end, from the prefixes of as much of it as the budget needs."""
        reach = 16 * (budget + 1)
        while True:
            counts = self.prefixes(text[:reach])
            if reach >= len(text) or counts[-1] > budget + LONGEST_TOKEN:
                return int(np.flatnonzero(counts <= budget)[-1])
            reach *= 2

    def total_and_cuts(self, text: str, budgets: Sequence[int]) -> tuple[int, list[int]]:
        """Tokens of a text, and for each budget the length in characters of its longest prefix with as many tokens or fewer."""
        if len(self.splitter.segments(text)) > 1:
            return self.total(text), [self._cut(text, b) for b in budgets]
        pieces = self.splitter.pieces(text)
        own = self.totals(pieces)
        total, cuts = sum(own), []
        for budget in budgets:
            if total <= budget:
                cuts.append(len(text))
                continue
            # The prefix ends in the first piece that passes the budget, or after a gap that this piece or the one before is part of.
            passing = int(np.searchsorted(np.cumsum(own), budget, "right"))
            first = max(0, passing - 1)
            start = sum(map(len, pieces[:first]))
            near = self.prefixes("".join(pieces[first:passing + 2])) + sum(own[:first])
            cuts.append(start + int(np.flatnonzero(near <= budget)[-1]))
        return total, cuts


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def token_counts(docs: DataFrame, budgets: Sequence[int] = (), tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text, and how much of it fits each budget.

    Returns one row for each input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and, for each budget
    b, ``chars_b``: the characters of the longest prefix with at most b tokens. Special strings inside
    a text count as the one token they stand for. Null texts count as empty. Null and repeated ids are
    passed on; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        counter = _counter(definition.value)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        totals, cuts = zip(*[counter.total_and_cuts(t, budgets) for t in texts])
        return {
            id_col: batch.column(0),
            "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
            "n_tokens": pa.array(totals, pa.int64()),
            **{f"chars_{b}": pa.array([own[k] for own in cuts], pa.int64()) for k, b in enumerate(budgets)},
        }

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), count, f"`{id_col}` {kind}, n_bytes long, n_tokens long" + "".join(f", chars_{b} long" for b in budgets))
