"""Cutting texts into the pieces that a tokenizer encodes one by one.

Byte-pair encoding never merges across the pieces that a tokenizer's split pattern yields, so the
encoding of a text is that of its pieces in order, and work on a piece can be kept for the next text.
Texts in Latin script are cut with a plain pattern here; any other text is left to the tokenizer
library's own normalizer and splitter, so that its Unicode tables decide.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from functools import lru_cache
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBERS = "0-9²³¹¼½¾"
_SPACES = "\t\n\r "
_PLAIN = re.compile(f"[{_SPACES}!-~¡-¬®-ɏ‐-‧€]*")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Pieces with the space before them, spaces kept; and words alone, digits one by one.
SPACED = re.compile(f"{_ENDINGS}| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
WORDS = re.compile(f"{_ENDINGS}|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, kept for the life of the process; truncation and padding are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


class Splitter:
    """Cuts texts into pieces as one tokenizer does."""

    def __init__(self, tokenizer: Tokenizer, plain: re.Pattern):
        self.tokenizer, self.plain = tokenizer, plain
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def segments(self, text: str) -> list[str]:
        """The text cut at the tokenizer's special strings, which take the odd places."""
        return self._special.split(text) if self._special else [text]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without special strings, normalized."""
        own = self.tokenizer.normalizer
        if _PLAIN.fullmatch(text):
            lower = text if own is None else text.lower()
            if own is None or _PLAIN.fullmatch(lower) and unicodedata.is_normalized("NFC", text):  # some capitals' small letters lie outside
                return self.plain.findall(lower)
        text = text if own is None else own.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def merge_piece(tokenizer: Tokenizer, piece: str) -> list[int]:
    """The ids of one piece by the merges of a byte-level tokenizer."""
    return [t.id for t in tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(byte_letters()))]


class PieceIds(dict):
    """The ids of pieces as bytes; those of a new piece are found when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        made = self[piece] = array("I", merge_piece(self.tokenizer, piece)).tobytes()
        return made


class PieceEncoder:
    """Encodes texts piece by piece with a byte-level tokenizer; ids of pieces are kept for later texts."""

    def __init__(self, definition: str, plain: re.Pattern = SPACED, kept: int = 600_000):
        self.tokenizer = load_tokenizer(definition)
        self.splitter = Splitter(self.tokenizer, plain)
        self.kept = kept
        self._ids = PieceIds(self.tokenizer)

    def prepare(self, texts: list[list]) -> None:
        """Called with the pieces of some texts before they are encoded."""

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers in the machine's byte order."""
        if len(self._ids) > self.kept:
            self._ids.clear()
        parts = [[p if k % 2 else self.splitter.pieces(p) for k, p in enumerate(self.splitter.segments(t))] for t in texts]
        self.prepare(parts)
        known, special = self._ids.__getitem__, self.splitter.special
        return [b"".join(array("I", [special[p]]).tobytes() if k % 2 else b"".join(map(known, p)) for k, p in enumerate(own)) for own in parts]


@lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
