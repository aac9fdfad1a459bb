"""Remembering what each distinct piece of text became.

Prose repeats its words, so a Python worker that remembers the result per piece does
the expensive work once per distinct piece instead of once per occurrence.  The memory
is bounded: rare pieces are forgotten, and long pieces are never stored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

MAX_ENTRIES = 300_000
MAX_PIECE = 80

_BLANK_AFTER_SPACE = re.compile(r"\s ")
_BLANKS_THEN_WORD = re.compile(r"\s*\S+|\s+")


class Memo(dict):
    """A dictionary that computes missing values with ``make``.

    When it is full, its entries become the old generation: those asked for again are
    taken over, the others are dropped the next time it is full.
    """

    def __init__(self, make: Callable[[str], Any], max_entries: int = MAX_ENTRIES):
        super().__init__()
        self.make = make
        self.max_entries = max_entries
        self.old: dict[str, Any] = {}

    def __missing__(self, piece: str) -> Any:
        value = self.old.get(piece)
        if value is None:
            value = self.make(piece)
        if len(piece) <= MAX_PIECE:
            if len(self) >= self.max_entries:
                self.old = dict(self)
                self.clear()
            self[piece] = value
        return value

    def forget(self) -> None:
        """Give the memory back."""
        self.clear()
        self.old = {}


class PieceMemo:
    """Values of the pieces of a text, where a piece is a run of white space and the word after it.

    Byte-level tokenizers never join a word with the white space behind it, so these
    pieces tokenize independently and their results add up to the result of the text.
    Pieces led by a single space, nearly all of them, are looked up without that space.
    """

    def __init__(self, make: Callable[[str], Any], max_entries: int = MAX_ENTRIES):
        self.plain = Memo(make, max_entries)
        self.spaced = Memo(lambda word: make(" " + word), max_entries)

    def forget(self) -> None:
        self.plain.forget()
        self.spaced.forget()

    def values(self, text: str) -> Iterator[Any]:
        if _BLANK_AFTER_SPACE.search(text):
            return map(self.plain.__getitem__, _BLANKS_THEN_WORD.findall(text))
        first, *rest = text.split(" ")
        head = (self.plain[first],) if first else ()
        if rest and not rest[-1]:
            return iter([*head, *map(self.spaced.__getitem__, rest[:-1]), self.plain[" "]])
        return iter([*head, *map(self.spaced.__getitem__, rest)])


def pieces(text: str) -> list[str]:
    """The pieces themselves, in order; joined they are the text."""
    return _BLANKS_THEN_WORD.findall(text)
