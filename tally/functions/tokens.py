"""Column expressions for tokens of an article text.

A token is a piece of the text between U+0020 spaces.  Tabs, no-break spaces and
other blanks stay inside a piece; case, accents and punctuation are compared
exactly, so ``Java`` matches neither ``Java,`` nor ``java`` nor ``JavaScript``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def pieces(text: Column) -> Column:
    """Every piece between spaces, empty pieces included (null text gives null)."""
    return F.split(text, SPACE, -1)


def tokens(text: Column) -> Column:
    """The non-empty pieces of a text, repeats kept, in text order."""
    return F.filter(pieces(text), lambda piece: piece != F.lit(""))


def distinct_tokens(text: Column) -> Column:
    """The distinct non-empty pieces of a text."""
    return F.array_distinct(tokens(text))


def mentions(text: Column, term: Column | str) -> Column:
    """True when ``term`` equals one piece of ``text``; a null text mentions nothing."""
    term_col = F.lit(term) if isinstance(term, str) else term
    return F.coalesce(F.array_contains(pieces(text), term_col), F.lit(False))
