"""Exact token counts of texts and of their prefixes."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.memo import Memo, PieceMemo, pieces
from tally.llm.merges import MergeFile, merge_file
from tally.llm.rows import per_document, read_shared


class PrefixCounts:
    """Token counts by dynamic programming over prefixes.

    The encoding of a prefix of a word is the encoding of a shorter prefix plus one
    token, so one pass gives the count at every prefix.  Counts of words add up to the
    count of the text.  Truncation and budget questions are then lookups.
    """

    def __init__(self, file: MergeFile):
        if file.normalizer:
            raise ValueError("prefix counts need a tokenizer that leaves texts as they are")
        self.file = file
        self.words = Memo(lambda word: file.automaton.prefix_counts(file.as_symbols(word))[-1])
        self.pieces = PieceMemo(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        special = self.file.special
        return sum(
            1 if part in special else sum(map(self.words.__getitem__, self.file.words.findall(part)))
            for part in self.file.parts(piece)
        )

    def count(self, text: str) -> int:
        return sum(self.pieces.values(text))

    def at_every_prefix(self, text: str) -> list[int]:
        """Entry ``i`` is the number of tokens of ``text[:i]`` encoded by itself."""
        counts = [0]
        for part in self.file.parts(text):
            base = counts[-1]
            if part in self.file.special:
                # Cut short, a special token is ordinary text.
                inner = self._ordinary(part[:-1]) if len(part) > 1 else [0]
                counts += [*self._joined(text, len(counts) - 1, inner[1:], base), base + 1]
            else:
                counts += [base + c for c in self._ordinary(part)[1:]]
        return counts

    def _joined(self, text: str, at: int, inner: list[int], base: int) -> list[int]:
        """Counts inside a special token, which joins the ordinary text before it while it is incomplete."""
        if at == 0:
            return inner
        before = pieces(text[:at])[-1] if text[at - 1].strip() else text[:at][len(text[:at].rstrip()):]
        whole = self._count_piece(before)
        return [base - whole + self._count_piece(before + text[at:at + i + 1]) for i in range(len(inner))]

    def _ordinary(self, text: str) -> list[int]:
        counts, base, at = [0], 0, 0
        blank_from, blank_base = 0, 0
        for word in self.file.words.findall(text):
            if not text[at - 1:at].isspace():
                blank_from, blank_base = at, base
            inner = self.file.automaton.prefix_counts(self.file.as_symbols(word))
            byte = 0
            for i, char in enumerate(word):
                byte += len(char.encode("utf-8", "surrogatepass"))
                end = at + i + 1
                if char.isspace() and end - blank_from > 1:
                    # White space at the end of a prefix is one word, in the full text it may be two.
                    counts.append(blank_base + self._count_piece(text[blank_from:end]))
                elif word[0] == "'" and 1 < i + 1 < len(word) and word[1].isalpha():
                    counts.append(base + self._count_piece(word[:i + 1]))
                else:
                    counts.append(base + inner[byte])
            at += len(word)
            base += inner[-1]
        return counts

    def fit(self, text: str, limit: int) -> int:
        """Length in characters of the longest prefix of at most ``limit`` tokens."""
        used = chars = 0
        for piece, count in zip(pieces(text), map(self._count_piece, pieces(text)), strict=True):
            if used + count > limit:
                inside = self.at_every_prefix(piece)
                return chars + max(i for i, c in enumerate(inside) if used + c <= limit)
            used, chars = used + count, chars + len(piece)
        return chars


@lru_cache(maxsize=2)
def prefix_counts(content: str) -> PrefixCounts:
    return PrefixCounts(merge_file(content))


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    One row per input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit``.  Null
    and empty texts have no bytes and no tokens.
    """
    content = read_shared(docs.sparkSession, tokenizer_path)

    def make() -> Callable[[str], tuple]:
        counter = prefix_counts(content.value)
        return lambda text: (len(text.encode("utf-8", "surrogatepass")), counter.count(text))

    counted = per_document(docs, id_col, text_col, "n_bytes bigint,n_tokens bigint", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def truncated(
    docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The longest beginning of every document that encodes to at most ``limit`` tokens, as ``text``."""
    content = read_shared(docs.sparkSession, tokenizer_path)

    def make() -> Callable[[str], tuple]:
        counter = prefix_counts(content.value)
        return lambda text: (text[:counter.fit(text, limit)],)

    return per_document(docs, id_col, text_col, "text string", make)
