"""Encoding texts with byte-pair merges and decoding them again."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tally.llm.memo import Memo
from tally.llm.merges import MergeFile, merge_file
from tally.llm.rows import per_document, read_shared

#: Characters before this one never join the one before them, and Python and the library treat them alike.
BEYOND_LATIN = "\u0250"


class WordCodec:
    """Encodes with a merge automaton and decodes by the labels of its arcs.

    Words never span a space, so a text is encoded space by space from remembered
    pieces.  Latin letters are put in lower case and split here.  Pieces with other
    characters are normalized and split by the library, whose Unicode tables differ from
    Python's.
    """

    def __init__(self, file: MergeFile):
        self.file = file
        steps = [step["type"] for step in (file.normalizer or {}).get("normalizers", [])]
        self.plain = steps == ["NFC", "Replace", "Lowercase"]
        self.words = Memo(lambda symbols: array("I", file.automaton.encode(symbols)).tobytes())
        self.pieces = Memo(self._encode_piece)
        self.labels = dict(file.automaton.labels) | {i: text for text, i in file.special.items()}

    def _encode_piece(self, piece: str) -> bytes:
        ids = []
        for part in self.file.parts(piece):
            if part in self.file.special:
                ids.append(array("I", [self.file.special[part]]).tobytes())
            else:
                ids += map(self.words.__getitem__, self._split(part))
        return b"".join(ids)

    def _split(self, part: str) -> list[str]:
        if self.plain and max(part) < BEYOND_LATIN:
            return [self.file.as_symbols(word) for word in self.file.words.findall(part.lower())]
        return self.file.split(part)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, text.split(" "))), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The labels joined by spaces, which is how a file without a decoder is decoded."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(content: str) -> WordCodec:
    return WordCodec(merge_file(content))


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every document and return digests of both.

    One row per input row: the id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text
    in UTF-8).  Null and empty texts have no tokens and decode to the empty text.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    content = read_shared(docs.sparkSession, tokenizer_path)

    def make() -> Callable[[str], tuple]:
        codec = _codec(content.value)

        def digests(text: str) -> tuple:
            ids = codec.encode(text)
            decoded = codec.decode(ids)
            return len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

        return digests

    return per_document(docs, id_col, text_col, "n_tokens bigint,ids_sha256 string,decoded_sha256 string", make)
