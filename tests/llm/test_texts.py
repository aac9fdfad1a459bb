"""Tokenizing, counting, writing and packing, against the tokenizers library and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm.merges import merge_file
from tally.llm.packing import COSTS, best_fit, pack, pack_documents
from tally.llm.token_counts import prefix_counts, token_counts, truncated
from tally.llm.token_files import TokenFile, read_documents, write_token_files
from tally.llm.word_codec import WordCodec, round_trip

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, id string, n_tokens string"

# Made up for the tests: odd white space, special tokens, repeated letters and combining accents.
ODD = [
    None, "", " ", "a", "  two  blanks ", "don't we'll", "aaaaaaaaa", "x<|endoftext|> y<|endoftext|>", "<|endofte",
    "tab\tand\n\n line ", "ÉCOLE école", "ΣΑΣ İ", "日本語 🎉", "12345 ½²", "\x1c a \x85b", "word " * 3000, "q" * 5000,
]


@cache
def content(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices("aabeth's  \n<|>ÉΣ1²-́", k=rng.randint(1, 25))) for _ in range(n)]


def odd_rows(spark):
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(ODD)], SCHEMA)


def test_automaton_encodes_and_decodes_like_the_library():
    library, codec = Tokenizer.from_str(content(WORDS)), WordCodec(merge_file(content(WORDS)))
    for text in [t or "" for t in ODD] + random_texts(2000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_like_the_library():
    library, codec = Tokenizer.from_str(content(WORDS)), WordCodec(merge_file(content(WORDS)))
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000 and not 0x20000 <= i < 0xE0000 and i < 0xF0000]
    texts = [f"A{c}b {c}{c}" for c in characters]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert codec.encode(text).tolist() == want.ids, hex(ord(text[1]))


def test_digests_of_documents(spark):
    library, want = Tokenizer.from_str(content(WORDS)), []
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        want.append((i, len(ids), *digests))
    assert [tuple(r) for r in round_trip(odd_rows(spark), WORDS).orderBy("doc_id").collect()] == want
    assert round_trip(odd_rows(spark).limit(0), WORDS).count() == 0


def test_counts_at_every_prefix():
    library, counts = Tokenizer.from_str(content(BYTES)), prefix_counts(content(BYTES))
    for text in [t for t in ODD if t and len(t) < 100] + random_texts(500):
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counts.at_every_prefix(text) == want
        assert counts.count(text) == want[-1]
        assert counts.fit(text, 4) == max(i for i, n in enumerate(want) if n <= 4)


def test_documents_with_odd_texts(spark):
    docs, library = odd_rows(spark), Tokenizer.from_str(content(BYTES))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    rows = token_counts(docs, BYTES, 512).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == want
    assert all(r.over_limit == (r.n_tokens > 512) and r.n_bytes == len((ODD[r.doc_id] or "").encode()) for r in rows)
    assert max(len(r.text) for r in truncated(docs, BYTES, 10).collect()) <= max(map(len, filter(None, ODD)))
    assert token_counts(docs.limit(0), BYTES).count() == 0


def test_token_files_round_trip(spark, out_dir):
    docs, library = odd_rows(spark), Tokenizer.from_str(content(BYTES))
    files = write_token_files(docs, BYTES, out_dir, length=64, rows=4)
    start, want = 0, []
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = read_documents(files, "crc bigint", lambda ids: (zlib.crc32(ids.astype("<u4")),)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want
    for row in files.collect():
        file = TokenFile(row.path)
        flat = np.concatenate(list(file.flat()))
        assert all(np.array_equal(file.sequence(i), flat[i * 64:i * 64 + 64]) for i in range(len(file)))
        assert sum(int(file.mask(i).sum()) for i in range(len(file))) == row.n_tokens
    assert read_documents(write_token_files(docs.limit(0), BYTES, out_dir), "n bigint", lambda ids: (1,)).count() == 0


def test_best_fit_opens_the_cheapest_length_and_shrinks():
    bins, offsets, lengths = best_fit(np.array([5, 9, 1, 3]), {4: 4.0, 10: 9.0})
    assert lengths.tolist() == [10, 10]
    assert bins.tolist() == [1, 0, 0, 1]
    assert offsets.tolist() == [0, 0, 9, 5]
    assert best_fit(np.array([2]), {4: 4.0, 10: 9.0})[2].tolist() == [4]


def test_packing_keeps_every_token_once(spark):
    sizes = [0, None, 1, 512, 513, 8192, 8193, 20000, *random.Random(1).choices(range(3000), k=500)]
    packed = pack(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")).toPandas()
    by_doc = packed.groupby("doc_id").n_tokens.sum()
    assert by_doc.tolist() == [n or 0 for n in sizes]
    for _, rows in packed.sort_values(["start", "n_tokens"]).groupby("sequence_id"):
        assert rows.n_tokens.sum() <= rows.sequence_length.iloc[0]
        assert rows.start.tolist() == (rows.n_tokens.cumsum() - rows.n_tokens).tolist()
    assert packed.n_tokens.sum() / packed.drop_duplicates("sequence_id").sequence_length.sum() > 0.95


def test_packing_opens_longer_sequences_where_they_fill_better():
    _, _, lengths = best_fit(np.full(20_000, 300), COSTS)
    assert sum(COSTS[n] for n in lengths.tolist()) / (20_000 * 300) < 1.2


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoding_of_words_agrees_with_the_walk_over_prefixes(path):
    automaton = merge_file(content(path)).automaton
    for word in ("hello", "aaaaaaa", "internationalization", "zzzxq"):
        assert len(automaton.encode(word)) == automaton.prefix_counts(word)[-1]


def test_packed_documents_leave_room_for_their_end(spark):
    library = Tokenizer.from_str(content(BYTES))
    packed = pack_documents(odd_rows(spark), BYTES).groupBy("doc_id").sum("n_tokens").collect()
    assert {i: n for i, n in packed} == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(ODD)}
    assert pack_documents(odd_rows(spark).limit(0), BYTES).count() == 0
