"""Packing under several limits: every token once, no limit broken, little room left."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm.example_packing import Limits, pack_examples, sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sizes(n: int, longest: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    rng = random.Random(seed)
    tokens = np.array([rng.randint(0, longest) for _ in range(n)])
    return tokens, np.array([rng.randint(0, size) for size in tokens.tolist()])


@pytest.mark.parametrize("cut", [True, False])
@pytest.mark.parametrize("limits", [Limits(64, 5, 30), Limits(64, 200, 64), Limits(50, 3, 7)])
def test_every_token_once_and_no_limit_broken(limits, cut):
    tokens, loss = sizes(400, 150)
    seen = [np.zeros(size, int) for size in tokens]
    for pieces in sequences(tokens, loss, limits, cut):
        length = sum(end - start for _, start, end in pieces)
        assert 0 < length <= limits.tokens and len(pieces) <= limits.examples
        assert sum(max(0, end - max(start, tokens[i] - loss[i])) for i, start, end in pieces) <= limits.loss_tokens
        assert not cut or length == limits.tokens or length & (length - 1) == 0
        for i, start, end in pieces:
            seen[i][start:end] += 1
    assert all((times == 1).all() for times in seen)


def test_whole_examples_stay_whole():
    tokens, loss = sizes(300, 60)
    pieces = [piece for sequence in sequences(tokens, loss, Limits(64, 8, 60), cut=False) for piece in sequence]
    assert sorted(pieces) == [(i, 0, size) for i, size in enumerate(tokens.tolist()) if size]


def fewest(items: list[tuple[int, int]], limits: Limits) -> int:
    """The fewest sequences that hold all items, by trying every way to fill the first one."""
    if not items:
        return 0
    first, rest = items[0], items[1:]
    best = len(items)
    for n in range(min(len(rest), limits.examples - 1) + 1):
        for others in combinations(range(len(rest)), n):
            chosen = [first, *(rest[i] for i in others)]
            if sum(t for t, _ in chosen) <= limits.tokens and sum(m for _, m in chosen) <= limits.loss_tokens:
                best = min(best, 1 + fewest([x for i, x in enumerate(rest) if i not in others], limits))
    return best


def test_close_to_the_best_packing_of_small_cases():
    limits, used, least = Limits(10, 3, 6), 0, 0
    for seed in range(40):
        tokens, loss = sizes(7, 9, seed)
        tokens, loss = tokens + 1, np.minimum(loss, 6)
        used += len(list(sequences(tokens, loss, limits, cut=False)))
        least += fewest(list(zip(tokens.tolist(), loss.tolist(), strict=True)), limits)
    assert least <= used <= 1.1 * least


def test_examples_with_prompts_and_odd_texts(spark):
    library = Tokenizer.from_file(TOKENIZER)
    # Made up for the test: questions and answers, some of them missing.
    rows = [
        (1, "What is two plus two?", "Four.", "x"), (2, None, None, "x"), (3, "", "a b c " * 2000, "x"), (4, "Why?", "", "x"),
        (5, "Tell me all. " * 300, "No.", "x"), (5, "Tell me all. " * 300, "No.", "x"),
    ]
    docs = spark.createDataFrame(rows, "key long, question string, answer string, ids string").coalesce(1)
    packed = pack_examples(docs, TOKENIZER, Limits(512, 4, 500), id_col="key", text_col="answer", prompt_col="question").toPandas()

    def ids(text: str | None) -> list[int]:
        return library.encode(text or "", add_special_tokens=False).ids

    got = {}
    for key, pieces in packed.sort_values("start").groupby("key"):
        got[key] = [i for piece in pieces.ids for i in np.frombuffer(piece, "<u4").tolist()]
        if key != 5:
            assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
    want = {key: [*ids(question), *ids(answer), 1] for key, question, answer, _ in rows}
    assert all(sorted(got[key]) == sorted(want[key] * (2 if key == 5 else 1)) for key in want)
    assert all(got[key] == want[key] for key in (1, 2, 3, 4))
    assert packed.n_loss.sum() == sum(len(ids(answer)) + 1 for _, _, answer, _ in rows)
    placed = packed.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 512
    assert pack_examples(docs.limit(0), TOKENIZER, id_col="key", text_col="answer").count() == 0
