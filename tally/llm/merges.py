"""A deterministic automaton over byte-pair merges.

Byte-pair encoding applies merges in order of rank.  The automaton reads tokens and
accepts exactly the sequences that encoding can produce.  It starts as a single state
that allows any byte after any other.  Each merge ``(u, v)`` adds one gadget:

* a new token ``w = uv`` may follow whatever ``u`` could follow so far,
* after ``w`` comes whatever could follow ``v`` so far,
* ``v`` may no longer follow ``u`` directly.

The state after a token is therefore the token itself, and a gadget is stored as three
table entries: the two tokens it copies its arcs from and the arc it removes.  An arc is
resolved by following these copies back in time, and is then kept in the table of arcs.

Every prefix of an accepted sequence is accepted, so at each position of a word exactly
one token of the encoding ends.  One pass from left to right finds it, and with it the
encoding and the number of tokens of every prefix.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import regex
from tokenizers import Tokenizer

MAX_ARCS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes take the
    characters from U+0100 on in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    kept = set(printable)
    return [chr(b) if b in kept else chr(next(others)) for b in range(256)]


class MergeAutomaton:
    """The compiled merges of one tokenizer file."""

    INNER, FINAL = "inner", "final"

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int], word_end: str = ""):
        self.labels = {i: label for label, i in ids.items()}
        self.removed: dict[tuple[int, int], int] = {}
        self.made_at: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (u, v) in enumerate(merges):
            left, right, token = ids[u], ids[v], ids[u + v]
            self.removed.setdefault((left, right), rank)
            if token not in self.made_at:
                self.made_at[token], self.halves[token] = rank, (left, right)
        self.spelling = self._spelling(ids, word_end)
        self.arcs: dict[int, dict[int, bool]] = {}
        self.n_arcs = 0

    def _spelling(self, ids: dict[str, int], word_end: str) -> dict:
        """The labels as a tree of characters; a leaf entry tells which token ends there."""
        root: dict = {}
        for label, token in ids.items():
            final = bool(word_end) and label.endswith(word_end)
            node = root
            for char in label.removesuffix(word_end) if final else label:
                node = node.setdefault(char, {})
            if final or not word_end:
                node[self.FINAL] = token
            if not final:
                node[self.INNER] = token
        return root

    def follows(self, x: int, y: int) -> bool:
        """Whether token ``y`` may come directly after token ``x``."""
        removed, made_at, halves = self.removed, self.made_at, self.halves
        before = len(removed) + 1
        while True:
            if removed.get((x, y), before) < before:
                return False
            x_at, y_at = made_at.get(x, -1), made_at.get(y, -1)
            if x_at < 0 and y_at < 0:
                return True
            if y_at > x_at:
                # The merge that made y works from left to right, so an equal pair one
                # token earlier would have taken y's first half.
                before, y = min(before, y_at + 1), halves[y][0]
            else:
                before, x = min(before, x_at), halves[x][1]

    def _arcs_from(self, state: int) -> dict[int, bool]:
        if self.n_arcs >= MAX_ARCS:
            self.arcs.clear()
            self.n_arcs = 0
        return self.arcs.setdefault(state, {})

    def walk(self, word: str) -> tuple[list[int], list[int]]:
        """For every prefix of a word of byte symbols: the last token and where it starts.

        Entry 0 stands for the empty prefix.  The last entry is for the whole word,
        whose final token carries the end-of-word mark where the vocabulary has one.
        """
        n = len(word)
        last, start = [-1] * (n + 1), [0] * (n + 1)
        root, kind = self.spelling, self.INNER
        for i in range(n):
            state, node = last[i], root
            arcs = self.arcs.get(state) or self._arcs_from(state)
            for j in range(i + 1, n + 1):
                node = node.get(word[j - 1])
                if node is None:
                    break
                if last[j] < 0:
                    token = node.get(kind if j < n else self.FINAL)
                    if token is not None:
                        allowed = arcs.get(token)
                        if allowed is None:
                            allowed = arcs[token] = i == 0 or self.follows(state, token)
                            self.n_arcs += 1
                        if allowed:
                            last[j], start[j] = token, i
        return last, start

    def encode(self, word: str) -> list[int]:
        """The encoding of a word, found by trying the longest labels first.

        Only one token of the encoding can end at each position, so a position that led
        nowhere is never tried again.
        """
        n, root, inner = len(word), self.spelling, self.INNER
        path, ends = [], [0]
        at, state, dead = 0, -1, set()
        while at < n:
            node, found = root, []
            for j in range(at, n - 1):
                node = node.get(word[j])
                if node is None:
                    break
                if inner in node:
                    found.append((j + 1, node[inner]))
            else:
                node = node.get(word[n - 1])
                if node is not None and self.FINAL in node:
                    found.append((n, node[self.FINAL]))
            arcs = self.arcs.get(state) or self._arcs_from(state)
            for j, token in reversed(found):
                allowed = arcs.get(token)
                if allowed is None:
                    allowed = arcs[token] = state < 0 or self.follows(state, token)
                    self.n_arcs += 1
                if allowed and j not in dead:
                    path.append(token)
                    ends.append(j)
                    at, state = j, token
                    break
            else:
                if not path:
                    return []
                dead.add(at)
                path.pop()
                ends.pop()
                at, state = ends[-1], path[-1] if path else -1
        return path

    def prefix_counts(self, word: str) -> list[int]:
        """Number of tokens of every prefix, the empty one first."""
        last, start = self.walk(word)
        counts = [0] * (len(word) + 1)
        for j in range(1, len(word) + 1):
            counts[j] = counts[start[j]] + 1
        return counts


class MergeFile:
    """What a tokenizer file says: merges, ids, special tokens and the pattern that splits words."""

    #: The pattern of byte-level tokenizers that do not state one themselves.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.compiled_from = pairs, model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_at = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        self.symbols = byte_symbols()
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [spec.get("pre_tokenizer") or {}]
        stated = [s["pattern"]["Regex"] for s in steps if s.get("type") == "Split"]
        self.words = regex.compile(stated[0] if stated else self.WORDS)
        self.normalizer = spec.get("normalizer")
        bare = {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.rules = json.dumps(spec | bare)

    @cached_property
    def automaton(self) -> MergeAutomaton:
        """The merges, compiled when first asked for."""
        return MergeAutomaton(*self.compiled_from)

    @cached_property
    def splitter(self) -> Tokenizer:
        """The library's own normalizing and splitting of words, without a model."""
        return Tokenizer.from_str(self.rules)

    def split(self, text: str) -> list[str]:
        """The words of a text in byte symbols, by the Unicode tables that the library holds."""
        normalizer = self.splitter.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(normal)]

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens, which are parts of their own."""
        if self.special_at is None or "<" not in text:
            return [text] if text else []
        return [part for part in self.special_at.split(text) if part]

    def as_symbols(self, word: str) -> str:
        if word.isascii():
            if word.isalpha():
                return word
            if word[:1] == " " and word[1:].isalpha():
                return self.symbols[0x20] + word[1:]
        return "".join([self.symbols[b] for b in word.encode("utf-8", "surrogatepass")])


@lru_cache(maxsize=4)
def merge_file(content: str) -> MergeFile:
    return MergeFile(content)
