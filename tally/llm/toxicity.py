"""Scoring the toxicity of documents by a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of words, that
occur in many different contexts of toxic documents and hardly anywhere else.  A word of
a text is compared with all terms at once by running Levenshtein automata along the tree
of terms.  Each hit is then judged by the words around it: terms inside quotation marks
or after a word of reporting count apart from terms used as abuse.  A logistic
regression over these counts gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.labelled import labelled_sample
from tally.llm.memo import Memo
from tally.llm.rows import per_document, small_batches

#: About how many labelled documents the lexicon and the weights are learned from at most.
SAMPLE_ROWS = 5_000
#: Lengths of the word beginnings that can become terms.
STEMS = (5, 6)
#: Terms of at least this length are also found with one letter added, missing or replaced, or two neighbours swapped.
FUZZY_LENGTH = 5
#: Words on each side that tell how a term is used.
WINDOW = 4
MARKS = ".,;:!?()[]{}<>*_~-\"'`“”„«»‘’…|&%$#"
QUOTES = frozenset("\"“”„«»")
REPORTING = frozenset(
    "said says wrote called calling word term quote quoted quoting insult slur "
    "dit écrit mot terme citation sagte schrieb wort begriff zitat dijo escribió palabra término cita".split()
)
FEATURES = 6


@dataclass(frozen=True)
class Lexicon:
    """Whole words and word beginnings that mark toxic texts."""

    words: tuple[str, ...]
    stems: tuple[str, ...]


class TermAutomaton:
    """The tree of terms crossed with a Levenshtein automaton for each term.

    A state is a set of places in the tree with the edits still allowed there, and the
    letter that must follow if two neighbours were swapped on the way there.  States
    and their transitions are built when first needed and kept, so most words are
    rejected after two or three table lookups.
    """

    EXACT, MISSPELLED = 2, 1

    def __init__(self, lexicon: Lexicon, fuzzy_length: int = FUZZY_LENGTH):
        self.children: list[dict[str, int]] = [{}, {}]
        self.ends: set[int] = set()
        self.near_ends: set[int] = set()
        self.stem_ends: set[int] = set()
        for word in lexicon.words:
            # Every term hangs from place 0, where no edit is allowed; long ones also from place 1.
            self.ends.add(self._add(0, word))
            if len(word) >= fuzzy_length:
                self.near_ends.add(self._add(1, word))
        for stem in lexicon.stems:
            self.stem_ends.add(self._add(0, stem))
        self.start = self._close({(0, 0, ""), (1, 1, "")})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _add(self, node: int, term: str) -> int:
        for char in term:
            if char not in self.children[node]:
                self.children[node][char] = len(self.children)
                self.children.append({})
            node = self.children[node][char]
        return node

    def _close(self, places: Iterable[tuple[int, int, str]]) -> frozenset:
        """Add the places reached by leaving out a letter of the term."""
        closed = set(places)
        for node, edits, awaited in list(closed):
            if edits and not awaited:
                closed |= {(child, edits - 1, "") for child in self.children[node].values()}
        return frozenset(closed)

    def _step(self, state: frozenset, char: str) -> frozenset:
        places = set()
        for node, edits, awaited in state:
            if awaited:
                if char == awaited:
                    places.add((node, edits, ""))
                continue
            children = self.children[node]
            if char in children:
                places.add((children[char], edits, ""))
            if edits:
                places.add((node, edits - 1, ""))
                for skipped, child in children.items():
                    places.add((child, edits - 1, ""))
                    if char in self.children[child]:
                        places.add((self.children[child][char], edits - 1, skipped))
        return self._close(places)

    def match(self, word: str) -> int:
        """``EXACT`` for a term or a word that begins with a stem, ``MISSPELLED`` within one edit, else 0."""
        state = self.start
        for char in word:
            known = self.steps.get((state, char))
            if known is None:
                known = self.steps[state, char] = self._step(state, char)
            if not known:
                return 0
            if not self.stem_ends.isdisjoint(node for node, *_ in known):
                return self.EXACT
            state = known
        reached = {node for node, _, awaited in state if not awaited}
        if not self.ends.isdisjoint(reached):
            return self.EXACT
        return 0 if self.near_ends.isdisjoint(reached) else self.MISSPELLED


def term_features(automaton: TermAutomaton, misspell: bool = False) -> Callable[[str], list[float]]:
    """A function that counts how a text uses the terms of a lexicon.

    It returns, each as ``log(1 + n)``: terms used as abuse, misspelled terms used as
    abuse, terms quoted or reported, abusive terms close to another one, abusive terms
    for every hundred words, and whether there is any.  With ``misspell`` it counts as if
    all long terms in the text were misspelled.
    """

    def kind_of(word: str) -> int:
        bare = word.lower().strip(MARKS)
        kind = automaton.match(bare)
        return TermAutomaton.MISSPELLED if misspell and kind and len(bare) >= FUZZY_LENGTH else kind

    matches = Memo(kind_of)

    def is_quoted(words: list[str], at: int) -> bool:
        if any(mark in words[at] for mark in QUOTES):
            return True
        before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
        opened = any(word[0] in QUOTES for word in before)
        closed = any(word.rstrip(".,;:!?")[-1:] in QUOTES for word in after)
        return opened and closed or any(word.lower().strip(MARKS) in REPORTING for word in before)

    def count(text: str) -> list[float]:
        words = text.split()
        kinds = list(map(matches.__getitem__, words))
        if not any(kinds):
            return [0.0] * FEATURES
        hits = [at for at, kind in enumerate(kinds) if kind]
        quoted = {at for at in hits if is_quoted(words, at)}
        abuse = [at for at in hits if at not in quoted]
        exact = sum(kinds[at] == TermAutomaton.EXACT for at in abuse)
        close = sum(b - a <= WINDOW for a, b in zip(abuse, abuse[1:]))
        counts = (exact, len(abuse) - exact, len(quoted), close, 100 * exact / len(words), 3 * bool(exact))
        return [math.log1p(n) for n in counts]

    return count


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Find terms in ``sample`` (``text``, ``label``) by a likelihood-ratio test.

    A word is counted once for each different pair of neighbours it has, so copies of one
    document do not make its words look typical.  The bound of the test grows with the
    number of words tried, so chance finds stay out.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}']+"), lambda word: word != "")
    split = sample.select("label", words.alias("words"))
    places = split.select("label", F.posexplode("words").alias("at", "word"), "words").select(
        "label", "word", F.xxhash64(F.get("words", F.col("at") - 1), "word", F.get("words", F.col("at") + 1)).alias("context")
    )
    forms = F.array(
        F.struct(F.lit(False).alias("stem"), F.col("word").alias("term")),
        *(F.struct((F.length("word") > n).alias("stem"), F.substring("word", 1, n).alias("term")) for n in STEMS),
    )
    terms = places.distinct().select("label", F.explode(F.array_distinct(forms)).alias("form")).select("label", "form.*")
    counts = terms.where("length(term) >= 3").groupBy("stem", "term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    totals = counts.where("not stem").agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    n_toxic, n_clean, n_terms = (float(x or 0) for x in totals)
    if not n_toxic or not n_clean:
        return Lexicon((), ())
    share = n_toxic / (n_toxic + n_clean)
    n = F.col("toxic") + F.col("clean")
    seen = F.col("toxic") / n
    gain = 2 * (
        F.col("toxic") * F.log(seen / share)
        + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - seen) / (1 - share))).otherwise(0.0)
    )
    found = counts.where(F.col("toxic") > 0).where((seen >= 0.9) & (gain >= 2 * math.log(n_terms) + 4)).collect()
    stems = {row["term"] for row in found if row["stem"]}
    words = {row["term"] for row in found if not row["stem"]}
    # A stem that only stands for one term adds nothing but false finds.
    stems = {stem for stem in stems if sum(word.startswith(stem) for word in words) != 1}
    return Lexicon(tuple(sorted(words)), tuple(sorted(stems)))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the weights of its use in a text."""

    lexicon: Lexicon
    weights: tuple[float, ...]
    intercept: float

    def scorer(self) -> Callable[[str], float]:
        count = term_features(TermAutomaton(self.lexicon))

        def score(text: str) -> float:
            z = self.intercept + sum(w * x for w, x in zip(self.weights, count(text), strict=True))
            return 1 / (1 + math.exp(-max(-500.0, z)))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 1 for toxic) to score the texts of ``docs``.

    Without toxic or without clean examples the model gives every text their share.
    """
    sample = labelled_sample(docs, labels, sample_rows).persist()
    try:
        seen = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
        lexicon = learn_lexicon(sample)
        if len(seen) < 2 or not (lexicon.words or lexicon.stems):
            share = (seen.get(1.0, 0) + 0.5) / (sum(seen.values()) + 1)
            return ToxicityModel(lexicon, (0.0,) * FEATURES, math.log(share / (1 - share)))

        def make() -> Callable[[str], tuple]:
            automaton = TermAutomaton(lexicon)
            as_written, misspelled = term_features(automaton), term_features(automaton, misspell=True)
            return lambda text: (as_written(text), misspelled(text))

        # Misspelled terms are too rare in most samples to learn their weight from them as they are.
        counted = per_document(sample, "label", "text", "written array<double>, misspelled array<double>", make)
        vectors = counted.select("label", F.explode(F.array("written", "misspelled")).alias("counts")).select(
            "label", array_to_vector("counts").alias("features")
        )
        fitted = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50, standardization=False).fit(vectors)
        return ToxicityModel(lexicon, tuple(map(float, fitted.coefficients)), float(fitted.intercept))
    finally:
        sample.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, from 0 to 1, higher for toxic texts.

    Null and empty texts hold no terms and get the score of a text without any.
    """

    def make() -> Callable[[str], tuple]:
        score = model.scorer()
        return lambda text: (score(text),)

    return per_document(docs, id_col, text_col, "score double", make)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in small_batches(batches):
            yield batch.filter(pa.array([score(text or "") < threshold for text in batch.column(at).to_pylist()]))

    return docs.mapInArrow(run, docs.schema)
