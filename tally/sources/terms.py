"""Term lists that the rankings take as input.

A term list is a small table of named lists ``(set_name, position, term)``.  A
ranking takes the distinct non-null terms of one list; the empty string is
rejected because it can never be a whole space-separated token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.tables import join_side

# What a row takes in memory besides its term.
ROW_OVERHEAD = 40


def term_list(term_sets: DataFrame, set_name: str | None = "languages") -> DataFrame:
    """Distinct non-null terms of one named list (all lists when ``set_name`` is None)."""
    rows = term_sets if set_name is None else term_sets.where(F.col("set_name") == F.lit(set_name))
    return rows.where(F.col("term").isNotNull()).select("term").distinct()


def checked_terms(terms: DataFrame, allow_empty_list: bool = True) -> tuple[DataFrame, int]:
    """Validate a term list and choose how it joins.

    One small aggregate returns the number of terms and whether one is empty; an
    empty term raises ``ValueError``.  The list is broadcast only when its size is proven
    small, otherwise it joins by a shuffle that can split hot tokens.
    """
    stats = terms.agg(F.count("*").alias("n"), F.count_if(F.col("term") == F.lit("")).alias("n_empty")).first()
    n_terms, n_empty = int(stats["n"]), int(stats["n_empty"])
    if n_empty:
        raise ValueError("the term list holds an empty term, which no token can equal")
    if n_terms == 0 and not allow_empty_list:
        raise ValueError("the term list is empty")
    return join_side(terms, F.octet_length("term") + F.lit(ROW_OVERHEAD)), n_terms
