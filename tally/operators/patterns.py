"""Activities that people do on the same day."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import survey as sv


def activity_patterns(respondents: DataFrame, support: float = 0.1) -> DataFrame:
    """Sets of two or more activities that at least the share ``support`` of all rows do together.

    Returns ``activities`` (column names, ascending), ``n_rows`` that do all of them, and
    ``lift``: how many times more often that is than if the activities were independent.
    Sets grow from frequent ones only (frequent-pattern growth), so rare combinations are
    never counted.  A row does an activity on which it spent more than no time.
    """
    names = sorted(sv.activity_columns(respondents.columns))
    done = F.array_compact(F.array(*[F.when((F.col(n) > 0) & ~F.isnan(n), F.lit(n)) for n in names]))
    days = respondents.select(done.alias("items"))
    n_rows = days.count()
    result = "activities array<string>, n_rows bigint, lift double"
    # Half a row less than the smallest whole number that is enough, so rounding can't shift it.
    least = max(1, ceil(Fraction(str(support)) * n_rows)) - 0.5
    if n_rows <= least:
        return respondents.sparkSession.createDataFrame([], result)
    found = FPGrowth(itemsCol="items", minSupport=least / n_rows).fit(days).freqItemsets
    # At most one row per activity column.
    single = found.where(F.size("items") == 1).select(F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], "freq")))).first()[0]
    shares = F.create_map(*[F.lit(x) for name, n in (single or {"": 1}).items() for x in (name, n / n_rows)])
    expected = F.aggregate("items", F.lit(float(n_rows)), lambda total, name: total * shares[name])
    return found.where(F.size("items") > 1).select(
        F.array_sort("items").alias("activities"), F.col("freq").alias("n_rows"), (F.col("freq") / expected).alias("lift")
    )
