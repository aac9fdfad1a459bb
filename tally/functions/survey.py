"""Column expressions for the time-use survey's wide respondent table.

Activity columns hold minutes per day and are named ``t`` + two-digit major
category + two-digit subcategory + two-digit detail (``t010101`` is sleeping).
Columns are grouped into three families by name prefix; a column belongs to the
family of its longest matching prefix, so ``t1805`` (travel for work) goes to work
while other ``t18`` travel goes to other activities.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name prefixes of each activity family (the survey's published grouping).
PRIMARY_NEEDS_PREFIXES = ("t01", "t03", "t11", "t1801", "t1803")
WORK_PREFIXES = ("t05", "t1805")
OTHER_PREFIXES = ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18")

FAMILY_PREFIXES: dict[str, tuple[str, ...]] = {
    "primaryNeeds": PRIMARY_NEEDS_PREFIXES,
    "work": WORK_PREFIXES,
    "other": OTHER_PREFIXES,
}
FAMILIES = tuple(FAMILY_PREFIXES)

# Labels of the three report keys.
WORKING, NOT_WORKING = "working", "not working"
MALE, FEMALE = "male", "female"
YOUNG, ACTIVE, ELDER = "young", "active", "elder"
LABEL_COLUMNS = ("working", "sex", "age")

ACTIVITY_COLUMN = re.compile(r"t[0-9]{6}")


def family_of(name: str, families: dict[str, tuple[str, ...]] = FAMILY_PREFIXES) -> str | None:
    """Family of a column name by its longest matching case-sensitive prefix, or None."""
    best, best_len = None, -1
    for family, prefixes in families.items():
        for prefix in prefixes:
            if name.startswith(prefix) and len(prefix) > best_len:
                best, best_len = family, len(prefix)
    return best


def classify_columns(
    columns: list[str], families: dict[str, tuple[str, ...]] = FAMILY_PREFIXES
) -> dict[str, list[str]]:
    """Columns of each family, in table order.  An empty family is an error."""
    grouped: dict[str, list[str]] = {family: [] for family in families}
    for name in columns:
        family = family_of(name, families)
        if family is not None:
            grouped[family].append(name)
    empty = [family for family, names in grouped.items() if not names]
    if empty:
        raise ValueError(f"no column matches the prefixes of family {', '.join(empty)}")
    return grouped


def family_expr(name: Column, families: dict[str, tuple[str, ...]] = FAMILY_PREFIXES) -> Column:
    """Family of a column-name value by its longest matching prefix, or null (for name data)."""
    ranked = sorted(
        ((prefix, family) for family, prefixes in families.items() for prefix in prefixes),
        key=lambda pf: -len(pf[0]),
    )
    expr = None
    for prefix, family in ranked:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr


def activity_columns(columns: list[str]) -> list[str]:
    """Columns named ``t`` plus six digits, in table order."""
    return [name for name in columns if ACTIVITY_COLUMN.fullmatch(name)]


def balanced_sum(columns: list[Column]) -> Column:
    """Sum of many columns as a balanced tree of ``+``; null when any input is null.

    A left-deep chain over a thousand columns overflows the analyzer's stack; the
    tree keeps the expression depth logarithmic.
    """
    if not columns:
        raise ValueError("cannot sum an empty list of columns")
    level = list(columns)
    while len(level) > 1:
        paired = [level[i] + level[i + 1] for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]


def hours(names: list[str]) -> Column:
    """Daily hours of a family: its minute columns summed, divided by 60, unrounded."""
    return balanced_sum([F.col(n) for n in names]) / F.lit(60)


def working_label(telfs: Column) -> Column:
    """``working`` for labor force codes 1 and 2 (at work or absent), else ``not working``."""
    return F.when((telfs >= 1) & (telfs < 3), F.lit(WORKING)).otherwise(F.lit(NOT_WORKING))


def sex_label(tesex: Column) -> Column:
    return F.when(tesex == 1, F.lit(MALE)).otherwise(F.lit(FEMALE))


def age_label(teage: Column) -> Column:
    """``young`` for 15 to 22, ``active`` for 23 to 55, both inclusive, else ``elder``."""
    return (
        F.when((teage >= 15) & (teage <= 22), F.lit(YOUNG))
        .when((teage >= 23) & (teage <= 55), F.lit(ACTIVE))
        .otherwise(F.lit(ELDER))
    )


def in_labor_force(telfs: Column) -> Column:
    """Codes 1 to 4 and the ``-1`` not-given code; ``5`` (not in labor force), null and NaN fail."""
    return F.coalesce(telfs <= 4, F.lit(False))


def fields_array(names: list[str]) -> Column:
    """The named columns as an ``array<struct<name, value>>``, in the given order."""
    return F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])
