"""Aggregate-then-name: additive parts per code, names attached to the small result.

A report grouped by (code, name) gives the same numbers whether the names are joined
onto every flight first or onto the per-code totals afterwards, as long as the totals
are additive (counts and sums) and are summed again per (code, name) after the join:
a code listed k times in a lookup still yields k groups with the same totals. Joining
after the partial aggregation moves the lookup join from billions of flight rows to a
few thousand group rows, and the second aggregation reuses the first one's hash
partitioning, so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.operators.enrich import attach_name

# One name to attach: (key column, lookup table, name column).
NameSpec = tuple[str, DataFrame, str]


def named_parts(
    df: DataFrame,
    keys: Sequence[str],
    parts: dict[str, Column],
    names: Sequence[NameSpec] = (),
) -> DataFrame:
    """Aggregates ``parts`` per ``keys``, attaches ``names`` and sums the parts per keys and names.

    Every part must be additive (a count or a sum). Columns of ``df`` that are already
    names can simply be listed in ``keys`` with no ``names``.
    """
    partial = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in parts.items()])
    if not names:
        return partial
    for key, lookup, name in names:
        partial = attach_name(partial, lookup, key, name)
    group = list(keys) + [name for _, _, name in names]
    return partial.groupBy(*group).agg(*[F.sum(n).alias(n) for n in parts])


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows that are equal in ``keys`` in the same task, where they can be grouped without another shuffle.

    For keys that seldom repeat. Grouping by them straight away first condenses each task's input, which gains
    little and holds all of it in memory; after this, a task holds only its share of the keys. Leave out
    columns of doubles: Spark makes zeros and NaNs alike before it groups by them, which takes a shuffle of its own.
    """
    return df.repartition(*keys)
