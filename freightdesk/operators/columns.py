"""Deriving expensive columns exactly once per row.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting each column's full expression into the predicate.  For
cheap columns that is what makes predicates reach the scan; for a column
built from array lambdas, a regex and a timestamp parse it means the work is
repeated for every reference in the filter and again in the projection.
Emitting the derived columns through a one-element generator fixes their
values: predicates on them stay above the generator, while predicates on the
pass-through columns are still pushed below it, down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], derived: dict[str, Column]) -> DataFrame:
    """``keep`` columns unchanged plus each ``derived`` column, evaluated once per row.

    Produces exactly one output row per input row (the generator input is a
    one-element array of a non-null struct).
    """
    fields = F.struct(*[expr.alias(name) for name, expr in derived.items()])
    return df.select(*keep, F.inline(F.array(fields)))
