"""Evaluate expensive expressions once per row.

Catalyst pushes a filter below the projection that defines its columns and
substitutes the definitions.  For cheap columns that is the right call; for
a column derived from a parsed JSON document it would parse the document
again for every reference in the filter.  Producing such columns from a
one-element ``inline`` generator keeps them computed once: filters on a
generator's output cannot move below it, and the generator itself adds no
shuffle or copy of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``df.select(*keep, *exprs)`` with ``exprs`` evaluated exactly once per row."""
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))
