"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` = ``value``, evaluated exactly once per row.

    Catalyst pushes filters below projections by substituting the projected
    expression into the predicate, so a filter on fields of an expensive
    value (a JSON parse, say) would re-evaluate it once per reference.
    Producing the value through a one-element ``explode`` (a Generate node)
    keeps it computed once; the row count is unchanged.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
