"""Assigning values to ranges given by sorted cut points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(value: Column, cuts: list[float], lo: int = 0, hi: int | None = None) -> Column:
    """Number of ``cuts`` (sorted ascending) at or below ``value``, built as a
    balanced tree of comparisons: about log2(len(cuts)) tests per row, exact for
    integers, and no lambda (which Spark's constraint inference can mis-bind
    when the result later takes part in a join). NULL values go to bucket 0."""
    hi = len(cuts) if hi is None else hi
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(value >= F.lit(cuts[mid - 1]), bucket_index(value, cuts, mid, hi)) \
        .otherwise(bucket_index(value, cuts, lo, mid - 1))


def find_bucket(value: Column, cuts: list) -> Column:
    """Number of ``cuts`` (sorted ascending) at or below ``value``, by binary search.

    The cut points stay one array, so the generated code has the same size for
    any number of them. NULL values go to bucket 0.
    """
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    if not cuts:
        return F.lit(0)
    bounds = F.array(*[F.lit(c) for c in cuts])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda low, step: F.when(F.get(bounds, low + step - 1) <= value, low + step).otherwise(low))
