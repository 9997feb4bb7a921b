"""Exact order statistics and percentiles without sorting.

Spark's exact ``percentile`` merges every distinct value into one task. Here each wanted rank
has a range of values that holds it. A pass over the data counts the values in equal parts of
each range, and the part that holds the rank becomes the next range, until all values in it are
equal. Only the counts reach the driver, ``PARTS`` rows for each rank and pass at most, however
many values tie.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 512


def _part(low: float, high: float) -> Column:
    """The number of the equal part of a range in which x lies; the ends lie in different ones."""
    width = high / 2 - low / 2  # halves, as the whole may overflow
    if not width:
        return (F.col("x") > low).cast("long")
    return F.floor((F.col("x") / 2 - low / 2) / width * (PARTS - 1))


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list[float]:
    """The values at the given places (from 0) of the ascending order of a numeric column without nulls."""
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    low, high = vals.agg(F.min("x"), F.max("x")).first()
    found: dict[int, float] = {}
    held = {rank: (low, high, 0) for rank in set(ranks)}  # smallest and largest value, and how many lie below
    while held:
        for rank, (low, high, _) in list(held.items()):
            if low == high:
                found[rank] = held.pop(rank)[0]
        spans = sorted({span for span in held.values()})
        if not spans:
            break
        parts = F.array(*[
            F.when(F.col("x").between(low, high), F.struct(F.lit(k).alias("span"), _part(low, high).alias("part")))
            for k, (low, high, _) in enumerate(spans)
        ])
        counts = (
            vals.select("x", F.explode(F.array_compact(parts)).alias("p"))
            .groupBy("p.span", "p.part").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
            .collect()
        )
        for rank, span in list(held.items()):
            below = span[2]
            for row in sorted((r for r in counts if r["span"] == spans.index(span)), key=lambda r: r["low"]):
                if below + row["n"] > rank:
                    held[rank] = (row["low"], row["high"], below)
                    break
                below += row["n"]
    return [found[rank] for rank in ranks]


def exact_percentiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Linear-interpolation percentiles (as Spark's ``percentile``) of a numeric column."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    places = [(n - 1) * p for p in probs]
    ranks = [rank for place in places for rank in (math.floor(place), min(math.floor(place) + 1, n - 1))]
    values = values_at_ranks(df, column, ranks)
    return [low + (place - math.floor(place)) * (high - low) for place, low, high in zip(places, values[::2], values[1::2])]
