"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every position of a text, the polynomial hash of the text before it
in two prime fields. From these arrays the hash of any span follows in constant time, so any
two spans are compared without reading them, and the longest common extension of two positions
is found by binary search. A fingerprint is the hash of the whole text and the smallest hashes
of its spans of ``WINDOW`` characters, which estimate how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.words import mix
from strata.session import ship_package

#: Two primes below 2**31, so that products fit 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
WINDOW, KEPT = 16, 64


class _Powers:
    """Powers of each base and of its inverse, extended when a longer text comes."""

    tables: dict[tuple[int, bool], np.ndarray] = {}

    @classmethod
    def upto(cls, field: int, inverse: bool, n: int) -> np.ndarray:
        prime = PRIMES[field]
        base = pow(BASES[field], -1, prime) if inverse else BASES[field]
        table = cls.tables.get((field, inverse), np.ones(1, np.uint64))
        while len(table) < n:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
        cls.tables[field, inverse] = table
        return table


class PrefixHashes:
    """Prefix hashes of a text's code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.prefixes = []
        for field, prime in enumerate(PRIMES):
            terms = points * _Powers.upto(field, False, self.length)[: self.length] % np.uint64(prime)
            self.prefixes.append(np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64) % np.uint64(prime)]))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 62-bit number for each span, equal for equal spans wherever they stand."""
        out = np.zeros(len(starts), np.uint64)
        for field, prefix in enumerate(self.prefixes):
            prime = np.uint64(PRIMES[field])
            found = (prefix[ends] + prime - prefix[starts]) * _Powers.upto(field, True, self.length + 1)[starts] % prime
            out = out << np.uint64(31) | found
        return out

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])


def common_extension(a: PrefixHashes, at: int, b: PrefixHashes, bt: int) -> int:
    """How many characters agree from position ``at`` of one text and ``bt`` of the other."""
    low, high = 0, min(a.length - at, b.length - bt)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(at, at + middle) == b.span(bt, bt + middle):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint_text(text: str | None) -> str:
    """Hexadecimal: 16 digits for the whole text, then 8 for each of its KEPT smallest span hashes.

    A text no longer than a window is one span. A null text is an empty one, which has no span.
    """
    hashes = PrefixHashes(text or "")
    n = hashes.length
    starts = np.arange(max(n - WINDOW, 0) + 1 if n else 0)
    spans = mix(hashes.spans(starts, np.minimum(starts + WINDOW, n))) >> np.uint64(32)
    least = np.unique(np.partition(spans, 4 * KEPT)[: 4 * KEPT]) if len(spans) > 4 * KEPT else np.unique(spans)
    if len(least) < KEPT:  # many spans repeat
        least = np.unique(spans)
    return f"{hashes.span(0, n):016x}" + "".join(f"{value:08x}" for value in least[:KEPT].tolist())


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; equal texts have equal ones."""

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_text(text.as_py()) for text in texts], pa.string())

    return F.arrow_udf(found, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """The part of two texts' spans that they share (0 to 1), estimated from their fingerprints.

    Of the smallest hashes in either, those in both give intersection / union; the result is
    twice the intersection over the sum of the sizes. Texts with equal fingerprints have 1.
    """
    one, other = (F.regexp_extract_all(F.substring(x, 17, 8 * KEPT), F.lit("(.{8})")) for x in (a, b))
    least = F.slice(F.array_sort(F.array_union(one, other)), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(least, one), other)) / F.greatest(F.size(least), F.lit(1))
    return F.when(a == b, 1.0).otherwise(2 * shared / (1 + shared))


def with_next(docs: DataFrame, compute: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
    """Applies ``compute`` to (doc_id, text) rows under a window in which the next row is the one
    with the next smaller doc_id; after the last comes the first.

    Rows that share a doc_id follow each other in falling order of their texts; those without
    one come last. A null text is an empty one. The order is cut into ranges, each of which also gets the row that follows
    its last one, so no task sees more than a range.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("_at", F.coalesce("doc_id", F.lit(-(2**63))))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("_at", [k / ranges for k in range(1, ranges)])).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("long")
    def range_of(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, at.to_numpy()))

    heads = docs.select("_at", range_of("_at").alias("r")).groupBy("r").agg(F.max("_at").alias("head")).orderBy("r").collect()
    # The largest doc_id of a range follows the last row of the range above it.
    after = {row["head"]: heads[(k + 1) % len(heads)]["r"] for k, row in enumerate(heads)}

    @F.arrow_udf("array<struct<r: long, extra: boolean>>")
    def ranges_of(at: pa.Array) -> pa.Array:
        rows = zip(at.to_pylist(), np.searchsorted(cuts, at.to_numpy()).tolist())
        return pa.array(
            [[{"r": r, "extra": False}] + [{"r": after.get(key), "extra": True}] * (key in after) for key, r in rows],
            pa.list_(pa.struct([("r", pa.int64()), ("extra", pa.bool_())])),
        )

    placed = docs.withColumn("_in", F.explode(ranges_of("_at"))).select("doc_id", "text", "_at", "_in.r", "_in.extra")
    order = W.partitionBy("r").orderBy("extra", F.desc("_at"), F.desc("text"))
    return compute(placed, order).where("NOT extra").drop("r", "extra", "_at")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last half is replaced by the start of
    the next document (see ``with_next``): doc_id, text, edited, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited copy and to the next document."""

    def compute(rows: DataFrame, order: WindowSpec) -> DataFrame:
        # The first fingerprint comes before the windows, so that the rows are shuffled once.
        rows = rows.withColumn("fingerprint", fingerprint(F.col("text")))
        rows = rows.withColumn("_text", F.lead("text").over(order)).withColumn("_next", F.lead("fingerprint").over(order))
        half = F.floor(F.length("text") / 2).cast("int")
        edited = F.concat(F.left("text", F.length("text") - half), F.left(F.coalesce("_text", F.lit("")), half))
        return (
            rows.where("NOT extra")
            .withColumn("edited", edited)
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.coalesce("_next", "fingerprint")))
            .drop("_text", "_next")
        )

    return with_next(docs, compute)
