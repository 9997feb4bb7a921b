"""Near-duplicate documents by circulant MinHash, with exact confirmation.

A document is its set of word shingles. One permutation scatters the shingles; a second one,
shifted circularly by a further step for each coordinate, gives all coordinates of the
signature. Documents that agree on a band of coordinates may be near copies, and are brought
together in blocks of bounded size where the whole sets decide. Only links that join two parts
of a group leave a block, so large groups of copies cost no row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Hashes, hash_words, mix, shingles, slices, text_bytes
from strata.operators.graph import component_labels
from strata.session import checkpoint_root, ship_package

#: At a similarity of 0.8, two sets share no band with probability (1 - 0.8**6)**32, or 6 in 100,000.
BANDS, ROWS = 32, 6
#: Documents compared in one task, from each of two blocks.
BLOCK = 500
FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _permute(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers; odd factors keep it one-to-one."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(first)
    values = (values ^ (values >> np.uint32(13))) * np.uint32(second)
    return values ^ (values >> np.uint32(16))


def signatures(sets: Hashes) -> np.ndarray:
    """BANDS * ROWS coordinates for each unit that has shingles."""
    starts = sets.bounds[:-1][sets.counts() > 0]
    scattered = _permute((sets.values >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    out = np.empty((len(starts), BANDS * ROWS), np.uint32)
    for shift in range(BANDS * ROWS if len(starts) else 0):
        out[:, shift] = np.minimum.reduceat(_permute(scattered + np.uint32(shift), 0x85EBCA6B, 0xC2B2AE35), starts)
    return out


def _features(size: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shingles(hash_words(*text_bytes(batch.column("text"))), size, whole_if_short=True)
            full = found.counts() > 0
            rows = signatures(found).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
            for k in range(ROWS):
                keys = mix(keys ^ rows[:, :, k])
            sets = [np.unique(found.of(unit)) for unit in range(len(batch))]
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]), pa.int32()), pa.array(keys.ravel().view(np.int64))
            )
            with np.errstate(over="ignore"):
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (lambda s: s, mix)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return features


def joining_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    first = np.cumsum(holders) - holders
    part, links = np.arange(len(sets)), []
    for unit, own in enumerate(np.split(shingle, np.cumsum(sizes)[:-1])):
        shared = own[holders[own] > 1]
        counts = holders[shared]
        places = np.repeat(first[shared] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes[unit] + sizes - common))
        parts, members = np.unique(part[near], return_index=True)
        for other, member in zip(parts, near[members]):
            if other != part[unit]:
                links.append((int(ids[unit]), int(ids[member])))
                part[part == other] = part[unit]
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of (doc_id, text).

    Documents are linked where 100 * intersection >= percent * union of their sets of distinct
    ``size``-word shingles. A text with fewer words has its whole sequence as one shingle; one
    without words has none and is linked with nothing. ``component_id`` is the smallest doc_id
    reachable over links, and the document with that id is ``kept``. Rows that share a doc_id
    count as one document for linking; rows without one are linked with nothing and kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    features = docs.mapInArrow(_features(size), FEATURES).checkpoint()

    # Documents with equal sets are one class, named by its smallest doc_id.
    same = ["n_shingles", "set_a", "set_b"]
    identified = features.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = identified.groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")).checkpoint()

    # Whatever shares a band, directly or over others, forms a group; links exist only inside groups.
    keys = classes.select("rep", F.explode("bands").alias("band"))
    first = keys.groupBy("band").agg(F.min("rep").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = component_labels(keys.join(first, "band").select(F.col("rep").alias("a"), "b")).checkpoint()

    # Small groups share blocks; a large group is cut into blocks, and every two of them meet in a task.
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    shared = groups.count() // BLOCK + 1
    last = F.ceil(F.col("n") / BLOCK) - 1
    own = F.pmod(F.xxhash64("node"), last + 1)
    meetings = F.transform(F.sequence(F.lit(0), last), lambda k: _task(F.col("component"), F.least(k, own), F.greatest(k, own)))
    together = F.array(_task(F.lit(None), F.pmod(F.xxhash64("component"), F.lit(shared)), F.lit(0)))
    tasks = groups.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.explode(F.when(last == 0, together).otherwise(meetings)).alias("task")
    )

    def links(block: pd.DataFrame) -> pd.DataFrame:
        found = shingles(hash_words(*text_bytes(pa.array(block["text"], pa.string()))), size, whole_if_short=True)
        return pd.DataFrame(
            joining_links(block["doc_id"].to_numpy(), [np.unique(found.of(k)) for k in range(len(block))], percent), columns=["a", "b"]
        )

    linked = docs.where("text IS NOT NULL").join(tasks, "doc_id").groupBy("task").applyInPandas(links, "a long, b long")
    # A doc_id with several texts links their classes.
    members = identified.join(classes.select(*same, "rep"), same).select("doc_id", "rep").checkpoint()
    least = members.groupBy("doc_id").agg(F.min("rep").alias("least"))
    repeated = members.join(least, "doc_id").where("rep > least").select(F.col("rep").alias("a"), F.col("least").alias("b"))
    components = component_labels(linked.unionByName(repeated))

    found = least.join(components, F.col("least") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "least").alias("component_id")
    )
    return (
        features.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _task(group: Column, one: Column, other: Column) -> Column:
    """The key of the task in which two blocks of a group meet."""
    return F.struct(group.cast("long").alias("group"), one.cast("long").alias("one"), other.cast("long").alias("other"))
