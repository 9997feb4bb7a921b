"""Copies of benchmark items in documents, found by shared seeds and confirmed by alignment.

Every run of ``SEED`` words of an item is a seed, and each one brings together the documents and
the items that share it: in an edited copy any of them may be the only one left. A
Smith-Waterman alignment of the item with the passage around the seeds then scores the copy, so
passages with changed, missing or added words are found as well. Passages with too few of the
item's words to reach the least score are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Hashes, hash_words, shingles, slices, text_bytes
from strata.session import checkpoint_root, ship_package

SEED = 3
#: Size of the table, sent with the tasks, that tells which hashes can be seeds: 4 MB for any benchmark.
TABLE_BITS = 25
MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment of two word sequences: its score as a part of a full copy's, and
    the first and last place of the passage that it uses (end exclusive)."""
    n = len(passage)
    row, begin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best, span = 0, (0, 0)
    steps = np.arange(n + 1) * GAP
    for word in item:
        near = np.where(passage == word, MATCH, MISMATCH)
        diagonal, above = row[:-1] + near, row[1:] + GAP
        fresh = np.maximum(np.maximum(diagonal, above), 0)
        source = np.where(fresh == 0, np.arange(1, n + 1), np.where(diagonal >= above, begin[:-1], begin[1:]))
        # A run of gaps along the passage loses GAP a step: the best start of each is a running maximum.
        lifted = np.concatenate([[0], fresh]) - steps
        top = np.maximum.accumulate(lifted)
        origin = np.maximum.accumulate(np.where(lifted == top, np.arange(n + 1), 0))
        row = top + steps
        begin = np.concatenate([[0], source])[origin]
        if row.max() > best:
            best = int(row.max())
            last = int(row.argmax())
            span = int(begin[last]), last
    return best / (MATCH * max(len(item), 1)), *span


def reachable(item: np.ndarray, passage: np.ndarray) -> float:
    """No alignment scores higher: the best stretch of the passage if each word that the item has matches."""
    gains = np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP))
    sums = np.concatenate([[0], np.cumsum(gains)])
    return float((sums - np.minimum.accumulate(sums)).max()) / (MATCH * max(len(item), 1))


def _table(hashes: np.ndarray) -> np.ndarray:
    """A bit for each possible value of the hashes' first TABLE_BITS bits."""
    bits = np.zeros(1 << TABLE_BITS, bool)
    bits[hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)] = True
    return np.packbits(bits)


def _possible(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = values >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _seed_table(seeds: DataFrame) -> np.ndarray:
    """Filled from the distinct table places of the seeds, of which there are a bounded number."""
    places = seeds.select(F.shiftrightunsigned("seed", 64 - TABLE_BITS).alias("place")).distinct().toPandas()["place"].to_numpy(np.uint64)
    return _table(places << np.uint64(64 - TABLE_BITS))


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = hash_words(*text_bytes(batch.column("text")))
        seeds = shingles(words, SEED, whole_if_short=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), _lists(words), _lists(seeds)], ["item_id", "words", "seeds"]
        )


def _lists(found: Hashes) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(found.values.view(np.int64)))


def find_copies(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) for each copy of a benchmark item.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). A score of 1 is a word-for-word
    copy; copies from ``least_score`` on that share a run of SEED words with the item are returned,
    the best one for each document and item.
    Places are word numbers in the document, the end exclusive. Items of fewer than SEED words
    are looked for as a whole, as documents of that one run of words. Texts that are null or
    have no word match nothing, nor do rows without an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL")
    items = benchmark.mapInArrow(_item_seeds, "item_id long, words array<long>, seeds array<long>").where("size(words) > 0").checkpoint()
    seeds = items.select("item_id", F.explode("seeds").alias("seed")).distinct()
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    wanted = _seed_table(seeds)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each seed of a passage; seeds closer than the longest item share one."""
        for batch in slices(batches):
            words = hash_words(*text_bytes(batch.column("text")))
            found = shingles(words, SEED, whole_if_short=True)
            hits = np.flatnonzero(_possible(found.values, wanted))
            unit = np.searchsorted(found.bounds, hits, "right") - 1
            place = hits - found.bounds[unit]
            breaks = np.flatnonzero((np.diff(unit) != 0) | (np.diff(place) > reach)) + 1
            rows = []
            for group in np.split(np.arange(len(hits)), breaks) if len(hits) else []:
                owner, own = unit[group[0]], words.of(unit[group[0]])
                first = max(int(place[group[0]]) - reach, 0)
                passage = own[first : int(place[group[-1]]) + SEED + reach]
                rows.append((batch.column("doc_id")[owner].as_py(), first, passage.view(np.int64), np.unique(found.values[hits[group]]).view(np.int64)))
            doc_ids, firsts, texts, keys = zip(*rows) if rows else ((), (), (), ())
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(firsts, pa.int64()), pa.array(texts, kind), pa.array(keys, kind)],
                ["doc_id", "first", "passage", "seeds"],
            )

    near = docs.mapInArrow(passages, "doc_id long, first long, passage array<long>, seeds array<long>")
    pairs = (
        near.select("doc_id", "first", "passage", F.explode("seeds").alias("seed"))
        .join(seeds, "seed")
        .groupBy("doc_id", "first", "item_id").agg(F.first("passage").alias("passage"))
        .join(items.select("item_id", "words"), "item_id")
    )

    @F.pandas_udf("score double, first_word long, last_word long")
    def aligned(item: pd.Series, passage: pd.Series) -> pd.DataFrame:
        found = [align(*pair) if reachable(*pair) >= least_score else (0.0, 0, 0) for pair in zip(item, passage)]
        return pd.DataFrame(found, columns=["score", "first_word", "last_word"])

    scored = pairs.select("doc_id", "item_id", "first", aligned("words", "passage").alias("a"))
    best = scored.where(F.col("a.score") >= least_score).groupBy("doc_id", "item_id").agg(F.max(F.struct("a.score", (-F.col("first")).alias("back"), "a")).alias("m"))
    return best.select(
        "doc_id", "item_id", "m.score", (F.col("m.a.first_word") - F.col("m.back")).alias("first_word"), (F.col("m.a.last_word") - F.col("m.back")).alias("last_word")
    )
