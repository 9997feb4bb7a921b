"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are counted, one from a target sample of
good documents and one from all text. The log ratio of a document's probabilities under them is
its importance. Adding Gumbel noise to it and keeping the largest values draws documents without
replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Hashes, hash_words, shingles, slices, text_bytes
from strata.operators.quantiles import values_at_ranks
from strata.session import checkpoint_root, ship_package

BUCKETS = 1 << 16
#: Documents in the target sample at most: those whose ids hash lowest.
TARGET_DOCS = 20_000


def _buckets(texts: pa.Array) -> list[Hashes]:
    """The hash buckets of each text's words and of its word pairs."""
    words = hash_words(*text_bytes(texts))
    return [Hashes((found.values % np.uint64(BUCKETS)).astype(np.int64), found.bounds) for found in (words, shingles(words, 2))]


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """For each bucket, the log of its probability in the target sample over that in all text."""
    chosen = target_ids.where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCS)
    wanted = np.sort(np.array([row[0] for row in chosen.collect()], np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            good = np.isin(batch.column("doc_id").fill_null(0).to_numpy(), wanted) & batch.column("doc_id").is_valid().to_numpy(False)
            for values, bounds in _buckets(batch.column("text")):
                total[0] += np.bincount(values, minlength=BUCKETS)
                total[1] += np.bincount(values[np.repeat(good, np.diff(bounds))], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)], ["bucket", "n", "good"])

    counted = docs.mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect()
    counts = np.ones((2, BUCKETS))
    for bucket, n, good in counted:
        counts[:, bucket] += n, good
    raw, target = np.log(counts / counts.sum(axis=1, keepdims=True))
    return target - raw


def resample(docs: DataFrame, target_ids: DataFrame, share: float = 0.7, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, gumbel_key, selected) for each row of (doc_id, text).

    ``target_ids`` has the doc_ids of good documents, of which TARGET_DOCS are learned from.
    ``log_weight`` is the log ratio of the document's probabilities under the two models, the sum
    over its words and word pairs; a text without words has 0. The key is that plus Gumbel noise. The ``share`` of rows with the largest keys is selected, with
    all that tie at the limit. Noise depends on seed and doc_id alone, so a repeated run
    selects the same rows.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ratios = log_ratios(docs, target_ids)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total = np.zeros(len(batch))
            for values, bounds in _buckets(batch.column("text")):
                sums = np.concatenate([[0.0], np.cumsum(ratios[values])])
                total += sums[bounds[1:]] - sums[bounds[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total)], ["doc_id", "log_weight"])

    noise = -F.log(-F.log((F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)))
    keyed = (
        docs.mapInArrow(weigh, "doc_id long, log_weight double")
        .withColumn("gumbel_key", F.col("log_weight") + noise)
        .checkpoint()
    )
    n = keyed.count()
    wanted = round(n * share)
    if not wanted:
        return keyed.withColumn("selected", F.lit(False))
    return keyed.withColumn("selected", F.col("gumbel_key") >= values_at_ranks(keyed, "gumbel_key", [n - wanted])[0])
