"""Packing by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to
n, none above the longest sequence. Each piece is a sequence of its own, so no sequence holds
text of two documents and none needs padding. Training reads sequences of one length together:
``write_buckets`` stores each length in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.encoding import read_tokenizer, text_encoder
from strata.session import ship_package

PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """The largest pieces come first: 11 tokens in pieces of at most 4 are 4, 4, 2 and 1."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of each document of (doc_id, text), from all its tokens and ``end_id``.

    ``tokenizer`` is the path of a tokenizer file on the driver. Columns: doc_id, doc_tokens,
    start (tokens of the document before the piece), length (a power of two), ids
    (little-endian unsigned 32-bit), sequence_id (unique in the result; another run may number
    sequences otherwise) and offset (0). A null or empty text is the end token alone. Repeated
    rows are packed each on its own; other columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    ship_package(docs.sparkSession)
    spec, end = read_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                owner, total, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    all_ids = encoder.encode(text) + end
                    n, begin = len(all_ids) // 4, 0
                    for size in piece_lengths(n, longest):
                        owner.append(row)
                        total.append(n)
                        start.append(begin)
                        length.append(size)
                        ids.append(all_ids[4 * begin : 4 * (begin + size)])
                        begin += size
                numbers = [pa.array(x, pa.int64()) for x in (total, start, length)]
                doc_ids = part.column("doc_id").take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, *numbers, pa.array(ids, pa.binary())], ["doc_id", "doc_tokens", "start", "length", "ids"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (
        rows.mapInArrow(pieces, PIECES)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )


def write_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Stores the pieces as Parquet, each length in its own folder, and returns them as stored.

    Every task writes one file for each length that it holds, so nothing is shuffled and a
    training job can read sequences of one length alone.
    """
    pieces.write.partitionBy("length").parquet(path)
    columns = [c for c in pieces.columns if c != "length"]
    return pieces.sparkSession.read.schema(pieces.select(*columns, "length").schema).parquet(path)
