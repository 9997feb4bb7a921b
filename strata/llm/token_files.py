"""Token ids of a corpus as one long array in document order, in segments of Parquet files.

A segment holds the ids of whole documents end to end, two bytes each where the vocabulary
allows it, and where each document ends as an Elias-Fano list. Spark's Parquet writer commits
the files, so a task that is run again leaves no half-written or double segment, on any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.elias_fano import EliasFano
from strata.llm.encoding import read_tokenizer, text_encoder
from strata.session import ship_package

#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 1 << 20
SEGMENT = (
    "part int, part_start long, n_ids long, id_bytes int, ids binary, doc_ids array<long>, "
    "ends struct<count: int, low_bits: int, low: binary, high: binary, samples: binary>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes the ids of all (doc_id, text) rows in ascending doc_id order to a new folder.

    ``tokenizer`` is the path of a tokenizer file on the driver. ``end_id`` follows each
    document; a null or empty text is that id alone. Rows without a doc_id come first, rows
    that share one follow each other in the order of their texts; other columns are left out.
    """
    ship_package(docs.sparkSession)
    spec = read_tokenizer(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec)
        kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        end = np.array([end_id], kind).tobytes()
        part, written = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        ends: list[int] = [0]

        def segment() -> pa.RecordBatch:
            row = {
                "part": part, "part_start": written, "n_ids": ends[-1], "id_bytes": kind.itemsize,
                "ids": b"".join(ids), "doc_ids": doc_ids, "ends": vars(EliasFano.encode(np.array(ends[1:]))),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(np.frombuffer(encoder.encode(text.as_py()), "<u4").astype(kind).tobytes() + end)
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(ids[-1]) // kind.itemsize)
                if ends[-1] >= SEGMENT_IDS:
                    yield segment()
                    written += ends[-1]
                    doc_ids, ids, ends = [], [], [0]
        if doc_ids:
            yield segment()

    ends_type = pa.struct([("count", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
    schema = pa.schema([
        ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
        ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("ends", ends_type),
    ])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of each document in the files: ``start`` is the number of ids of all
    documents before it, ``ids`` are little-endian unsigned 32-bit."""
    ship_package(spark)
    segments = spark.read.parquet(path)
    # One row per written partition, so one task can add them up.
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("parts_before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
                ends = EliasFano(**row["ends"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + starts),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return (
        segments.join(F.broadcast(before), "part")
        .select((F.col("parts_before") + F.col("part_start")).alias("start"), "id_bytes", "ids", "doc_ids", "ends")
        .mapInArrow(documents, "doc_id long, start long, ids binary")
    )
