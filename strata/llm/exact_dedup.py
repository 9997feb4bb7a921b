"""Equal documents found as they arrive, with one small state entry for each different text.

A stream reads each file of documents once. Its state, kept on disk by RocksDB and never
expired, holds for every SHA-256 digest the row that stays, where its text lies (file and row) and
how many rows had that digest. Rows of one file are combined before they reach the state, so a
text that a third of all rows share is no larger there than any other.

A digest that comes back is a hit, not yet a copy: its text is read again from where it lies and
compared byte by byte before a row is given up for another.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_dir, ship_package
from strata.streaming.jobs import file_stream, run_until_caught_up

#: Entries of the table that tells whose texts are compared; digests may share one.
ENTRIES = 1 << 24
PLACE = "struct<doc_id: long, file: string, row: long>"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def located(docs: DataFrame) -> DataFrame:
    """(doc_id, text, digest, place) of documents read from files; place orders by doc_id, then by file and row."""
    at = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select(lower_ascii(F.col("text")).alias("text"), at.alias("place"))
    return rows.select("place.doc_id", "text", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), "place")


def follow_documents(spark: SparkSession, source: str, checkpoint: str, groups: str, files_per_batch: int | None = None) -> DataFrame:
    """Takes in the files of ``source`` that are new since the last call; returns (digest, kept, n) for all so far.

    ``checkpoint`` holds the state and ``groups`` the entries that each batch changed. ``kept`` is
    the place of the row with the largest doc_id; of equal ids, the one in the last file and row.
    """
    stream = file_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)
    seen = located(stream).groupBy("digest").agg(F.max("place").alias("kept"), F.count(F.lit(1)).alias("n"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{groups}/batch={batch_id}")

    run_until_caught_up(seen, checkpoint, store, mode="update")
    # Both only ever grow, so the largest values of a digest are its latest.
    return spark.read.schema(f"digest string, kept {PLACE}, n long").parquet(groups).groupBy("digest").agg(
        F.max("kept").alias("kept"), F.max("n").alias("n")
    )


def _entries(digests: pa.Array) -> np.ndarray:
    return np.array([int(digest[:6], 16) for digest in digests.to_pylist()], np.int64) % ENTRIES


def equal_documents(docs: DataFrame, seen: DataFrame) -> DataFrame:
    """Each row of ``docs`` with the row that stays in its place: doc_id, keep_id, group_size, kept, digest.

    ``docs`` are the documents, read from the files that ``follow_documents`` took in, and ``seen``
    is its result. Texts are equal if they are identical with A-Z in lower case; null counts as
    empty. A repeated row is a copy like any other: only one of them is kept. Where two different
    texts share a digest, the job stops and names it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = f"{scratch_dir(spark, 'equal-texts')}/repeated"
    seen.where("n > 1").write.parquet(path)
    repeated = spark.read.parquet(path)
    entry = F.conv(F.substring("digest", 1, 6), 16, 10).cast("int")
    compared = np.zeros(ENTRIES, bool)
    compared[repeated.select(entry.alias("entry")).distinct().toArrow().column("entry").to_numpy()] = True

    def only_compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves out the texts that no other row can equal."""
        for batch in batches:
            wanted = pa.array(compared[_entries(batch.column("digest"))])
            text = pc.if_else(wanted, batch.column("text"), pa.scalar(None, batch.column("text").type))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", text)

    rows = located(docs).mapInArrow(only_compared, f"doc_id long, text string, digest string, place {PLACE}")
    found = rows.where("text IS NOT NULL").select("place", F.col("text").alias("kept_text"))
    retained = repeated.join(found, F.col("place") == F.col("kept")).select("digest", "kept", "n", "kept_text")
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    same = F.when(F.col("text") == F.col("kept_text"), F.col("place") == F.col("kept")).otherwise(clash.cast("boolean"))
    return rows.join(retained, "digest", "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("kept.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("n").isNull(), True).otherwise(same).alias("kept"),
        "digest",
    )
