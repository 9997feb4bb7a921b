"""Jobs over the corpus tables: each applies one operator to a whole table and returns compact
columns by which its result can be compared with any other implementation."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import centroids, decontamination, exact_dedup, fingerprints, language_id, language_model, line_dedup, near_duplicates, packing, personal_data, resampling, token_files
from strata.session import read_table, scratch_dir


def default_tokenizer() -> str:
    """A byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remainder(of: int):
    """crc32 of the doc_id as text, modulo ``of``: the same split of documents on every run."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the base spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each text and its edited copy, and how alike they and the next document are."""
    return fingerprints.edited_fingerprints(read_table(spark, tables, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of each document by a model learned from six sevenths of them."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.coalesce(remainder(7) == 2, F.lit(False)))
    return language_model.score_documents(docs)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.coalesce(remainder(5) == 0, F.lit(False)))
    known = language_id.learn_dictionaries(docs.where("NOT held_out"))
    found = language_id.identify_languages(docs.select("doc_id", "held_out", "text"), known)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), size=4, percent=80)


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the corpus as token files and reads back where each document lies in them."""
    path = f"{scratch_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read_table(spark, tables, "documents"), path, default_tokenizer(), end_id=0)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose words are at least 80 % those of an earlier line, and where that one is."""
    return line_dedup.repeated_lines(read_table(spark, tables, "documents")).drop("text_key")


def benchmark_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, even an edited one."""
    return decontamination.find_copies(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The part of the documents drawn for their likeness to good, non-toxic ones, and all weights."""
    good = read_table(spark, tables, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    return resampling.resample(read_table(spark, tables, "documents"), good)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens or a smaller power of two, read from the buckets of each length."""
    packed = packing.pack(read_table(spark, tables, "documents"), default_tokenizer(), longest=2048, end_id=1)
    pieces = packing.write_buckets(packed, f"{scratch_dir(spark, 'sequences')}/pieces")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are equal but for the case of A-Z, and which one of each group stays."""
    # As a pattern, the table may be one file or a folder; a stream takes a plain path for a folder.
    folder, source = scratch_dir(spark, "equal-documents"), f"{tables.rstrip('/')}/{{documents.parquet}}"
    seen = exact_dedup.follow_documents(spark, source, f"{folder}/checkpoint", f"{folder}/groups")
    return exact_dedup.equal_documents(spark.read.parquet(source), seen).withColumnRenamed("digest", "text_sha256")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of each vector, how far it is from the centroid, and a digest of that centroid."""
    assigned, centres = centroids.cluster_vectors(read_table(spark, tables, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()) for k, centre in enumerate(centres.tolist())]
    known = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    return centroids.with_inertia(assigned).join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
