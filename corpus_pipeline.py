"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

Every stage is a function (spark, docs, sf_dir) -> DataFrame. ``docs`` has the columns of the
table ``documents``, and so has each result but the last; ``sf_dir`` is the folder of the other
tables. Inside a stage every row has a number of its own, so rows without a doc_id, with one in
common or with the same content are judged one by one, and columns of any name pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from strata.llm.queries import default_tokenizer
from strata.session import read_table, scratch_dir


def numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): a number for each row of a stored table, and all its columns as one."""
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear from their text; all of them if none has a label to learn from."""
    known = language_id.learn_dictionaries(docs)
    if not known:
        return docs
    return language_id.identify_languages(numbered(docs), known).where("NOT rejected").select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat one of a document before; those of which no word is left go."""
    left = line_dedup.drop_repeated_lines(numbered(docs)).where(F.col("text").isNull() | F.col("text").rlike(r"\S"))
    changed = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text").cast("long"), F.col("row")["n_chars"])}
    return left.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = numbered(docs)
    copies = near_duplicates.near_duplicates(rows).where("NOT kept").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    rows = numbered(docs)
    copies = decontamination.find_copies(rows, read_table(spark, sf_dir, "benchmark"))
    return rows.join(copies, "doc_id", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens or a smaller power of two, each from one document."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", new_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is stored before the next stage."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
