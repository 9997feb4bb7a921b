"""Language identification by compression.

Text compresses best after text of its own language. Excerpts of labelled documents make a
zstandard raw-content dictionary for each language; a document, in lower case, is compressed
with each of them and gets the language whose output is smallest. Where the smallest two are too close,
the document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.session import ship_package

#: The labelled sample that is learned from: so many documents of each language, and so many
#: characters from the start of each.
SAMPLE_DOCS, SAMPLE_CHARS = 250, 400
#: Bytes compressed on their own, so that a long text's own history does not replace the dictionary.
PIECE_BYTES = 2048
UNDETERMINED = "und"
#: Matches of three bytes count, which short pieces of words need.
SETTINGS = {"window_log": 20, "hash_log": 17, "chain_log": 17, "search_log": 4, "min_match": 3, "strategy": zstandard.STRATEGY_GREEDY}


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language among rows of (doc_id, text, lang).

    Takes the SAMPLE_DOCS documents of each language whose ids hash lowest, which every run
    picks alike. Rows without text or language are passed over.
    """
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    excerpts = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", F.lower(F.substring("text", 1, SAMPLE_CHARS)).alias("text"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_DOCS)
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda x: x["text"]), "\n").alias("text"))
    )
    return {row["lang"]: row["text"].encode() for row in excerpts.orderBy("lang").collect()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.005) -> DataFrame:
    """``docs`` with lang_pred, score and rejected, judged by the column ``text`` alone.

    ``score`` is the part of the output that the best language saves against the second best
    (1 where only one language is known). A document is rejected if its score is below
    ``least_margin``. Text that is null or has no letter, and any text when no language is
    known, has lang_pred "und" and score 0 and is rejected. Ties go to the first language by name.
    """
    ship_package(docs.sparkSession)

    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [(lang, _compressor(content)) for lang, content in sorted(dictionaries.items())]
        for texts in batches:
            found = []
            for text in texts:
                data = (text.as_py() or "").lower().encode()
                pieces = [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
                sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors)
                if not sizes or not pieces:
                    found.append({"lang": None, "score": 0.0})
                else:
                    found.append({"lang": sizes[0][1], "score": 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0})
            yield pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    judge = F.arrow_udf(best, "lang string, score double")
    # Only text that can have a language goes to Python.
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = docs.withColumn("_best", judge(F.when(has_letter, F.col("text"))))
    return (
        judged.withColumn("lang_pred", F.when(has_letter, F.coalesce("_best.lang", F.lit(UNDETERMINED))).otherwise(UNDETERMINED))
        .withColumn("score", F.col("_best.score"))
        .withColumn("rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_margin))
        .drop("_best")
    )


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(write_content_size=0, **SETTINGS)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)
