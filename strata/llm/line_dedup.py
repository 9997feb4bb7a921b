"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is its set of words, ordered by rarity in the corpus. Two sets that are similar enough
must share one of their rarest words, at places that leave room for the rest to agree, and
must have similar sizes; so lines meet only under the few rarest words of each. A 128-bit
summary of each set rules out nearly all other pairs that meet, again without losing a similar
one. The whole sets of the pairs that are left decide.

Lines with equal sets are one class, so a line that stands in many documents is compared once.
The place of its first line (doc_id, text_key, line) stands for the class. Sets so small that
only equal ones are similar enough, such as lines in scripts without spaces, need no more than
their class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Hashes, hash_words, mix, slices, text_bytes
from strata.session import scratch_dir, ship_package

#: Words are counted in so many buckets; rarity only steers the speed, so words may share one.
#: The table of levels has 4 MB for any corpus.
BUCKETS = 1 << 22
#: Rows compared at once.
COMPARED = 1 << 18
#: Size of the tables that tell which lines and words are asked for; several may share an entry.
ASKED = 1 << 24
NEWLINE = ord("\n")
#: What names a line.
PLACE = ["doc_id", "text_key", "line"]


def cut_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, the offset of each line in them, and the first line of each text."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == NEWLINE) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]))
    # A line break that ends a text opens an empty last line, which stands before the next text's first.
    return data, np.concatenate([starts, offsets[-1:]]), np.searchsorted(breaks, offsets[:-1], "right") + np.arange(len(offsets) - 1)


def _levels(words: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return levels[(words % np.uint64(BUCKETS)).astype(np.int64)]


def ordered_sets(words: Hashes, levels: np.ndarray) -> Hashes:
    """The distinct words of each line, the rarest first: by level of frequency (one byte), then by hash."""
    owner = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
    level = _levels(words.values, levels)
    # Line, level and as much of the hash as fits into 64 bits sort much faster than three keys.
    room = 56 - len(words.bounds).bit_length()
    key = (owner.astype(np.uint64) << np.uint64(8) | level) << np.uint64(room) | words.values >> np.uint64(64 - room)
    order = np.argsort(key)
    values, key = words.values[order], key[order]
    if ((key[1:] == key[:-1]) & (values[1:] != values[:-1])).any():
        order = np.lexsort((words.values, level, owner))
        values = words.values[order]
    owner = owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return Hashes(values[new], np.searchsorted(owner[new], np.arange(len(words.bounds))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        values = hash_words(*text_bytes(batch.column("text"))).values
        np.add.at(total, (values % np.uint64(BUCKETS)).astype(np.int64), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])


def _summaries(sets: Hashes) -> list[np.ndarray]:
    """For each set that is not empty: two sums that name it, and 128 bits of which each word turns one over.

    Words that two sets share turn the same bits over, so only the others make the bits differ,
    however large the sets are.
    """
    starts = sets.bounds[:-1]
    bits = np.uint64(1) << (sets.values >> np.uint64(58))
    upper = (sets.values >> np.uint64(57) & np.uint64(1)).astype(bool)
    halves = [np.bitwise_xor.reduceat(np.where(half, bits, np.uint64(0)), starts) for half in (upper, ~upper)]
    return [np.add.reduceat(sets.values, starts), np.add.reduceat(mix(sets.values), starts), *halves]


def _short(words: np.ndarray) -> np.ndarray:
    """Half of each word's hash: enough to bring lines together, as whole sets are compared later."""
    return (words & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _only(sets: Hashes, wanted: np.ndarray) -> Hashes:
    counts = np.where(wanted, sets.counts(), 0)
    return Hashes(sets.values[np.repeat(wanted, sets.counts())], np.concatenate([[0], np.cumsum(counts[wanted])]))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def _similar(size: np.ndarray, other: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + other - common)


def _candidates(percent: int, every: bool):
    """Pairs of sets that may be similar, from rows sorted by word, then by first line.

    For each set the earliest candidate, and whether there are more; or with ``every`` all
    candidates of the sets that are ``open``.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        word, size, place, bits, more_bits = (rows.column(c).to_numpy() for c in ("word", "size", "place", "bits", "more_bits"))
        bits, more_bits = bits.view(np.uint64), more_bits.view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        start = np.repeat(starts, np.diff(np.concatenate([starts, [len(word)]])))
        rank, found = np.arange(len(word)) - start, np.zeros(len(word), np.int8)
        left = np.flatnonzero((rank > 0) & rows.column("open").to_numpy() if every else rank > 0)
        pairs, step = [np.zeros((2, 0), np.int64)], 0
        while len(left):
            other = start[left] + step
            n, m = size[left], size[other]
            # The shared word is the first in common: what follows it in each set bounds the rest.
            room = np.minimum(n - place[left], m - place[other])
            # Each bit that differs takes at least one word that only one set has.
            apart = np.bitwise_count(bits[left] ^ bits[other]).astype(np.int64) + np.bitwise_count(more_bits[left] ^ more_bits[other])
            hit = _similar(n, m, np.minimum(room, (n + m - apart) // 2), percent)
            fresh = hit if every else hit & (found[left] == 0)
            pairs.append(np.stack([left[fresh], other[fresh]]))
            if not every:
                found[left[hit]] += 1
            step += 1
            left = left[(rank[left] > step) & (found[left] < 2)]
        later, earlier = np.concatenate(pairs, axis=1)
        first = pa.StructArray.from_arrays([rows.column(c).combine_chunks() for c in PLACE], PLACE)
        return pa.RecordBatch.from_arrays([first.take(pa.array(later)), first.take(pa.array(earlier)), pa.array(found[later] > 1)], ["first", "match", "more"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= COMPARED:
                rows = pa.Table.from_batches(held)
                word = rows.column("word").to_numpy()
                whole = int(np.searchsorted(word, word[-1]))  # the last word's rows may go on
                if whole:
                    yield compare(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    return candidates


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Each line of (doc_id, text) that repeats an earlier one: doc_id, text_key, line, first_doc_id, first_line.

    Lines count from 0 and are split at line feeds. A line repeats an earlier one if
    100 * intersection >= percent * union of their sets of words (A-Z lower-cased), also where
    the earlier one repeats another. Earlier means a smaller doc_id (those without one come
    first), then text_key (a hash of the text), then line. Rows with equal doc_id and text are
    one document. Lines without a word never repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").withColumn("text_key", F.hash("text"))
    counted = docs.select("text").mapInArrow(_count_words, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counted = counted.select("bucket", F.least("n", F.lit(2**31 - 1)).cast("int").alias("n")).toArrow()
    levels = np.zeros(BUCKETS, np.uint8)
    levels[counted.column("bucket").to_numpy()] = 8 * np.log2(counted.column("n").to_numpy())

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets, firsts = cut_lines(batch.column("text"))
            sets = ordered_sets(hash_words(data, offsets), levels)
            wanted = sets.counts() > 0
            text = np.searchsorted(firsts, np.flatnonzero(wanted), "right") - 1
            sets = _only(sets, wanted)
            size = sets.counts()
            # Where one more word already makes a set too different, only equal sets are similar.
            prefix = np.where(100 * size >= percent * (size + 1), size - -(-percent * size // 100) + 1, 0)
            place = np.arange(len(sets.values)) - np.repeat(sets.bounds[:-1], size)
            summaries = _summaries(sets) if len(size) else [np.zeros(0, np.uint64)] * 4
            # A word that the corpus has once cannot bring two lines together.
            rarest = (place < np.repeat(prefix, size)) & (_levels(sets.values, levels) > 0)
            words = place[rarest] << 32 | _short(sets.values[rarest])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    batch.column("text_key").take(pa.array(text)),
                    pa.array(np.flatnonzero(wanted) - firsts[text], pa.int32()),
                    *[pa.array(x.view(np.int64)) for x in summaries],
                    pa.array(size, pa.int32()),
                    _lists(words, np.bincount(np.repeat(np.arange(len(size)), size)[rarest], minlength=len(size))),
                ],
                ["doc_id", "text_key", "line", "a", "b", "bits", "more_bits", "size", "rarest"],
            )

    schema = "doc_id long, text_key int, line int, a long, b long, bits long, more_bits long, size int, rarest array<long>"
    folder = scratch_dir(spark, "lines")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written once to the shared folder, where lost executors do not matter."""
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = stored(docs.mapInArrow(lines, schema), "lines")
    at = F.struct(*PLACE)
    classes = found.groupBy("a", "b", "size").agg(
        F.min(at).alias("first"), F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("bits", "more_bits", "rarest"))
    )
    classes = stored(classes, "classes")

    def words_of(classes: DataFrame, *more: str) -> DataFrame:
        """A row for each of the rarest words, which are stored with their place in the upper half."""
        each = classes.select("first.*", "size", "bits", "more_bits", *more, F.explode("rarest").alias("word"))
        return each.withColumns({"place": F.shiftright("word", 32).cast("int"), "word": F.col("word").bitwiseAND(0xFFFFFFFF)})

    def met(words: DataFrame) -> DataFrame:
        """The rows of each word together, the line that stands first before the others."""
        return words.repartition("word").sortWithinPartitions("word", "doc_id", "text_key", "line")

    def sets_of(pairs: DataFrame) -> DataFrame:
        """(first, words) of the classes in ``pairs``, and of a few other lines."""
        lines = pairs.select(F.explode(F.array("first", "match")).alias("at")).select("at.*")
        asked = _table(lines.select(F.pmod(F.col("text_key") + F.col("line").cast("long") * 40503, F.lit(ASKED)).alias("entry")))

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                data, offsets, firsts = cut_lines(batch.column("text"))
                text = np.searchsorted(firsts, np.arange(len(offsets) - 1), "right") - 1
                line = np.arange(len(offsets) - 1) - firsts[text]
                wanted = asked[(batch.column("text_key").to_numpy()[text] + line * 40503) % ASKED]
                lengths = np.diff(offsets)
                data, offsets = data[np.repeat(wanted, lengths)], np.concatenate([[0], np.cumsum(lengths[wanted])])
                sets = ordered_sets(hash_words(data, offsets), levels)
                text = pa.array(text[wanted])
                at = [batch.column("doc_id").take(text), batch.column("text_key").take(text), pa.array(line[wanted], pa.int32())]
                yield pa.RecordBatch.from_arrays([*at, _lists(sets.values.view(np.int64), sets.counts())], ["doc_id", "text_key", "line", "words"])

        found = docs.mapInArrow(chosen, "doc_id long, text_key int, line int, words array<long>")
        return found.select(at.alias("first"), "words").dropDuplicates(["first"])

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        sets = sets_of(pairs)
        others = sets.select(F.col("first").alias("match"), F.col("words").alias("others"))
        common = F.size(F.array_intersect("words", "others"))
        similar = 100 * common >= percent * (F.size("words") + F.size("others") - common)
        return stored(pairs.join(sets, "first").join(others, "match").select("first", "match", "more", similar.alias("similar")), name)

    place = "struct<doc_id: long, text_key: int, line: int>"
    kind = f"first {place}, match {place}, more boolean"
    nearest = met(words_of(classes)).mapInArrow(_candidates(percent, every=False), kind).groupBy("first", "match").agg(F.max("more").alias("more"))
    # Two words with equal short hashes bring a set together with itself.
    nearest = nearest.where("first != match")
    judged = confirmed(stored(nearest, "nearest"), "judged")
    similar = judged.where("similar")
    # Where the earliest candidates all fail, the others decide.
    undecided = judged.groupBy("first").agg(F.max("similar").alias("similar"), F.max("more").alias("more")).where("NOT similar AND more")
    undecided = stored(undecided.select("first").withColumn("open", F.lit(True)), "undecided")
    if not undecided.isEmpty():
        # Only sets of like size that share a word with an undecided one. A size class is a little
        # wider than the ratio of similar sizes, so those are at most one class apart.
        step = -1.01 * math.log(percent / 100) if percent < 100 else 1.0
        theirs = words_of(classes.join(undecided, "first", "left_semi"))
        near = F.explode(F.array(*(F.floor(F.log("size") / step) + k for k in (-1, 0, 1)))).alias("sizes")
        entry = F.pmod(F.col("word") + F.col("sizes") * 40503, F.lit(ASKED)).alias("entry")
        table = _table(theirs.select("word", near).select(entry))

        def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, rarest = np.floor(np.log(batch.column("size").to_numpy()) / step).astype(np.int64), batch.column("rarest")
                words, owner = rarest.flatten().to_numpy(), np.repeat(np.arange(len(batch)), rarest.value_lengths().to_numpy())
                wanted = table[((words & 0xFFFFFFFF) + sizes[owner] * 40503) % ASKED]
                counts = np.bincount(owner[wanted], minlength=len(batch))
                batch = batch.set_column(batch.schema.get_field_index("rarest"), "rarest", _lists(words[wanted], counts))
                yield batch.filter(pa.array(counts > 0))

        chosen = classes.select("first", "size", "bits", "more_bits", "rarest")
        chosen = chosen.mapInArrow(alike, chosen.schema).join(undecided, "first", "left").withColumn("open", F.col("open").isNotNull())
        again = words_of(chosen, "open")
        rest = stored(met(again).mapInArrow(_candidates(percent, every=True), kind).where("first != match").distinct(), "rest")
        similar = similar.unionByName(confirmed(rest, "judged-rest").where("similar"))

    matches = classes.select("a", "b", "first", "n").join(similar.groupBy("first").agg(F.min("match").alias("match")), "first", "left")
    matches = matches.where("n > 1 OR match IS NOT NULL").drop("n")
    source = F.least("first", "match")
    return (
        found.select("doc_id", "text_key", "line", "a", "b")
        .join(matches, ["a", "b"])
        .where(F.col("match").isNotNull() | (at != F.col("first")))
        .select("doc_id", "text_key", "line", source["doc_id"].alias("first_doc_id"), source["line"].alias("first_line"))
    )


def _table(entries: DataFrame) -> np.ndarray:
    """Which of the numbers below ASKED occur in the column ``entry``."""
    table = np.zeros(ASKED, bool)
    table[entries.distinct().toPandas()["entry"].to_numpy(np.int64)] = True
    return table


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; all rows and columns stay.

    A text of which every line repeats becomes empty.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
    # As one column, the rows can't have names in common with the join.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("at"), F.hash(F.col("text").cast("string")).alias("key"))
    joined = rows.join(gone, F.col("at").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, k: ~F.array_contains("lines", k.cast("int"))), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept).alias("text")
    return joined.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
