"""Equal documents, found in one go and file by file, against plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup

# Made-up texts: copies with other case, letters that only Unicode lower-cases, odd and very long ones.
TEXTS = ["One text", "one TEXT", "ONE text", "É", "é", None, "", " ", "x" * 200_000, "X" * 200_000, "alone", "one text "]
ROWS = [*enumerate(TEXTS), (3, "É"), (3, "É"), (None, "one text"), (None, None), (50, "alone too")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(-1 if doc_id is None else doc_id)
    return sorted((i, max(ids), len(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids), len(groups)


def judged(spark, source, seen):
    rows = exact_dedup.equal_documents(spark.read.parquet(source), seen).collect()
    return sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size, r.digest) for r in rows), sum(r.kept for r in rows)


def write(spark, rows, path, mode="overwrite"):
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("extra") for c in ("digest", "place", "kept", "n")})
    table.repartition(3).write.mode(mode).parquet(path)


def test_copies_follow_plain_python(spark, workdir):
    source = f"{workdir}/documents"
    write(spark, ROWS, source)
    seen = exact_dedup.follow_documents(spark, source, f"{workdir}/checkpoint", f"{workdir}/groups")
    assert judged(spark, source, seen) == expected(ROWS)


def test_later_files_join_the_groups_of_earlier_ones(spark, workdir):
    source = f"{workdir}/documents"
    write(spark, ROWS[:9], source)
    exact_dedup.follow_documents(spark, source, f"{workdir}/checkpoint", f"{workdir}/groups", files_per_batch=1)
    write(spark, ROWS[9:], source, "append")
    seen = exact_dedup.follow_documents(spark, source, f"{workdir}/checkpoint", f"{workdir}/groups", files_per_batch=1)
    assert judged(spark, source, seen) == expected(ROWS)


def test_no_documents(spark, workdir):
    source = f"{workdir}/documents"
    write(spark, [], source)
    seen = exact_dedup.follow_documents(spark, source, f"{workdir}/checkpoint", f"{workdir}/groups")
    assert judged(spark, source, seen) == ([], 0)


def test_different_texts_under_one_digest_stop_the_job(spark, workdir, monkeypatch):
    source = f"{workdir}/documents"
    write(spark, [(1, "one"), (2, "two")], source)
    located = exact_dedup.located
    monkeypatch.setattr(exact_dedup, "located", lambda docs: located(docs).withColumn("digest", F.lit("0" * 64)))
    seen = exact_dedup.follow_documents(spark, source, f"{workdir}/checkpoint", f"{workdir}/groups")
    with pytest.raises(Exception, match="different texts share the digest"):
        exact_dedup.equal_documents(spark.read.parquet(source), seen).collect()
