"""The stages of the corpus pipeline on invented texts with repeated rows, missing and shared ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "so", "la", "du") for b in ("n", "r", "st", "lo", "pe", "fi")]
EXTRA = ("score", "rejected", "_best", "_gone", "row", "lines", "at", "kept", "item_id")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture()
def stage(spark, workdir):
    """Runs a stage over stored rows; returns the texts it leaves, each with its id."""
    items = spark.createDataFrame([(1, made_up(900, 40))], "item_id long, text string")
    items.write.parquet(f"{workdir}/benchmark.parquet")

    def run(function, rows):
        table = spark.createDataFrame([(i, t, lang, "made-up", len(t or "")) for i, t, lang in rows], SCHEMA).withColumns({c: F.lit("extra") for c in EXTRA})
        table.repartition(3).write.mode("overwrite").parquet(f"{workdir}/docs")
        docs = spark.read.parquet(f"{workdir}/docs")
        found = function(spark, docs, workdir)
        assert found.columns == docs.columns
        found = found.collect()
        assert all(r[c] == "extra" for r in found for c in EXTRA)
        assert all(r.n_chars == len(r.text or "") for r in found)
        return sorted(((r.doc_id, r.text) for r in found), key=str)

    return run


def test_language_stage(stage):
    english, german = "the house and the garden are behind the old church " * 9, "das Haus und der Garten liegen hinter der alten Kirche " * 9
    rows = [(1, english, "en"), (2, german, "de"), (None, english, None), (2, "12 34", None), (3, None, None)]
    assert [i for i, _ in stage(corpus_pipeline.known_language, rows)] == [1, 2, None]
    assert len(stage(corpus_pipeline.known_language, [(i, t, None) for i, t, _ in rows])) == 5


def test_line_stage(stage):
    line, own = made_up(1, 12), [made_up(k, 12) for k in range(2, 9)]
    rows = [(1, f"{line}\n{own[0]}"), (1, f"{own[1]}\n{line}"), (None, f"{line}\n{own[2]}"), (None, own[3]), (5, own[4]), (5, own[4]), (6, None), (7, "")]
    left = stage(corpus_pipeline.new_lines, [(i, t, None) for i, t in rows])
    lines = [x for _, text in left if text for x in text.split("\n")]
    assert sorted(lines) == sorted([line, *own[:5]])
    assert (6, None) in left and all(text for _, text in left if text is not None)


def test_near_copy_stage(stage):
    text = made_up(20, 100)
    rows = [(1, text), (1, text), (None, text), (2, text + " end"), (1, made_up(21, 50)), (None, made_up(22, 50)), (3, None), (3, "")]
    left = [t for _, t in stage(corpus_pipeline.one_of_each, [(i, t, None) for i, t in rows])]
    assert sum(bool(t) and t.startswith(text) for t in left) == 1 and len(left) == 5


def test_benchmark_stage(stage):
    item = made_up(900, 40)
    rows = [(1, f"{made_up(30, 30)} {item}"), (1, made_up(31, 60)), (None, item), (None, made_up(32, 60)), (2, None)]
    assert [t for _, t in stage(corpus_pipeline.without_benchmark, [(i, t, None) for i, t in rows])] == [t for _, t in sorted((rows[k] for k in (1, 3, 4)), key=str)]


def test_stages_take_a_table_without_rows(stage):
    for _, function in corpus_pipeline.STAGES[:-1]:
        assert stage(function, []) == []
