"""Stored pieces by length: each length has its own folder, and none is lost."""

import os

from pyspark.sql import functions as F

from strata.llm import packing


def test_pieces_of_one_length_lie_together(spark, workdir):
    sizes = [8, 8, 4, 1, 8, 2, 1, 1]
    pieces = spark.createDataFrame([(k, n, bytes(4 * n)) for k, n in enumerate(sizes)], "doc_id long, length long, ids binary")
    stored = packing.write_buckets(pieces.repartition(3), f"{workdir}/pieces")
    assert sorted(n for n in os.listdir(f"{workdir}/pieces") if "=" in n) == ["length=1", "length=2", "length=4", "length=8"]
    assert stored.schema.simpleString() == "struct<doc_id:bigint,ids:binary,length:bigint>"
    one_length = stored.groupBy(F.input_file_name()).agg(F.count_distinct("length").alias("n")).where("n > 1")
    assert one_length.count() == 0
    assert sorted(stored.select("doc_id", "length").collect()) == list(enumerate(sizes))


def test_no_pieces(spark, workdir):
    none = spark.createDataFrame([], "doc_id long, length long, ids binary")
    assert packing.write_buckets(none, f"{workdir}/none").count() == 0
