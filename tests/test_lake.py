"""Stored tables: whole versions, and current rows by key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.streaming.jobs import CurrentTable


def test_broken_off_publish_leaves_the_version_before(spark, workdir):
    lake = Lake(spark, workdir)
    lake.publish(spark.range(5), "silver", "lake_numbers")
    with pytest.raises(Exception, match="broken off"):
        lake.publish(spark.range(9, numPartitions=3).select(F.when(F.col("id") == 8, F.raise_error(F.lit("broken off")).cast("long")).otherwise(F.col("id")).alias("id")), "silver", "lake_numbers")
    assert spark.table("silver.lake_numbers").count() == lake.table("silver", "lake_numbers").count() == 5
    lake.publish(spark.range(7), "silver", "lake_numbers")
    assert spark.table("silver.lake_numbers").count() == 7
    assert {n: lake.table("silver", "lake_numbers", n).count() for n in lake.versions("silver", "lake_numbers")} == {1: 5, 2: 7}
    # New columns show as well.
    lake.publish(spark.range(2).withColumn("more", F.lit("x")), "silver", "lake_numbers")
    assert spark.table("silver.lake_numbers").columns == ["id", "more"]
    spark.sql("DROP TABLE silver.lake_numbers")


def test_changes_between_versions(spark, workdir):
    lake, schema = Lake(spark, workdir), "id int, v string"
    for rows in ([(1, "a"), (2, None)], [(1, "b"), (2, None), (3, "c")]):
        lake.publish(spark.createDataFrame(rows, schema), "silver", "t", register=False)
    found = {(r.version, r.row.id): (r.added, r.changed) for r in lake.version_changes("silver", "t", "id").collect()}
    assert found == {(1, 1): (True, False), (1, 2): (True, False), (2, 1): (False, True), (2, 2): (False, False), (2, 3): (True, False)}


def test_current_table_keeps_the_newest_version(spark, workdir):
    table = CurrentTable(f"{workdir}/table", f"{workdir}/staging", ("id",), ("at",), buckets=4)

    def batch(*rows):
        return spark.createDataFrame(rows, "id int, at int, v string")

    def now():
        return {r.id: (r.at, r.v) for r in table.read(spark, batch((1, 1, "")).schema).collect()}

    table.upsert(batch((1, 5, "a"), (2, 5, "b"), (3, 5, "c"), (1, 4, "older")), 0)
    table.upsert(batch((1, 3, "late"), (2, 6, "new"), (9, 1, None)), 1)
    wanted = {1: (5, "a"), 2: (6, "new"), 3: (5, "c"), 9: (1, None)}
    assert now() == wanted
    # A batch that comes again, as after a stop, changes nothing.
    table.upsert(batch((1, 3, "late"), (2, 6, "new"), (9, 1, None)), 1)
    table.upsert(batch((2, 6, "new")).limit(0), 2)
    assert now() == wanted


def test_only_touched_buckets_are_rewritten(spark, workdir):
    import os

    table = CurrentTable(f"{workdir}/table", f"{workdir}/staging", ("id",), ("id",), buckets=8)
    table.upsert(spark.range(100), 0)
    before = {d: sorted(os.listdir(f"{workdir}/table/{d}")) for d in os.listdir(f"{workdir}/table") if d.startswith("bucket")}
    table.upsert(spark.range(1000, 1001), 1)
    after = {d: sorted(os.listdir(f"{workdir}/table/{d}")) for d in before}
    assert sum(before[d] != after[d] for d in before) == 1
