"""Small hand-made cases at the edges of reading, writing and aggregating."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata import fs
from strata.functions.keyvalue import is_json
from strata.lake import Lake
from strata.operators.graph import connected_components
from strata.operators.quantiles import exact_percentiles, values_at_ranks
from strata.plans import analytics_run, gold, sales
from strata.sources import landing
from strata.streaming import jobs


def test_every_landed_object_is_listed(spark, workdir):
    os.makedirs(f"{workdir}/_uploads")
    for name, text in (("a.csv", "x\n1\n"), ("empty.csv", ""), ("_uploads/part.csv", "x\n1\n")):
        with open(f"{workdir}/{name}", "w") as file:
            file.write(text)
    assert {r.file_name for r in landing.list_files(spark, workdir).collect()} == {"a.csv", "empty.csv", "_uploads/part.csv"}


def test_error_table_without_rejects_is_empty(spark, workdir):
    with open(f"{workdir}/_SUCCESS", "w"):
        pass
    errors = sales.read_errors(spark, workdir)
    assert errors.columns == list(sales.ERROR_COLUMNS) and errors.count() == 0


def test_only_whole_lines_are_json(spark):
    lines = ['{"Item":{}}', '{"Item":{}} junk', '{"Item":{}} {"Item":{}}', '{"Item":{}},null', "", None]
    rows = spark.createDataFrame([(x,) for x in lines], "item string").select(F.coalesce(is_json(F.col("item")), F.lit(False)))
    assert [r[0] for r in rows.collect()] == [True, False, False, False, False, False]


def test_catalog_shows_the_last_gold_run(spark, workdir):
    spark.sql("DROP TABLE IF EXISTS gold.edge_months")
    for run, months in (("one", ["2024-01"]), ("two", ["2024-01", "2024-02"])):
        rows = spark.createDataFrame([(run, m) for m in months], "run string, month string")
        analytics_run.publish_gold_logged(Lake(spark, f"{workdir}/{run}"), "edge_months", rows, ["month"])
    assert sorted(tuple(r) for r in spark.table("gold.edge_months").collect()) == [("two", "2024-01"), ("two", "2024-02")]
    spark.sql("DROP TABLE gold.edge_months")


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).select("id", F.explode(F.array("id", F.col("id") + 1)).alias("key"))
    found = connected_components(spark.range(1000), links)
    assert found.count() == 1000 and [r[0] for r in found.select("component").distinct().collect()] == [0]


@pytest.mark.parametrize("values", [[1.0] * 90 + list(map(float, range(10))), [3.0], [-1e300, 1e300, 0.0, 5e-324]])
def test_order_statistics(spark, values):
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    assert values_at_ranks(rows, "x", range(len(values))) == sorted(values)
    median = rows.agg(F.percentile("x", F.lit(0.5))).first()[0]
    assert exact_percentiles(rows, "x", [0.5]) == [pytest.approx(median)]


def test_a_lost_object_stops_the_archive(workdir):
    with pytest.raises(FileNotFoundError):
        fs.move(f"{workdir}/gone", f"{workdir}/archive/gone")


def test_touch_counts_once_however_late_it_comes_again(spark, workdir):
    item = '{"Item":{"touch_id":{"S":"t1"},"campaign_id":{"S":"c"},"event":{"S":"open"},"ts":{"S":"2024-01-01T00:00:00"}}}'
    for k, day in enumerate(("2024-01-02", "2024-06-30", "2024-01-03")):
        line = item if k < 2 else item.replace("t1", "t2")
        rows = spark.sql(f"SELECT 'f{k}' AS export_file, TIMESTAMP '{day} 00:00:00' AS exported_at, '{line}' AS item")
        rows.coalesce(1).write.mode("append").parquet(f"{workdir}/in")
    counts = jobs.stream_touch_counts(spark, f"{workdir}/in", f"{workdir}/checkpoint", f"{workdir}/counts")
    assert [r.touches for r in counts.collect()] == [2]


def test_attribution_carries_the_last_click_over_days(spark):
    # Made-up clicks and orders of two users.
    at = "2024-03-%s"
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    touches = spark.createDataFrame(
        [("a", 1, at % "01 10:00:00"), ("b", 1, at % "03 09:00:00"), ("c", 1, at % "03 09:00:00"), ("d", 1, at % "03 12:00:00"), ("e", 2, None)],
        "touch_id string, user_id long, ts string",
    ).selectExpr("touch_id", "user_id", "CAST(ts AS timestamp) AS ts", "'click' AS event", "'k' AS campaign_id")
    orders = spark.createDataFrame(
        [(1, 1, at % "03 09:00:00"), (2, 1, at % "10 11:59:59"), (3, 1, at % "10 12:00:00"), (4, 1, at % "02 00:00:00"), (5, 1, at % "01 09:59:59"), (6, 2, at % "03 09:00:00")],
        "order_id long, user_id long, order_ts string",
    ).selectExpr("order_id", "user_id", "CAST(order_ts AS timestamp) AS order_ts", "'paid' AS status", "CAST(1 AS decimal(12,2)) AS total_amount")
    got = {r.order_id: r.touch_id for r in gold.campaign_attribution(users, orders, touches).collect()}
    assert got == {1: "c", 2: "d", 4: "a"}


def test_rejects_are_repaired_by_the_next_valid_delivery(spark):
    # Made-up sales lines: (file, row, hour of the file, order, item, quantity); without a quantity a line is invalid.
    lines = [("a", 1, 1, "o", "i", None), ("b", 1, 1, "o", "i", 1), ("d", 1, 3, "o", "i", 1), ("c", 1, 3, "o", "i", 1), ("e", 1, 4, "o", "i", 1),
             ("e", 2, 4, "o", "i", None), ("a", 2, 1, "o", None, None), ("a", 3, 1, "o", "I", None), ("b", 2, 2, "o", "i", None), ("b", 3, 2, "o", None, 1)]
    rows = spark.createDataFrame(lines, "file_name string, file_row_number long, hour int, sales_order_number string, item string, quantity int")
    bronze_rows = rows.withColumn("stg_modified_ts", F.timestamp_seconds(F.col("hour") * 3600)).withColumn("order_date", F.lit("2024-01-01").cast("date")).withColumn("unitprice", F.lit(1))
    got = {(r.file_name, r.file_row_number): r.repaired_by for r in sales.reject_repairs(bronze_rows).collect()}
    assert got == {("a", 1): "c", ("e", 2): None, ("a", 2): None, ("a", 3): None, ("b", 2): "c"}
