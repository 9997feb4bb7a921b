"""Runs over newly arrived rows only, against the same tables built from everything at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans import gold, silver
from strata.session import read_table
from strata.sources import keyvalue
from strata.streaming import analytics, jobs
from strata.streaming.jobs import CurrentTable

def rows_of(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def test_second_run_leaves_what_a_full_run_builds(spark, workdir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    by = {"order_headers": "extract_date", "order_lines": "extract_date", "ticket_exports": "exported_at", "campaign_exports": "exported_at"}
    bronze = {feed.source: f"{workdir}/bronze/{feed.source}" for feed in analytics.FEEDS.values()}
    lake = Lake(spark, f"{workdir}/lake")
    for late in (False, True):
        for table, folder in bronze.items():
            rows = read_table(spark, source, table)
            if table in by:
                # Late rows hold older versions as well, since every third file comes late.
                rows = rows.where((F.pmod(F.hash(by[table]), F.lit(3)) == 0) == F.lit(late))
            if table in by or not late:
                rows.write.mode("append").parquet(folder)
        read = {r.table_name: r.rows_read for r in analytics.run_incremental(spark, bronze, f"{workdir}/state", lake).collect()}
    assert read["silver_users"] == 0 < read["silver_orders"] < read_table(spark, source, "order_headers").count()
    whole = silver.Silver(spark, source)
    for table, wanted in (("orders", whole.orders()), ("order_lines", whole.order_lines()), ("tickets", whole.tickets()), ("campaign_touches", whole.touches())):
        assert rows_of(spark.table(f"silver.{table}").select(wanted.columns)) == rows_of(wanted), table
    assert rows_of(spark.table("gold.purchase_behavior")) == rows_of(gold.purchase_behavior(whole.users(), whole.orders()))


def test_changed_order_takes_back_its_share(spark, workdir):
    orders = CurrentTable(f"{workdir}/orders", f"{workdir}/staging", ("order_id",), ("updated_at",))

    def batch(*rows):
        return spark.createDataFrame(rows, "order_id int, user_id int, at string, status string, total string, updated_at int").selectExpr(
            "order_id", "user_id", "timestamp(at) AS order_ts", "status", "cast(total AS decimal(12,2)) AS total_amount", "updated_at"
        )

    def changes(rows):
        return {(r.user_id, str(r.order_date)): (r.order_count, r.priced, float(r.spend)) for r in analytics.changed_days(orders, rows).collect()}

    first = batch((1, 7, "2024-01-01", "paid", "10", 1), (2, 7, "2024-01-01", None, None, 1), (3, None, "2024-01-01", "paid", "5", 1))
    assert changes(first) == {(7, "2024-01-01"): (2, 1, 10.0)}
    orders.upsert(first, 0)
    # One order moves to another day and amount, one is cancelled, and an older version changes nothing.
    second = batch((1, 7, "2024-01-02", "paid", "12", 2), (2, 7, "2024-01-01", "cancelled", None, 2), (1, 7, "2024-01-05", "paid", "99", 0))
    assert changes(second) == {(7, "2024-01-01"): (-2, -1, -10.0), (7, "2024-01-02"): (1, 1, 12.0)}


def counting(spark, df):
    """``df``, and an accumulator of how many of its rows are worked out."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), seen


def test_upsert_works_a_batch_out_once(spark, workdir):
    table = CurrentTable(f"{workdir}/table", f"{workdir}/staging", ("k",), ("v",))
    for batch_id, rows in enumerate(([(1, 1), (2, 1)], [(2, 2), (2, 0), (3, 1)])):
        batch, seen = counting(spark, spark.createDataFrame(rows, "k int, v int"))
        table.upsert(batch, batch_id)
        assert seen.value == len(rows)
    assert sorted(map(tuple, table.read(spark, batch.schema).collect())) == [(1, 1), (2, 2), (3, 1)]


def test_ticket_stream_parses_each_line_once(spark, workdir, monkeypatch):
    """Invented export lines, one of them broken."""
    parse, counters = keyvalue.parse, []

    def counted(exports, spec):
        exports, seen = counting(spark, exports)
        counters.append(seen)
        return parse(exports, spec)

    monkeypatch.setattr(keyvalue, "parse", counted)
    items = [f'{{"Item": {{"ticket_id": {{"S": "t{k}"}}, "status": {{"S": "open"}}}}}}' for k in range(3)] + ["{broken"]
    args = (spark, f"{workdir}/arrivals", f"{workdir}/checkpoint", f"{workdir}/table", f"{workdir}/quarantine")
    for day in (1, 2):
        rows = spark.createDataFrame([(f"e{day}", item) for item in items], "export_file string, item string")
        rows = rows.select("export_file", F.lit(f"2024-01-0{day}").cast("timestamp").alias("exported_at"), "item")
        rows.coalesce(1).write.mode("append").parquet(f"{workdir}/arrivals")
        found = jobs.stream_current_tickets(*args)
    assert [seen.value for seen in counters] == [4, 4]
    assert sorted((r.ticket_id, r.status, r.last_exported_at.day) for r in found.collect()) == [(f"t{k}", "open", 2) for k in range(3)]
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 2
