"""The customer-analytics job with a bookmark for every bronze source.

Each run reads only bronze files that no earlier run has read. Silver tables are stored current
tables, so a run rewrites only what its rows touch, and a version that arrives late never replaces
a newer one. Purchase behaviour is kept as totals per buyer and day: an order that changed takes
back its old share and adds its new one. The other gold tables are built anew from all of silver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans import gold, sales, silver
from strata.plans.analytics_run import publish_gold
from strata.session import ensure_utc
from strata.sources import keyvalue
from strata.streaming.jobs import CurrentTable, file_stream, run_until_caught_up


@dataclass(frozen=True)
class Feed:
    """How the rows of a bronze source become those of its silver table."""

    source: str
    table: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame] | None = None
    beside: tuple[str, ...] = ()  # columns that only choose among versions


def _touches(exports: DataFrame) -> DataFrame:
    lines = silver.touch_lines(keyvalue.touch_rows(keyvalue.ingest(exports, keyvalue.CAMPAIGN_TOUCHES)[0]))
    return lines.withColumn("first_exported_at", F.col("exported_at"))


def _latest_touch(rows: DataFrame) -> DataFrame:
    first = F.min("first_exported_at").over(Window.partitionBy("touch_id"))
    return silver.latest_per_key(rows.withColumn("first_exported_at", first), ["touch_id"], silver.TOUCH_ORDER)


FEEDS = {
    "silver_users": Feed("user_accounts", "users", ("user_id",), ("updated_at",), lambda b: silver.users(b)[0]),
    "silver_orders": Feed("order_headers", "orders", ("order_id",), ("updated_at", "extract_date", "status"), lambda b: silver.orders(b)[0]),
    "silver_order_lines": Feed("order_lines", "order_lines", ("order_id", "line_no"), ("updated_at", "extract_date", "quantity"), lambda b: silver.order_lines(b)[0]),
    "silver_products": Feed("product_catalog", "products", ("product_id",), ("updated_at",), lambda b: silver.products(b)[0]),
    "silver_tickets": Feed(
        "ticket_exports", "tickets", ("ticket_id",), silver.TICKET_ORDER, lambda b: silver.ticket_versions(keyvalue.ingest(b, keyvalue.SUPPORT_TICKETS)[0]), beside=("export_file",)
    ),
    "silver_campaign_touches": Feed("campaign_exports", "campaign_touches", ("touch_id",), silver.TOUCH_ORDER, _touches, _latest_touch, ("exported_at", "export_file")),
}


def changed_days(orders: CurrentTable, batch: DataFrame) -> DataFrame:
    """What ``batch`` changes in its buyers' days, against the orders stored before it."""
    before = orders.beside(batch).join(batch.select(*orders.keys).distinct(), list(orders.keys), "left_semi").select(*batch.columns)
    after = silver.latest_per_key(before.unionByName(batch), orders.keys, orders.order)
    return gold.sum_order_days(gold.order_day_shares(before, -1).unionByName(gold.order_day_shares(after)))


def run_incremental(spark: SparkSession, bronze: Mapping[str, str], state: str, lake: Lake) -> DataFrame:
    """One run over what is new in the folders ``bronze`` (source name to folder of Parquet files).

    ``state`` keeps bookmarks and stored tables from run to run. Returns (layer, table_name,
    rows_read, row_count), rows_read being the bronze rows that this run read.
    """
    ensure_utc(spark)
    days = CurrentTable(f"{state}/order_days", f"{state}/staging/order_days", ("user_id", "order_date"), combine=gold.sum_order_days)
    counts, tables, read = [], {}, {}
    for name, feed in FEEDS.items():
        current = CurrentTable(f"{lake.folder('silver', feed.table)}", f"{state}/staging/{feed.table}", feed.keys, feed.order, combine=feed.combine)
        schema = spark.read.parquet(bronze[feed.source]).schema

        def take(batch: DataFrame, batch_id: int, name: str = name, feed: Feed = feed, current: CurrentTable = current) -> None:
            read[name] = batch.count()
            rows = feed.clean(batch)
            if name == "silver_orders":
                # Stored before the orders change, so that a repeated batch does not lose what they were.
                path = f"{state}/staging/changed-days/batch-{batch_id:08d}"
                changed = sales.write_once(changed_days(current, rows), path)
                current.upsert(rows, batch_id)
                days.upsert(changed, batch_id)
            else:
                current.upsert(rows, batch_id)

        run_until_caught_up(file_stream(spark, bronze[feed.source], schema, files_per_batch=None), f"{state}/bookmarks/{feed.source}", take)
        lake.register("silver", feed.table, current.path, partitioned=True)
        tables[feed.table] = spark.read.parquet(current.path).drop("bucket", *feed.beside)
        counts.append(("silver", name, read.get(name, 0), tables[feed.table].count()))
    users, orders, lines, products, tickets, touches = tables.values()
    behavior = gold.behavior_of_days(users, spark.read.parquet(days.path), gold.as_of_date(orders))
    counts += [(layer, name, None, rows) for layer, name, rows in publish_gold(lake, behavior, users, orders, lines, products, tickets, touches)]
    return spark.createDataFrame(counts, "layer string, table_name string, rows_read bigint, row_count bigint")
