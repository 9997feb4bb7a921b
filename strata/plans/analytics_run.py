"""The whole customer-analytics job: silver tables from bronze, then every gold table from
silver, all published in the catalog (databases ``silver`` and ``gold``).

Silver is written first and read back, so each gold table is computed from stored silver
tables (short lineage, no recomputation of the cleaning per gold table). Gold schemas are
logged, not applied: when a gold table's new schema differs from its registered one, the
difference goes to ``gold/_schema_drift`` and the catalog entry is left as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.lake import Lake
from strata.plans import gold, silver
from strata.session import ensure_utc, read_table

DRIFT_TABLE = "_schema_drift"


def schema_changes(table: str, old: dict[str, str] | None, new: dict[str, str]) -> list[tuple]:
    """(table, column, change, old_type, new_type) rows between two column->type maps."""
    if old is None:
        return [(table, None, "table_added", None, None)]
    rows = []
    for c, t in new.items():
        if c not in old:
            rows.append((table, c, "added", None, t))
        elif old[c] != t:
            rows.append((table, c, "retyped", old[c], t))
    for c, t in old.items():
        if c not in new:
            rows.append((table, c, "removed", t, None))
    return rows


def publish_gold_logged(lake: Lake, name: str, df: DataFrame, partition_by=()) -> DataFrame:
    """Writes a gold table and shows it in the catalog.

    A table that was registered before keeps its columns there; a change of them is logged.
    """
    spark = lake.spark
    written = lake.publish(df, "gold", name, partition_by, register=False)
    path = lake.path("gold", name)
    new = {f.name: f.dataType.simpleString() for f in written.schema.fields}
    old = None
    if spark.catalog.tableExists(f"gold.{name}"):
        old = {f.name: f.dataType.simpleString() for f in spark.table(f"gold.{name}").schema.fields}
        lake.relocate("gold", name, path, partitioned=bool(partition_by))
    else:
        lake.register("gold", name, path, partitioned=bool(partition_by))
    changes = schema_changes(name, old, new)
    if changes and old is not None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        log = spark.createDataFrame(
            [(now, *r) for r in changes],
            "logged_at timestamp, table_name string, column_name string, change string, old_type string, new_type string",
        )
        lake.append(log, "gold", DRIFT_TABLE)
    return written


def run(spark: SparkSession, tables_root: str, lake: Lake) -> DataFrame:
    """Builds and publishes all silver and gold tables; returns (layer, table_name, row_count)."""
    ensure_utc(spark)
    counts: list[tuple[str, str, int]] = []

    def put_silver(query: str, table: str, rows: DataFrame) -> DataFrame:
        out = lake.publish(rows, "silver", table)
        counts.append(("silver", query, out.count()))
        return out

    users = put_silver("silver_users", "users", silver.users(read_table(spark, tables_root, "user_accounts"))[0])
    orders = put_silver("silver_orders", "orders", silver.orders(read_table(spark, tables_root, "order_headers"))[0])
    lines = put_silver("silver_order_lines", "order_lines", silver.order_lines(read_table(spark, tables_root, "order_lines"))[0])
    products = put_silver("silver_products", "products", silver.products(read_table(spark, tables_root, "product_catalog"))[0])
    tickets = put_silver("silver_tickets", "tickets", silver.tickets(silver.bronze_tickets(spark, tables_root)[0]))
    touches = put_silver(
        "silver_campaign_touches", "campaign_touches", silver.campaign_touches(silver.bronze_touches(spark, tables_root)[0])
    )

    counts += publish_gold(lake, gold.purchase_behavior(users, orders), users, orders, lines, products, tickets, touches)
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def publish_gold(
    lake: Lake, behavior: DataFrame, users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, tickets: DataFrame, touches: DataFrame
) -> list[tuple[str, str, int]]:
    """Every gold table from the silver ones; returns ('gold', name, rows) for each."""
    counts = []

    def put_gold(name: str, df: DataFrame, partition_by=()) -> DataFrame:
        out = publish_gold_logged(lake, name, df, partition_by)
        counts.append(("gold", name, out.count()))
        return out

    behavior = put_gold("purchase_behavior", behavior)
    put_gold("rfm_scores", gold.rfm_scores(behavior))
    put_gold("churn_features", gold.churn_features(users, orders))
    put_gold("churn_prediction", gold.churn_prediction(users, orders))
    put_gold("omni_channel_engagement", gold.omni_channel_engagement(users, orders, tickets, touches))
    put_gold("fraud_detection", gold.fraud_detection(users, orders))
    put_gold("pricing_trends", gold.pricing_trends(lines, orders, products), ["month"])
    return counts


def customer_analytics_run(spark: SparkSession, tables_root: str) -> DataFrame:
    """The whole job into a fresh lake folder."""
    return run(spark, tables_root, Lake.scratch(spark, "analytics"))


def _count(layer: str, name: str, sql: str) -> str:
    return f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({sql})"


def _analytics_sql() -> str:
    from strata.plans import gold_jobs

    parts = [
        _count("silver", "silver_users", silver.SILVER_USERS_SQL),
        _count("silver", "silver_orders", silver.SILVER_ORDERS_SQL),
        _count("silver", "silver_order_lines", silver.SILVER_ORDER_LINES_SQL),
        _count("silver", "silver_products", silver.SILVER_PRODUCTS_SQL),
        _count("silver", "silver_tickets", silver.SILVER_TICKETS_SQL),
        _count("silver", "silver_campaign_touches", silver.SILVER_CAMPAIGN_TOUCHES_SQL),
        _count("gold", "purchase_behavior", gold_jobs.PURCHASE_BEHAVIOR_SQL),
        _count("gold", "rfm_scores", gold_jobs.RFM_SCORES_SQL),
        _count("gold", "churn_features", gold_jobs.CHURN_FEATURES_SQL),
        # Every user with a buying order gets a churn probability, as every such user has an RFM row.
        _count("gold", "churn_prediction", gold_jobs.RFM_SCORES_SQL),
        _count("gold", "omni_channel_engagement", gold_jobs.OMNI_CHANNEL_ENGAGEMENT_SQL),
        _count("gold", "fraud_detection", gold_jobs.FRAUD_DETECTION_SQL),
        _count("gold", "pricing_trends", gold_jobs.PRICING_TRENDS_SQL),
    ]
    return "\nUNION ALL\n".join(parts)


CUSTOMER_ANALYTICS_RUN_SQL = _analytics_sql()
