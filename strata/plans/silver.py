"""Silver tables: cleaned text, normalised codes, one current row per key.

Builders take bronze DataFrames and return (silver rows, quarantined rows); nothing is
collected. "Latest version per key" is a top-1 per key (``row_number() = 1``), which Spark limits
map-side before the shuffle, so only one candidate per key and task crosses the network
even when a key repeats many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.casts import clean_text, trim_ws
from strata.lake import Lake
from strata.session import ensure_utc, read_table, spread
from strata.sources import keyvalue

QUARANTINE_REASON = "null_key"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (exact duplicates count once).

    Versions that tie on ``order`` but differ elsewhere are ranked by their remaining
    columns in table order, greatest first and NULL last, so the choice never depends on
    partitioning. ``row_number() = 1`` lets Spark keep only each task's best row per key
    before the shuffle (a partial ``WindowGroupLimit``), so a key repeated many times costs
    one row per task on the network.
    """
    named = [o for o in order if isinstance(o, str)]
    rest = [c for c in df.columns if c not in keys and c not in named and not _is_map(df, c)]
    by = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    by += [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _is_map(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "map"


def split_null_keys(df: DataFrame, keys: Sequence[str], table: str) -> tuple[DataFrame, DataFrame]:
    """(rows with every key part set, rows with a NULL key part and a reason)."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = df.where(null_key).select(
        F.lit(table).alias("table_name"), F.lit(QUARANTINE_REASON).alias("reason"), F.to_json(F.struct(*df.columns)).alias("row")
    )
    return df.where(~null_key), bad


def _clean(df: DataFrame, lower: Sequence[str] = (), upper: Sequence[str] = (), skip: Sequence[str] = ()) -> DataFrame:
    """Trims every text column ('' becomes NULL), then applies case rules."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "string" and f.name not in skip:
            c = clean_text(c)
            if f.name in lower:
                c = F.lower(c)
            elif f.name in upper:
                c = F.upper(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def users(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts with trimmed text, lower-cased email/status/tier and upper-cased country."""
    cleaned = _clean(accounts, lower=("email", "status", "loyalty_tier"), upper=("country_code",))
    good, bad = split_null_keys(cleaned, ["user_id"], "users")
    return latest_per_key(good, ["user_id"], ["updated_at"]), bad


def clean_orders(headers: DataFrame) -> DataFrame:
    return _clean(headers, lower=("status", "channel", "payment_method"), upper=("currency", "coupon_code"))


def orders(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current state per order: latest updated_at, then extract_date, then status."""
    good, bad = split_null_keys(clean_orders(headers), ["order_id"], "orders")
    return latest_per_key(good, ["order_id"], ["updated_at", "extract_date", "status"]), bad


def order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest version per (order, line): updated_at, then extract_date, then quantity."""
    good, bad = split_null_keys(lines, ["order_id", "line_no"], "order_lines")
    return latest_per_key(good, ["order_id", "line_no"], ["updated_at", "extract_date", "quantity"]), bad


def products(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog with trimmed text and a lower-cased product type; one row per product."""
    good, bad = split_null_keys(_clean(catalog, lower=("product_type",)), ["product_id"], "products")
    return latest_per_key(good, ["product_id"], ["updated_at"]), bad


TICKET_ORDER = ("updated_at", "last_exported_at", "export_file")
TOUCH_ORDER = ("exported_at", "export_file")


def ticket_versions(bronze_tickets: DataFrame) -> DataFrame:
    """Every exported version of every ticket, cleaned, with the file that it came in."""
    return bronze_tickets.select(
        "ticket_id", "user_id", F.lower(trim_ws("email")).alias("email"), "order_id", "opened_at",
        "updated_at", "channel", "category", "status", "priority", "csat", "escalated",
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        F.coalesce(
            F.transform(
                "messages",
                lambda m: F.struct(F.try_to_timestamp(m["at"]).alias("at"), m["sender"].alias("sender"), m["body"].alias("body")),
            ),
            F.array().cast("array<struct<at:timestamp,sender:string,body:string>>"),
        ).alias("messages"),
        F.col("exported_at").alias("last_exported_at"),
        "export_file",
    )


def tickets(bronze_tickets: DataFrame) -> DataFrame:
    """Current version per ticket (latest updated_at, then exported_at)."""
    return latest_per_key(ticket_versions(bronze_tickets), ["ticket_id"], TICKET_ORDER).drop("export_file")


def touch_lines(bronze_touches: DataFrame) -> DataFrame:
    """Every exported line of every touch, cleaned, with its export's time and file."""
    return bronze_touches.select(
        "touch_id", "campaign_id", "user_id", "anon_id", "channel", "event", "ts", "cost", "variant",
        F.col("props")["device"].alias("device"), F.col("props")["link"].alias("link"),
        F.col("props")["revenue"].try_cast("decimal(12,2)").alias("revenue"),
        "exported_at", "export_file",
    )


def campaign_touches(bronze_touches: DataFrame) -> DataFrame:
    """One row per touch: the latest-exported line, plus its first export time."""
    t = touch_lines(bronze_touches)
    first = t.groupBy("touch_id").agg(F.min("exported_at").alias("first_exported_at"))
    latest = latest_per_key(t, ["touch_id"], TOUCH_ORDER)
    cols = [c for c in t.columns if c not in ("touch_id", "exported_at", "export_file")]
    return latest.join(first, "touch_id").select("touch_id", *cols, "first_exported_at")


def bronze_touches(spark: SparkSession, tables_root: str) -> tuple[DataFrame, DataFrame]:
    exports = spread(read_table(spark, tables_root, "campaign_exports"))
    rows, bad = keyvalue.ingest(exports, keyvalue.CAMPAIGN_TOUCHES)
    return keyvalue.touch_rows(rows), bad


def bronze_tickets(spark: SparkSession, tables_root: str) -> tuple[DataFrame, DataFrame]:
    return keyvalue.ingest(spread(read_table(spark, tables_root, "ticket_exports")), keyvalue.SUPPORT_TICKETS)


class Silver:
    """Lazy silver DataFrames over the raw tables in ``tables_root`` (computed on use)."""

    def __init__(self, spark: SparkSession, tables_root: str):
        ensure_utc(spark)
        self.spark, self.root = spark, tables_root

    def users(self) -> DataFrame:
        return users(read_table(self.spark, self.root, "user_accounts"))[0]

    def orders(self) -> DataFrame:
        return orders(read_table(self.spark, self.root, "order_headers"))[0]

    def order_lines(self) -> DataFrame:
        return order_lines(read_table(self.spark, self.root, "order_lines"))[0]

    def products(self) -> DataFrame:
        return products(read_table(self.spark, self.root, "product_catalog"))[0]

    def tickets(self) -> DataFrame:
        return tickets(bronze_tickets(self.spark, self.root)[0])

    def touches(self) -> DataFrame:
        return campaign_touches(bronze_touches(self.spark, self.root)[0])


def _publish(spark: SparkSession, name: str, rows: DataFrame, bad: DataFrame | None) -> DataFrame:
    lake = Lake.scratch(spark, f"silver_{name}")
    if bad is not None:
        lake.publish(bad, "silver", f"{name}_quarantine", register=False)
    return lake.publish(rows, "silver", name)


def silver_users(spark: SparkSession, tables_root: str) -> DataFrame:
    """Silver accounts, written as table silver.users (NULL keys to its quarantine)."""
    ensure_utc(spark)
    return _publish(spark, "users", *users(read_table(spark, tables_root, "user_accounts")))


def silver_orders(spark: SparkSession, tables_root: str) -> DataFrame:
    ensure_utc(spark)
    return _publish(spark, "orders", *orders(read_table(spark, tables_root, "order_headers")))


def silver_order_lines(spark: SparkSession, tables_root: str) -> DataFrame:
    ensure_utc(spark)
    return _publish(spark, "order_lines", *order_lines(read_table(spark, tables_root, "order_lines")))


def silver_products(spark: SparkSession, tables_root: str) -> DataFrame:
    ensure_utc(spark)
    return _publish(spark, "products", *products(read_table(spark, tables_root, "product_catalog")))


def silver_tickets(spark: SparkSession, tables_root: str) -> DataFrame:
    ensure_utc(spark)
    rows, bad = bronze_tickets(spark, tables_root)
    return _publish(spark, "tickets", tickets(rows), None)


def silver_campaign_touches(spark: SparkSession, tables_root: str) -> DataFrame:
    ensure_utc(spark)
    rows, _ = bronze_touches(spark, tables_root)
    return _publish(spark, "campaign_touches", campaign_touches(rows), None)


# DuckDB SQL over the raw tables stating each silver table (the white space set is the one
# trimmed by ``clean_text``).
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _c(col: str, case: str = "") -> str:
    inner = f"nullif(trim({col}, {WS}), '')"
    return f"{case}({inner}) AS {col}" if case else f"{inner} AS {col}"


SILVER_USERS_SQL = f"""
SELECT DISTINCT ON (user_id) * FROM (
  SELECT user_id, {_c('email', 'lower')}, {_c('full_name')}, {_c('phone')}, {_c('country_code', 'upper')},
         signup_ts, updated_at, {_c('status', 'lower')}, marketing_opt_in, {_c('loyalty_tier', 'lower')}, birth_date
  FROM user_accounts WHERE user_id IS NOT NULL)
ORDER BY user_id, updated_at DESC NULLS LAST, email DESC NULLS LAST, full_name DESC NULLS LAST, phone DESC NULLS LAST,
  country_code DESC NULLS LAST, signup_ts DESC NULLS LAST, status DESC NULLS LAST, marketing_opt_in DESC NULLS LAST,
  loyalty_tier DESC NULLS LAST, birth_date DESC NULLS LAST"""

SILVER_ORDERS_CLEAN_SQL = f"""
SELECT order_id, user_id, order_ts, {_c('status', 'lower')}, {_c('channel', 'lower')}, {_c('currency', 'upper')},
       subtotal, discount, shipping, total_amount, {_c('payment_method', 'lower')}, {_c('coupon_code', 'upper')},
       updated_at, extract_date
FROM order_headers WHERE order_id IS NOT NULL"""

SILVER_ORDERS_SQL = f"""
SELECT DISTINCT ON (order_id) * FROM ({SILVER_ORDERS_CLEAN_SQL})
ORDER BY order_id, updated_at DESC NULLS LAST, extract_date DESC NULLS LAST, status DESC NULLS LAST,
  user_id DESC NULLS LAST, order_ts DESC NULLS LAST, channel DESC NULLS LAST, currency DESC NULLS LAST,
  subtotal DESC NULLS LAST, discount DESC NULLS LAST, shipping DESC NULLS LAST, total_amount DESC NULLS LAST,
  payment_method DESC NULLS LAST, coupon_code DESC NULLS LAST"""

SILVER_ORDER_LINES_SQL = """
SELECT DISTINCT ON (order_id, line_no) * FROM order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL
ORDER BY order_id, line_no, updated_at DESC NULLS LAST, extract_date DESC NULLS LAST, quantity DESC NULLS LAST,
  product_id DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST"""

SILVER_PRODUCTS_SQL = f"""
SELECT DISTINCT ON (product_id) * FROM (
  SELECT product_id, {_c('sku')}, {_c('product_name')}, {_c('product_type', 'lower')}, {_c('brand')},
         list_price, cost, is_active, updated_at
  FROM product_catalog WHERE product_id IS NOT NULL)
ORDER BY product_id, updated_at DESC NULLS LAST, sku DESC NULLS LAST, product_name DESC NULLS LAST,
  product_type DESC NULLS LAST, brand DESC NULLS LAST, list_price DESC NULLS LAST, cost DESC NULLS LAST,
  is_active DESC NULLS LAST"""


def _kv_valid(table: str, key: str) -> str:
    return f"""
SELECT export_file, exported_at, item FROM {table}
WHERE json_valid(item) AND json_type(item) = 'OBJECT' AND json_type(item, '$.Item') = 'OBJECT'
  AND json_type(item, '$.Item.{key}.S') = 'VARCHAR'"""


BRONZE_TICKETS_SQL = f"""
SELECT export_file, exported_at,
  json_extract_string(item, '$.Item.ticket_id.S') AS ticket_id,
  TRY_CAST(json_extract_string(item, '$.Item.user_id.N') AS BIGINT) AS user_id,
  json_extract_string(item, '$.Item.email.S') AS email,
  TRY_CAST(json_extract_string(item, '$.Item.order_id.N') AS BIGINT) AS order_id,
  TRY_CAST(json_extract_string(item, '$.Item.opened_at.S') AS TIMESTAMP) AS opened_at,
  TRY_CAST(json_extract_string(item, '$.Item.updated_at.S') AS TIMESTAMP) AS updated_at,
  json_extract_string(item, '$.Item.channel.S') AS channel,
  json_extract_string(item, '$.Item.category.S') AS category,
  json_extract_string(item, '$.Item.status.S') AS status,
  TRY_CAST(json_extract_string(item, '$.Item.priority.N') AS INTEGER) AS priority,
  TRY_CAST(json_extract_string(item, '$.Item.csat.N') AS INTEGER) AS csat,
  TRY_CAST(json_extract(item, '$.Item.escalated.BOOL') AS BOOLEAN) AS escalated,
  json_extract_string(item, '$.Item.tags.L[*].S') AS tags,
  list_transform(
    from_json(json_extract(item, '$.Item.messages.L'), '[{{"M":{{"at":{{"S":"VARCHAR"}},"from":{{"S":"VARCHAR"}},"body":{{"S":"VARCHAR"}}}}}}]'),
    lambda m: {{'at': TRY_CAST(m.M.at.S AS TIMESTAMP), 'sender': m.M."from".S, 'body': m.M.body.S}}) AS messages
FROM ({_kv_valid('ticket_exports', 'ticket_id')})"""

SILVER_TICKETS_SQL = f"""
SELECT ticket_id, user_id, lower(trim(email, {WS})) AS email, order_id, opened_at, updated_at, channel, category,
       status, priority, csat, escalated, coalesce(tags, []) AS tags, coalesce(messages, []) AS messages,
       exported_at AS last_exported_at
FROM (SELECT DISTINCT ON (ticket_id) * FROM ({BRONZE_TICKETS_SQL})
      ORDER BY ticket_id, updated_at DESC NULLS LAST, exported_at DESC NULLS LAST, export_file DESC NULLS LAST,
        user_id DESC NULLS LAST, email DESC NULLS LAST, order_id DESC NULLS LAST, opened_at DESC NULLS LAST,
        channel DESC NULLS LAST, category DESC NULLS LAST, status DESC NULLS LAST, priority DESC NULLS LAST,
        csat DESC NULLS LAST, escalated DESC NULLS LAST, tags DESC NULLS LAST, messages DESC NULLS LAST)"""

BRONZE_TOUCHES_SQL = f"""
SELECT export_file, exported_at,
  json_extract_string(item, '$.Item.touch_id.S') AS touch_id,
  json_extract_string(item, '$.Item.campaign_id.S') AS campaign_id,
  TRY_CAST(json_extract_string(item, '$.Item.user_id.N') AS BIGINT) AS user_id,
  json_extract_string(item, '$.Item.anon_id.S') AS anon_id,
  json_extract_string(item, '$.Item.channel.S') AS channel,
  json_extract_string(item, '$.Item.event.S') AS event,
  TRY_CAST(json_extract_string(item, '$.Item.ts.S') AS TIMESTAMP) AS ts,
  TRY_CAST(json_extract_string(item, '$.Item.cost.N') AS DECIMAL(10,4)) AS cost,
  json_extract_string(item, '$.Item.variant.S') AS variant,
  CASE WHEN json_type(item, '$.Item.props.M') = 'OBJECT' THEN
    map_from_entries(list_transform(json_keys(item, '$.Item.props.M'),
      lambda k: {{'k': k, 'v': coalesce(json_extract_string(json_extract(item, '$.Item.props.M'), '$."' || k || '".S'),
                                  json_extract_string(json_extract(item, '$.Item.props.M'), '$."' || k || '".N'),
                                  json_extract_string(json_extract(item, '$.Item.props.M'), '$."' || k || '".BOOL'))}}))
  END AS props
FROM ({_kv_valid('campaign_exports', 'touch_id')})"""

SILVER_CAMPAIGN_TOUCHES_SQL = f"""
WITH b AS ({BRONZE_TOUCHES_SQL}),
first AS (SELECT touch_id, min(exported_at) AS first_exported_at FROM b GROUP BY touch_id),
latest AS (SELECT DISTINCT ON (touch_id) * FROM b ORDER BY touch_id, exported_at DESC NULLS LAST, export_file DESC NULLS LAST,
  campaign_id DESC NULLS LAST, user_id DESC NULLS LAST, anon_id DESC NULLS LAST, channel DESC NULLS LAST,
  event DESC NULLS LAST, ts DESC NULLS LAST, cost DESC NULLS LAST, variant DESC NULLS LAST,
  props['device'] DESC NULLS LAST, props['link'] DESC NULLS LAST, TRY_CAST(props['revenue'] AS DECIMAL(12,2)) DESC NULLS LAST)
SELECT l.touch_id, campaign_id, user_id, anon_id, channel, event, ts, cost, variant,
       props['device'] AS device, props['link'] AS link, TRY_CAST(props['revenue'] AS DECIMAL(12,2)) AS revenue,
       f.first_exported_at
FROM latest l JOIN first f ON l.touch_id = f.touch_id"""
