"""Gold and analytics jobs over the raw tables of a lake folder: each function takes
(spark, tables_root), builds the silver inputs it needs and returns the gold DataFrame.
Jobs that publish a gold table write it to a fresh lake folder and return the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.lake import Lake
from strata.plans import gold, silver
from strata.plans.silver import Silver
from strata.session import read_table


def _publish(spark: SparkSession, name: str, df: DataFrame, partition_by=()) -> DataFrame:
    return Lake.scratch(spark, f"gold_{name}").publish(df, "gold", name, partition_by)


def purchase_behavior(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return _publish(spark, "purchase_behavior", gold.purchase_behavior(s.users(), s.orders()))


def rfm_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    behavior = _publish(spark, "purchase_behavior", gold.purchase_behavior(s.users(), s.orders()))
    return gold.rfm_scores(behavior)


def churn_features(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    feats = gold.churn_features(s.users(), s.orders())
    return _publish(spark, "churn_features", feats)


def churn_prediction(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return _publish(spark, "churn_prediction", gold.churn_prediction(s.users(), s.orders()))


def omni_channel_engagement(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    out = gold.omni_channel_engagement(s.users(), s.orders(), s.tickets(), s.touches())
    return _publish(spark, "omni_channel_engagement", out)


def fraud_detection(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return _publish(spark, "fraud_detection", gold.fraud_detection(s.users(), s.orders()))


def pricing_trends(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    out = gold.pricing_trends(s.order_lines(), s.orders(), s.products())
    return _publish(spark, "pricing_trends", out, ["month"]).select(
        "product_type", "month", "weighted_unit_price", "min_unit_price", "max_unit_price", "mean_discount_pct",
        "units", "change_vs_prior_month", "avg_3_months",
    )


def product_price_alerts(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.product_price_alerts(s.order_lines(), s.orders())


def daily_sales_kpis(spark: SparkSession, tables_root: str) -> DataFrame:
    return gold.daily_sales_kpis(Silver(spark, tables_root).orders())


def cohort_retention(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.cohort_retention(s.users(), s.orders())


def top_products_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.top_products_monthly(s.order_lines(), s.orders(), s.users(), s.products())


def sales_cube_type_channel(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.sales_cube_type_channel(s.order_lines(), s.orders(), s.users(), s.products())


def order_total_quantiles(spark: SparkSession, tables_root: str) -> DataFrame:
    return gold.order_total_quantiles(Silver(spark, tables_root).orders())


def order_status_history(spark: SparkSession, tables_root: str) -> DataFrame:
    headers = silver.clean_orders(read_table(spark, tables_root, "order_headers"))
    return Lake.scratch(spark, "order_history").publish(gold.order_status_history(headers), "silver", "order_history")


def order_fulfilment_times(spark: SparkSession, tables_root: str) -> DataFrame:
    headers = silver.clean_orders(read_table(spark, tables_root, "order_headers"))
    return gold.order_fulfilment_times(gold.order_status_history(headers), Silver(spark, tables_root).orders())


def order_total_reconciliation(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.order_total_reconciliation(s.orders(), s.order_lines())


def referential_integrity_check(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.referential_integrity_check(s.orders(), s.order_lines(), s.products(), s.users())


def campaign_funnel(spark: SparkSession, tables_root: str) -> DataFrame:
    return gold.campaign_funnel(Silver(spark, tables_root).touches())


def campaign_ab_test(spark: SparkSession, tables_root: str) -> DataFrame:
    return gold.campaign_ab_test(Silver(spark, tables_root).touches())


def campaign_attribution(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.campaign_attribution(s.users(), s.orders(), s.touches())


def approx_campaign_reach(spark: SparkSession, tables_root: str) -> DataFrame:
    return gold.approx_campaign_reach(Silver(spark, tables_root).touches())


def late_touch_report(spark: SparkSession, tables_root: str) -> DataFrame:
    return gold.late_touch_report(silver.bronze_touches(spark, tables_root)[0])


def ticket_sla(spark: SparkSession, tables_root: str) -> DataFrame:
    bronze = silver.bronze_tickets(spark, tables_root)[0]
    return gold.ticket_sla(silver.tickets(bronze), bronze)


def support_ticket_metrics(spark: SparkSession, tables_root: str) -> DataFrame:
    bronze = silver.bronze_tickets(spark, tables_root)[0]
    tickets = silver.tickets(bronze)
    return gold.support_ticket_metrics(tickets, gold.ticket_sla(tickets, bronze))


def support_contact_rate(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.support_contact_rate(s.users(), s.orders(), s.tickets())


def ticket_messages_flat(spark: SparkSession, tables_root: str) -> DataFrame:
    return gold.ticket_messages_flat(Silver(spark, tables_root).tickets())


def customer_360(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    return gold.customer_360(s.users(), s.orders(), s.tickets(), s.touches())


# DuckDB SQL over the raw tables stating what each job returns. Silver inputs are the
# silver module's statements; times are read in UTC.
_SILVER = f"""
U AS ({silver.SILVER_USERS_SQL}),
O AS ({silver.SILVER_ORDERS_SQL}),
L AS ({silver.SILVER_ORDER_LINES_SQL}),
P AS ({silver.SILVER_PRODUCTS_SQL}),
BO AS (SELECT *, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
              CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month
       FROM O WHERE user_id IN (SELECT user_id FROM U) AND coalesce(status, '') <> 'cancelled'),
LATEST AS (SELECT max(CAST(order_ts AT TIME ZONE 'UTC' AS DATE)) AS as_of FROM O)"""
_TICKETS = f"BT AS ({silver.BRONZE_TICKETS_SQL}), T AS ({silver.SILVER_TICKETS_SQL})"
_TOUCHES = f"""BC AS ({silver.BRONZE_TOUCHES_SQL}), C AS ({silver.SILVER_CAMPAIGN_TOUCHES_SQL}),
CR AS (SELECT *, CASE WHEN user_id IS NOT NULL THEN 'u' || CAST(user_id AS VARCHAR) ELSE 'a' || anon_id END AS recipient FROM C)"""
_LINE_NET = "ROUND(l.quantity * l.unit_price * (1 - coalesce(l.discount_pct, 0) * 0.01), 2)"
_BL = f"""BL AS (SELECT l.*, b.month, b.channel, CAST({_LINE_NET} AS DECIMAL(22,2)) AS line_net
       FROM L l JOIN BO b ON l.order_id = b.order_id WHERE l.quantity > 0)"""


def _hours(a: str, b: str) -> str:
    return f"(epoch_us({a}) - epoch_us({b})) / 3600000000.0"


_PB = """PB AS (
  SELECT u.user_id, count(b.order_id) AS order_count,
         CAST(coalesce(sum(b.total_amount), 0) AS DECIMAL(22,2)) AS total_spend,
         CASE WHEN count(b.total_amount) > 0 THEN CAST(coalesce(sum(b.total_amount), 0) AS DOUBLE) / count(b.total_amount) END AS avg_order_value,
         min(b.order_date) AS first_order_date, max(b.order_date) AS last_order_date,
         CAST((SELECT as_of FROM LATEST) - max(b.order_date) AS INTEGER) AS days_since_last
  FROM U u LEFT JOIN BO b ON u.user_id = b.user_id GROUP BY u.user_id)"""

PURCHASE_BEHAVIOR_SQL = f"WITH {_SILVER}, {_PB} SELECT * FROM PB"


def _score(col: str, q: str) -> str:
    return " + ".join(f"CASE WHEN {q}[{i}] < CAST({col} AS DOUBLE) THEN 1 ELSE 0 END" for i in range(1, 5))


RFM_SCORES_SQL = f"""WITH {_SILVER}, {_PB},
B AS (SELECT user_id, days_since_last AS recency_days, order_count AS frequency, total_spend AS monetary FROM PB WHERE order_count >= 1),
Q AS (SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS r,
             quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS f,
             quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS m FROM B),
S AS (SELECT B.*, CAST(5 - ({_score('recency_days', 'r')}) AS INTEGER) AS r_score,
             CAST(1 + {_score('frequency', 'f')} AS INTEGER) AS f_score,
             CAST(1 + {_score('monetary', 'm')} AS INTEGER) AS m_score FROM B, Q)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell FROM S"""

CHURN_FEATURES_SQL = f"""WITH {_SILVER},
K AS (SELECT as_of, CAST(as_of - INTERVAL 180 DAY AS DATE) AS cutoff FROM LATEST),
E AS (SELECT * FROM BO WHERE order_date <= (SELECT cutoff FROM K)),
G AS (SELECT user_id, avg(order_date - prev) AS mean_gap_days FROM (
        SELECT user_id, order_date, lag(order_date) OVER (PARTITION BY user_id ORDER BY order_ts, order_id) AS prev FROM E)
      WHERE prev IS NOT NULL GROUP BY user_id),
F AS (SELECT user_id, CAST((SELECT cutoff FROM K) - max(order_date) AS INTEGER) AS recency_days, count(*) AS frequency,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS monetary FROM E GROUP BY user_id)
SELECT F.user_id, recency_days, frequency, monetary, CAST(G.mean_gap_days AS DOUBLE) AS mean_gap_days,
       CASE WHEN EXISTS (SELECT 1 FROM BO b WHERE b.user_id = F.user_id AND b.order_date > (SELECT cutoff FROM K)
                         AND b.order_date <= (SELECT as_of FROM K)) THEN 0 ELSE 1 END AS churned
FROM F LEFT JOIN G ON F.user_id = G.user_id"""

_COLS = ["orders_web", "orders_mobile_app", "orders_store", "orders_marketplace", "orders_phone", "support_tickets",
         "campaign_email", "campaign_sms", "campaign_push", "campaign_social", "campaign_display"]

OMNI_CHANNEL_ENGAGEMENT_SQL = f"""WITH {_SILVER}, {_TICKETS}, {_TOUCHES},
A AS (
  SELECT user_id, order_ts AT TIME ZONE 'UTC' AS ts, 'orders_' || channel AS col FROM O
  WHERE channel IN ('web', 'mobile_app', 'store', 'marketplace', 'phone')
  UNION ALL SELECT user_id, opened_at, 'support_tickets' FROM T WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, ts, 'campaign_' || channel FROM C
  WHERE event IN ('open', 'click', 'convert') AND channel IN ('email', 'sms', 'push', 'social', 'display')),
G AS (SELECT user_id, {", ".join(f"count(*) FILTER (WHERE col = '{c}') AS {c}" for c in _COLS)},
             min(ts) AS first_touch_ts, max(ts) AS last_touch_ts, first(col ORDER BY ts DESC, col DESC) AS latest_channel
      FROM A WHERE user_id IN (SELECT user_id FROM U) GROUP BY user_id)
SELECT user_id, {", ".join(_COLS)}, CAST({" + ".join(f"CASE WHEN {c} > 0 THEN 1 ELSE 0 END" for c in _COLS)} AS INTEGER) AS channels_used,
       first_touch_ts, last_touch_ts, latest_channel FROM G"""

FRAUD_DETECTION_SQL = f"""WITH {_SILVER},
X AS (SELECT order_id, user_id, order_ts, total_amount, datediff('day', DATE '1970-01-01', order_date) AS dn
      FROM BO WHERE total_amount IS NOT NULL),
W AS (SELECT *, count(*) OVER w AS prior_orders, sum(total_amount) OVER w AS prior_sum,
             count(*) OVER (PARTITION BY user_id ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_in_7_days
      FROM X WINDOW w AS (PARTITION BY user_id ORDER BY order_ts, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
R AS (SELECT order_id, user_id, order_ts, total_amount, prior_orders,
             CASE WHEN prior_orders > 0 THEN CAST(prior_sum AS DOUBLE) / prior_orders END AS prior_mean_amount, orders_in_7_days,
             coalesce(prior_orders >= 5 AND total_amount * prior_orders > 2 * prior_sum, false) AS amount_flag,
             orders_in_7_days >= 2 AS frequency_flag FROM W)
SELECT * FROM R WHERE amount_flag OR frequency_flag"""

_PL = """PL AS (SELECT l.*, CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month
       FROM L l JOIN O o ON l.order_id = o.order_id WHERE l.quantity > 0)"""

PRICING_TRENDS_SQL = f"""WITH {_SILVER}, {_PL},
M AS (SELECT p.product_type, month, CAST(sum(quantity * unit_price) AS DOUBLE) / sum(quantity) AS weighted_unit_price,
             min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
             avg(CAST(coalesce(discount_pct, 0) AS DOUBLE)) AS mean_discount_pct, CAST(sum(quantity) AS BIGINT) AS units
      FROM PL JOIN P p ON PL.product_id = p.product_id WHERE p.product_type IS NOT NULL GROUP BY ALL)
SELECT m.*, m.weighted_unit_price / pr.weighted_unit_price - 1 AS change_vs_prior_month,
       (SELECT avg(x.weighted_unit_price) FROM M x WHERE x.product_type = m.product_type
          AND x.month BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month) AS avg_3_months
FROM M m LEFT JOIN M pr ON pr.product_type = m.product_type AND pr.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

PRODUCT_PRICE_ALERTS_SQL = f"""WITH {_SILVER}, {_PL},
M AS (SELECT product_id, month, CAST(sum(quantity * unit_price) AS DOUBLE) / sum(quantity) AS weighted_unit_price FROM PL GROUP BY ALL),
J AS (SELECT m.product_id, m.month, m.weighted_unit_price, pr.weighted_unit_price AS prior_weighted_price,
             m.weighted_unit_price / pr.weighted_unit_price - 1 AS change
      FROM M m JOIN M pr ON pr.product_id = m.product_id AND pr.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
SELECT * FROM J WHERE abs(change) >= 0.15"""

DAILY_SALES_KPIS_SQL = f"""WITH {_SILVER}
SELECT CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date, channel,
       count(*) FILTER (WHERE coalesce(status, '') <> 'cancelled') AS orders,
       count(DISTINCT user_id) FILTER (WHERE coalesce(status, '') <> 'cancelled') AS buyers,
       CAST(coalesce(sum(total_amount) FILTER (WHERE coalesce(status, '') <> 'cancelled'), 0) AS DECIMAL(22,2)) AS revenue,
       CASE WHEN count(total_amount) FILTER (WHERE coalesce(status, '') <> 'cancelled') > 0 THEN
         CAST(coalesce(sum(total_amount) FILTER (WHERE coalesce(status, '') <> 'cancelled'), 0) AS DOUBLE)
         / count(total_amount) FILTER (WHERE coalesce(status, '') <> 'cancelled') END AS avg_order_value,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled
FROM O GROUP BY ALL"""

COHORT_RETENTION_SQL = f"""WITH {_SILVER},
UM AS (SELECT DISTINCT user_id, month FROM BO),
CO AS (SELECT user_id, min(month) AS cohort_month FROM UM GROUP BY user_id),
SZ AS (SELECT cohort_month, count(*) AS cohort_size FROM CO GROUP BY ALL),
AC AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, um.month) AS INTEGER) AS month_offset, count(*) AS active_users
       FROM UM um JOIN CO c ON um.user_id = c.user_id GROUP BY ALL)
SELECT AC.cohort_month, month_offset, cohort_size, active_users, active_users / cohort_size AS retention
FROM AC JOIN SZ ON AC.cohort_month = SZ.cohort_month"""

TOP_PRODUCTS_MONTHLY_SQL = f"""WITH {_SILVER}, {_BL},
PM AS (SELECT month, product_id, CAST(sum(line_net) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units FROM BL GROUP BY ALL),
R AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM PM)
SELECT R.month, R.rank, R.product_id, p.product_name, R.revenue, R.units FROM R LEFT JOIN P p ON R.product_id = p.product_id WHERE rank <= 10"""

SALES_CUBE_TYPE_CHANNEL_SQL = f"""WITH {_SILVER}, {_BL}
SELECT p.product_type, BL.channel, grouping(p.product_type) = 1 AS all_types, grouping(BL.channel) = 1 AS all_channels,
       CAST(sum(line_net) AS DECIMAL(22,2)) AS revenue, count(*) AS lines
FROM BL LEFT JOIN P p ON BL.product_id = p.product_id GROUP BY CUBE (p.product_type, BL.channel)"""

_HIST = f"""V AS (SELECT DISTINCT ON (order_id, updated_at) * FROM ({silver.SILVER_ORDERS_CLEAN_SQL})
       ORDER BY order_id, updated_at, extract_date DESC NULLS LAST, status DESC NULLS LAST, user_id DESC NULLS LAST,
         order_ts DESC NULLS LAST, channel DESC NULLS LAST, currency DESC NULLS LAST, subtotal DESC NULLS LAST,
         discount DESC NULLS LAST, shipping DESC NULLS LAST, total_amount DESC NULLS LAST,
         payment_method DESC NULLS LAST, coupon_code DESC NULLS LAST),
H AS (SELECT order_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to,
             status, total_amount FROM V)"""

ORDER_STATUS_HISTORY_SQL = f"WITH {_HIST} SELECT *, valid_to IS NULL AS is_current FROM H"

ORDER_FULFILMENT_TIMES_SQL = f"""WITH {_SILVER}, {_HIST},
F AS (SELECT order_id, min(valid_from) FILTER (WHERE status = 'paid') AS paid_at,
             min(valid_from) FILTER (WHERE status = 'shipped') AS shipped_at,
             min(valid_from) FILTER (WHERE status = 'delivered') AS delivered_at FROM H GROUP BY order_id)
SELECT o.order_id, o.channel, o.order_ts, F.paid_at, F.shipped_at, F.delivered_at,
       {_hours('F.shipped_at', 'o.order_ts')} AS hours_to_ship, {_hours('F.delivered_at', 'o.order_ts')} AS hours_to_deliver
FROM O o LEFT JOIN F ON o.order_id = F.order_id"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""WITH {_SILVER},
S AS (SELECT l.order_id, CAST(sum({_LINE_NET}) AS DECIMAL(22,2)) AS lines_subtotal FROM L l GROUP BY ALL),
J AS (SELECT o.order_id, o.subtotal, S.lines_subtotal, o.total_amount,
             CAST(o.subtotal - o.discount + o.shipping AS DECIMAL(14,2)) AS expected_total FROM O o LEFT JOIN S ON o.order_id = S.order_id)
SELECT order_id, 'no_lines' AS issue, subtotal, lines_subtotal, total_amount, expected_total FROM J WHERE lines_subtotal IS NULL
UNION ALL SELECT order_id, 'subtotal_mismatch', subtotal, lines_subtotal, total_amount, expected_total FROM J
  WHERE lines_subtotal IS NOT NULL AND lines_subtotal <> subtotal
UNION ALL SELECT order_id, 'total_missing', subtotal, lines_subtotal, total_amount, expected_total FROM J WHERE total_amount IS NULL
UNION ALL SELECT order_id, 'total_mismatch', subtotal, lines_subtotal, total_amount, expected_total FROM J WHERE total_amount <> expected_total"""

REFERENTIAL_INTEGRITY_CHECK_SQL = f"""WITH {_SILVER}
SELECT 'line_product' AS check_name, order_id, line_no, product_id AS missing_id FROM L WHERE product_id NOT IN (SELECT product_id FROM P)
UNION ALL SELECT 'line_order', order_id, line_no, order_id FROM L WHERE order_id NOT IN (SELECT order_id FROM O)
UNION ALL SELECT 'order_user', order_id, CAST(NULL AS INTEGER), user_id FROM O
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM U)"""

CAMPAIGN_FUNNEL_SQL = f"""WITH {_TOUCHES}
SELECT campaign_id,
  count(DISTINCT recipient) FILTER (WHERE event = 'sent') AS recipients,
  count(DISTINCT recipient) FILTER (WHERE event IN ('delivered', 'impression')) AS delivered,
  count(DISTINCT recipient) FILTER (WHERE event = 'open') AS opened,
  count(DISTINCT recipient) FILTER (WHERE event = 'click') AS clicked,
  count(DISTINCT recipient) FILTER (WHERE event = 'convert') AS converted,
  count(DISTINCT recipient) FILTER (WHERE event = 'unsubscribe') AS unsubscribed,
  count(DISTINCT recipient) FILTER (WHERE event = 'bounce') AS bounced,
  CASE WHEN delivered > 0 THEN opened / delivered END AS open_rate,
  CASE WHEN opened > 0 THEN clicked / opened END AS click_rate,
  CASE WHEN clicked > 0 THEN converted / clicked END AS conversion_rate,
  CAST(coalesce(sum(revenue) FILTER (WHERE event = 'convert'), 0) AS DECIMAL(22,2)) AS revenue,
  CAST(coalesce(sum(cost) FILTER (WHERE event = 'sent'), 0) AS DECIMAL(20,4)) AS cost
FROM CR GROUP BY campaign_id"""

CAMPAIGN_AB_TEST_SQL = f"""WITH {_TOUCHES},
G AS (SELECT campaign_id,
  count(DISTINCT recipient) FILTER (WHERE variant = 'A' AND event = 'sent') AS recipients_a,
  count(DISTINCT recipient) FILTER (WHERE variant = 'B' AND event = 'sent') AS recipients_b,
  count(DISTINCT recipient) FILTER (WHERE variant = 'A' AND event = 'convert') AS converters_a,
  count(DISTINCT recipient) FILTER (WHERE variant = 'B' AND event = 'convert') AS converters_b
  FROM CR GROUP BY campaign_id),
R AS (SELECT *, converters_a / recipients_a AS rate_a, converters_b / recipients_b AS rate_b,
             (converters_a + converters_b) / (recipients_a + recipients_b) AS p FROM G WHERE recipients_a > 0 AND recipients_b > 0)
SELECT campaign_id, recipients_a, recipients_b, converters_a, converters_b, rate_a, rate_b, rate_b - rate_a AS lift,
       CASE WHEN sqrt(p * (1 - p) * (1 / recipients_a + 1 / recipients_b)) <> 0
            THEN (rate_b - rate_a) / sqrt(p * (1 - p) * (1 / recipients_a + 1 / recipients_b)) END AS z_score
FROM R"""

CAMPAIGN_ATTRIBUTION_SQL = f"""WITH {_SILVER}, {_TOUCHES}
SELECT DISTINCT ON (b.order_id) b.order_id, b.user_id, c.campaign_id, c.touch_id, c.ts AS click_ts,
       {_hours("b.order_ts AT TIME ZONE 'UTC'", 'c.ts')} AS hours_to_order, b.total_amount
FROM BO b JOIN C c ON c.user_id = b.user_id AND c.event = 'click'
 AND c.ts <= b.order_ts AT TIME ZONE 'UTC' AND c.ts > (b.order_ts AT TIME ZONE 'UTC') - INTERVAL 168 HOUR
ORDER BY b.order_id, c.ts DESC, c.touch_id DESC"""

LATE_TOUCH_REPORT_SQL = f"""WITH {_TOUCHES},
FI AS (SELECT touch_id, min(exported_at) AS first_at FROM BC GROUP BY touch_id),
X AS (SELECT BC.*, FI.first_at, {_hours("BC.exported_at AT TIME ZONE 'UTC'", 'BC.ts')} AS lag_h FROM BC JOIN FI ON BC.touch_id = FI.touch_id)
SELECT export_file, count(*) AS lines, count(*) FILTER (WHERE lag_h > 48) AS late_lines, max(lag_h) AS max_lateness_hours,
       count(*) - count(DISTINCT touch_id) FILTER (WHERE first_at >= exported_at) AS repeat_lines
FROM X GROUP BY export_file"""

_SLA = f"""R AS (SELECT ticket_id, min(updated_at) AS resolved_at FROM BT WHERE status IN ('resolved', 'closed') GROUP BY ticket_id),
M AS (SELECT ticket_id, min(m.at) AS reply FROM (SELECT ticket_id, opened_at, unnest(messages) AS m FROM T)
      WHERE m.sender = 'agent' AND m.at >= opened_at GROUP BY ticket_id),
SLA AS (SELECT T.ticket_id, T.opened_at, T.priority, {_hours('M.reply', 'T.opened_at')} * 60 AS first_response_minutes, R.resolved_at,
               {_hours('R.resolved_at', 'T.opened_at')} AS resolution_hours,
               M.reply IS NULL OR {_hours('M.reply', 'T.opened_at')} * 60 > 1440 AS sla_breached
        FROM T LEFT JOIN R ON T.ticket_id = R.ticket_id LEFT JOIN M ON T.ticket_id = M.ticket_id)"""

TICKET_SLA_SQL = f"WITH {_TICKETS}, {_SLA} SELECT * FROM SLA"

SUPPORT_TICKET_METRICS_SQL = f"""WITH {_TICKETS}, {_SLA}
SELECT T.category, T.channel, count(*) AS tickets, count(*) FILTER (WHERE status IN ('open', 'pending')) AS open_now,
       count(*) FILTER (WHERE status IN ('resolved', 'closed')) AS resolved, count(csat) AS csat_responses,
       avg(csat) AS mean_csat,
       CASE WHEN count(escalated) > 0 THEN count(*) FILTER (WHERE escalated) / count(escalated) END AS escalated_share,
       avg(SLA.resolution_hours) AS mean_resolution_hours
FROM T LEFT JOIN SLA ON T.ticket_id = SLA.ticket_id GROUP BY T.category, T.channel"""

SUPPORT_CONTACT_RATE_SQL = f"""WITH {_SILVER}, {_TICKETS},
A AS (SELECT month, count(*) AS n FROM BO GROUP BY month),
B AS (SELECT CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS n FROM T GROUP BY ALL)
SELECT coalesce(A.month, B.month) AS month, coalesce(A.n, 0) AS buying_orders, coalesce(B.n, 0) AS tickets,
       CASE WHEN coalesce(A.n, 0) > 0 THEN 100.0 * coalesce(B.n, 0) / A.n END AS tickets_per_100_orders
FROM A FULL OUTER JOIN B ON A.month = B.month WHERE coalesce(A.month, B.month) IS NOT NULL"""

TICKET_MESSAGES_FLAT_SQL = f"""WITH {_TICKETS}
SELECT ticket_id, CAST(i AS INTEGER) AS message_no, messages[i].at AS at, messages[i].sender AS sender, messages[i].body AS body,
       CAST(length(messages[i].body) AS INTEGER) AS body_chars
FROM (SELECT ticket_id, messages, generate_subscripts(messages, 1) AS i FROM T)"""

CUSTOMER_360_SQL = f"""WITH {_SILVER}, {_TICKETS}, {_TOUCHES}, {_PB},
LO AS (SELECT user_id, max(order_ts AT TIME ZONE 'UTC') AS lo FROM O GROUP BY user_id),
TK AS (SELECT user_id, count(*) AS tickets, count(*) FILTER (WHERE status IN ('open', 'pending')) AS open_tickets,
              max(updated_at) AS lt FROM T WHERE user_id IS NOT NULL GROUP BY user_id),
CT AS (SELECT user_id, count(*) FILTER (WHERE event = 'click') AS clicks, max(ts) AS lc FROM C WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.email, u.country_code, u.loyalty_tier, PB.order_count, PB.total_spend,
       coalesce(TK.tickets, 0) AS tickets, coalesce(TK.open_tickets, 0) AS open_tickets, coalesce(CT.clicks, 0) AS campaign_clicks,
       greatest(LO.lo, TK.lt, CT.lc) AS last_activity_ts
FROM U u LEFT JOIN PB ON u.user_id = PB.user_id LEFT JOIN LO ON u.user_id = LO.user_id
LEFT JOIN TK ON u.user_id = TK.user_id LEFT JOIN CT ON u.user_id = CT.user_id"""
