"""Gold tables: customer behaviour, churn, engagement, fraud, pricing and sales KPIs.

Every builder takes silver DataFrames and returns a lazy DataFrame. Shared definitions:

* a *buying order* is a silver order whose user is a silver user and whose status is not
  ``cancelled``;
* an order's *date* and *month* are the UTC date of ``order_ts`` and its month's first day;
* ``as_of`` is the latest order date over all silver orders (never the clock);
* ``line_net`` is quantity x unit price x (1 - discount/100), rounded half away from zero to
  cents, with a NULL discount counting as none.

Running per-customer aggregates avoid windows over a whole customer (one wholesale buyer can
hold a large share of all orders): they are computed per (customer, day) and combined with
per-day offsets, so no task ever holds more than one customer-day of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.casts import month_start
from strata.operators.quantiles import exact_percentiles
from strata.plans.silver import Silver
from strata.session import checkpoint_root

ORDER_CHANNELS = ("web", "mobile_app", "store", "marketplace", "phone")
CAMPAIGN_CHANNELS = ("email", "sms", "push", "social", "display")
ENGAGEMENT_EVENTS = ("open", "click", "convert")


# ---------------------------------------------------------------- shared building blocks


def buying_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Silver orders of known users that were not cancelled, with order_date and month."""
    known = users.select("user_id")
    o = orders.join(known, "user_id", "left_semi").where(~F.coalesce(F.col("status") == "cancelled", F.lit(False)))
    return o.withColumn("order_date", F.to_date("order_ts")).withColumn("month", month_start("order_ts"))


def as_of_date(orders: DataFrame) -> Column:
    """Latest order date over all silver orders, as a scalar subquery."""
    return orders.agg(F.max(F.to_date("order_ts"))).scalar()


def line_net() -> Column:
    disc = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    return F.round(F.col("quantity") * F.col("unit_price") * (F.lit(1) - disc / F.lit(100)), 2).cast("decimal(22,2)")


def recipient() -> Column:
    """A campaign recipient: 'u' + user_id when known, else 'a' + anon_id."""
    return F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u"), F.col("user_id").cast("string"))).otherwise(
        F.concat(F.lit("a"), F.col("anon_id"))
    )


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def month_number(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


# ---------------------------------------------------------------- purchase behaviour


def purchase_behavior(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per silver user: buying-order count, spend, average order value, first/last order date."""
    bo = buying_orders(orders, users)
    per_user = bo.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("_spend"),
        F.count("total_amount").alias("_priced"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    out = users.select("user_id").join(per_user, "user_id", "left").withColumn("as_of", as_of_date(orders))
    spend = F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(22,2)")
    return out.select(
        "user_id",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        spend.alias("total_spend"),
        F.when(F.col("_priced") > 0, spend.cast("double") / F.col("_priced")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff("as_of", "last_order_date").cast("int").alias("days_since_last"),
    )


def order_day_shares(orders: DataFrame, sign: int = 1) -> DataFrame:
    """What orders add to their buyer's days: (user_id, order_date, order_count, priced, spend).

    With ``sign`` -1 the rows take that back, so a changed order is its old share taken back and its
    new one added.
    """
    buying = orders.where("user_id IS NOT NULL AND coalesce(status != 'cancelled', true)")
    priced = F.col("total_amount").isNotNull().cast("bigint")
    spend = F.coalesce("total_amount", F.lit(0)).cast("decimal(22,2)")
    return buying.select("user_id", F.to_date("order_ts").alias("order_date"), F.lit(sign).cast("bigint").alias("order_count"), (priced * sign).alias("priced"), (spend * sign).cast("decimal(22,2)").alias("spend"))


def sum_order_days(shares: DataFrame) -> DataFrame:
    """One row per buyer and day from any number of shares; days that come to no order go."""
    sums = (F.sum(c).cast(shares.schema[c].dataType).alias(c) for c in ("order_count", "priced", "spend"))
    return shares.groupBy("user_id", "order_date").agg(*sums)


def behavior_of_days(users: DataFrame, days: DataFrame, as_of: Column) -> DataFrame:
    """``purchase_behavior`` from the buyers' days; ``as_of`` is the latest order date of all orders."""
    per_user = days.where("order_count > 0").groupBy("user_id").agg(
        F.sum("order_count").alias("_orders"), F.sum("priced").alias("_priced"), F.sum("spend").alias("_spend"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
    )
    spend = F.coalesce("_spend", F.lit(0)).cast("decimal(22,2)")
    return users.select("user_id").join(per_user, "user_id", "left").withColumn("as_of", as_of).select(
        "user_id", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("order_count"), spend.alias("total_spend"),
        F.when(F.col("_priced") > 0, spend.cast("double") / F.col("_priced")).alias("avg_order_value"),
        "first_order_date", "last_order_date", F.datediff("as_of", "last_order_date").cast("int").alias("days_since_last"),
    )


def rfm_scores(behavior: DataFrame) -> DataFrame:
    """1-5 scores on recency, frequency and spend against quintile cut points."""
    from strata.session import checkpoint_root

    checkpoint_root(behavior.sparkSession)
    buyers = behavior.where(F.col("order_count") >= 1).select(
        "user_id",
        F.col("days_since_last").alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    ).checkpoint()  # read once per cut-point pass
    probs = [0.2, 0.4, 0.6, 0.8]

    def score(c: str) -> Column:
        cuts = exact_percentiles(buyers, c, probs)
        return sum((F.when(F.lit(cut) < F.col(c).cast("double"), 1).otherwise(0) for cut in cuts), F.lit(0))

    r = (F.lit(5) - score("recency_days")).cast("int")
    f = (F.lit(1) + score("frequency")).cast("int")
    m = (F.lit(1) + score("monetary")).cast("int")
    scored = buyers.select("*", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return scored.withColumn("rfm_cell", F.concat_ws("", "r_score", "f_score", "m_score"))


# ---------------------------------------------------------------- churn


def churn_window_features(bo: DataFrame, cutoff: Column) -> DataFrame:
    """Behaviour up to ``cutoff`` (a date column): recency, frequency, spend, mean order gap.

    The mean gap between consecutive orders (ordered by time) telescopes to
    (last date - first date) / (orders - 1), so it needs no window.
    """
    upto = bo.where(F.col("order_date") <= cutoff)
    return upto.groupBy("user_id").agg(
        F.datediff(F.first(cutoff), F.max("order_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
        F.when(
            F.count(F.lit(1)) > 1,
            F.datediff(F.max("order_date"), F.min("order_date")) / (F.count(F.lit(1)) - 1),
        ).cast("double").alias("mean_gap_days"),
    )


def churn_features(users: DataFrame, orders: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Training rows: features up to as_of - horizon, churned = no buying order after it."""
    bo = buying_orders(orders, users).withColumn("as_of", as_of_date(orders))
    bo = bo.withColumn("cutoff", F.date_sub("as_of", horizon_days))
    feats = churn_window_features(bo, F.col("cutoff"))
    later = (
        bo.where((F.col("order_date") > F.col("cutoff")) & (F.col("order_date") <= F.col("as_of")))
        .select("user_id").distinct().withColumn("_active", F.lit(True))
    )
    return feats.join(later, "user_id", "left").select(
        "user_id", "recency_days", "frequency", "monetary", "mean_gap_days",
        F.when(F.col("_active"), 0).otherwise(1).cast("int").alias("churned"),
    )


FEATURES = ("recency_days", "frequency", "monetary", "mean_gap_days")


def _vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    base = df.select("user_id", *cols, *[c for c in ("churned",) if c in df.columns])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(base)


def train_churn_model(features: DataFrame):
    """Logistic regression on the churn features (standardised internally)."""
    from pyspark.ml.classification import LogisticRegression

    train = _vectors(features).withColumn("label", F.col("churned").cast("double"))
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01).fit(train)


def churn_probability(model, features: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_vectors(features))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_prediction(users: DataFrame, orders: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Churn probability per buying user from a model trained on the horizon split."""
    train = churn_features(users, orders, horizon_days)
    model = train_churn_model(train)
    bo = buying_orders(orders, users).withColumn("as_of", as_of_date(orders))
    current = churn_window_features(bo, F.col("as_of"))
    return churn_probability(model, current)


# ---------------------------------------------------------------- engagement


def omni_channel_engagement(users: DataFrame, orders: DataFrame, tickets: DataFrame, touches: DataFrame) -> DataFrame:
    """Touch counts per order, support and campaign channel, with first/last/latest touch."""
    known = users.select("user_id")
    o = orders.where(F.col("channel").isin(*ORDER_CHANNELS)).select(
        "user_id", F.col("order_ts").alias("ts"), F.concat(F.lit("orders_"), "channel").alias("col")
    )
    t = tickets.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("opened_at").alias("ts"), F.lit("support_tickets").alias("col")
    )
    c = touches.where(F.col("event").isin(*ENGAGEMENT_EVENTS) & F.col("channel").isin(*CAMPAIGN_CHANNELS)).select(
        "user_id", "ts", F.concat(F.lit("campaign_"), "channel").alias("col")
    )
    allt = o.unionByName(t).unionByName(c).join(known, "user_id", "left_semi")
    names = [f"orders_{x}" for x in ORDER_CHANNELS] + ["support_tickets"] + [f"campaign_{x}" for x in CAMPAIGN_CHANNELS]
    agg = allt.groupBy("user_id").agg(
        *[F.count_if(F.col("col") == n).alias(n) for n in names],
        F.min("ts").alias("first_touch_ts"),
        F.max("ts").alias("last_touch_ts"),
        F.max_by("col", F.struct("ts", "col")).alias("latest_channel"),
    )
    used = sum((F.when(F.col(n) > 0, 1).otherwise(0) for n in names), F.lit(0)).cast("int")
    return agg.select("user_id", *names, used.alias("channels_used"), "first_touch_ts", "last_touch_ts", "latest_channel")


# ---------------------------------------------------------------- fraud


def fraud_detection(users: DataFrame, orders: DataFrame, min_prior: int = 5, factor: int = 2, burst: int = 2) -> DataFrame:
    """Orders far above the customer's earlier mean, or in a burst within 7 calendar days."""
    o = buying_orders(orders, users).where(F.col("total_amount").isNotNull()).select(
        "order_id", "user_id", "order_ts", "total_amount", "order_date"
    )
    o = o.withColumn("day", F.unix_date("order_date"))
    daily = o.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        "user_id", "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("s").over(before), F.lit(0)).alias("s_before"),
        F.sum("n").over(by_day.rangeBetween(-6, 0)).alias("orders_in_7_days"),
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("order_ts", "order_id")
    o = o.select(
        "*",
        (F.row_number().over(in_day) - 1).alias("k"),
        F.coalesce(F.sum("total_amount").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ps"),
    )
    j = o.join(daily, ["user_id", "day"])
    prior_n = (F.col("n_before") + F.col("k")).cast("bigint")
    prior_s = F.col("s_before") + F.col("ps")
    amount_flag = (prior_n >= min_prior) & (F.col("total_amount") * prior_n > F.lit(factor) * prior_s)
    out = j.select(
        "order_id", "user_id", "order_ts", "total_amount",
        prior_n.alias("prior_orders"),
        F.when(prior_n > 0, prior_s.cast("double") / prior_n).alias("prior_mean_amount"),
        F.col("orders_in_7_days").cast("bigint").alias("orders_in_7_days"),
        F.coalesce(amount_flag, F.lit(False)).alias("amount_flag"),
        (F.col("orders_in_7_days") >= burst).alias("frequency_flag"),
    )
    return out.where(F.col("amount_flag") | F.col("frequency_flag"))


# ---------------------------------------------------------------- pricing


def priced_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver lines with quantity > 0 whose order is known, with the order's month."""
    o = orders.select("order_id", month_start("order_ts").alias("month"))
    return lines.where(F.col("quantity") > 0).join(o, "order_id")


def pricing_trends(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly quantity-weighted price per product type with prior-month change and 3-month mean."""
    p = products.where(F.col("product_type").isNotNull()).select("product_id", "product_type")
    # The catalog is bounded reference data; one product can carry a large share of lines.
    pl = priced_lines(lines, orders).join(p, "product_id")
    monthly = pl.groupBy("product_type", "month").agg(
        F.try_divide(F.sum(F.col("quantity") * F.col("unit_price")).cast("double"), F.sum("quantity")).alias("weighted_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.avg(F.coalesce(F.col("discount_pct"), F.lit(0)).cast("double")).alias("mean_discount_pct"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    w = Window.partitionBy("product_type").orderBy(month_number(F.col("month")))
    prior = F.max("weighted_unit_price").over(w.rangeBetween(-1, -1))
    return monthly.select(
        "*",
        (F.try_divide("weighted_unit_price", prior) - 1).alias("change_vs_prior_month"),
        F.avg("weighted_unit_price").over(w.rangeBetween(-2, 0)).alias("avg_3_months"),
    )


def product_price_alerts(lines: DataFrame, orders: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Product-months whose weighted price moved by at least ``threshold`` from the prior month."""
    monthly = priced_lines(lines, orders).groupBy("product_id", "month").agg(
        F.try_divide(F.sum(F.col("quantity") * F.col("unit_price")).cast("double"), F.sum("quantity")).alias("weighted_unit_price")
    )
    w = Window.partitionBy("product_id").orderBy(month_number(F.col("month"))).rangeBetween(-1, -1)
    out = monthly.select("*", F.max("weighted_unit_price").over(w).alias("prior_weighted_price"))
    out = out.withColumn("change", F.try_divide("weighted_unit_price", "prior_weighted_price") - 1)
    return out.where(F.col("prior_weighted_price").isNotNull() & (F.abs("change") >= threshold))


# ---------------------------------------------------------------- sales KPIs


def daily_sales_kpis(orders: DataFrame) -> DataFrame:
    """Per (order date, channel): orders, buyers, revenue, AOV and cancellations."""
    live = ~F.coalesce(F.col("status") == "cancelled", F.lit(False))
    o = orders.withColumn("order_date", F.to_date("order_ts")).withColumn("_live", live)
    agg = o.groupBy("order_date", "channel").agg(
        F.count_if("_live").alias("orders"),
        F.count_distinct(F.when(F.col("_live"), F.col("user_id"))).alias("buyers"),
        F.sum(F.when(F.col("_live"), F.col("total_amount"))).alias("_rev"),
        F.count(F.when(F.col("_live"), F.col("total_amount"))).alias("_priced"),
        F.count_if(~F.col("_live")).alias("cancelled"),
    )
    rev = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)")
    return agg.select(
        "order_date", "channel", "orders", "buyers", rev.alias("revenue"),
        F.when(F.col("_priced") > 0, rev.cast("double") / F.col("_priced")).alias("avg_order_value"),
        "cancelled",
    )


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again k months later."""
    um = buying_orders(orders, users).select("user_id", "month").distinct()
    cohort = um.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    j = um.join(cohort, "user_id").withColumn(
        "month_offset", (month_number(F.col("month")) - month_number(F.col("cohort_month"))).cast("int")
    )
    active = j.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    size = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(size, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def buying_lines(lines: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Lines with quantity > 0 of buying orders, with line_net, month and channel."""
    bo = buying_orders(orders, users).select("order_id", "month", "channel")
    return lines.where(F.col("quantity") > 0).join(bo, "order_id").withColumn("line_net", line_net())


def top_products_monthly(lines: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each month (ties by smaller product id)."""
    per = buying_lines(lines, orders, users).groupBy("month", "product_id").agg(
        F.sum("line_net").cast("decimal(22,2)").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = products.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select("month", "rank", "product_id", "product_name", "revenue", "units")


def sales_cube_type_channel(lines: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue cube over product type and channel, with per-type, per-channel and grand totals."""
    types = products.select("product_id", "product_type")
    bl = buying_lines(lines, orders, users).join(types, "product_id", "left")
    return bl.cube("product_type", "channel").agg(
        F.grouping("product_type").cast("boolean").alias("all_types"),
        F.grouping("channel").cast("boolean").alias("all_channels"),
        F.sum("line_net").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def order_total_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of order totals per channel (rank error at most n/accuracy)."""
    o = orders.where(~F.coalesce(F.col("status") == "cancelled", F.lit(False)) & F.col("total_amount").isNotNull())
    q = o.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "channel", "orders", *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


# ---------------------------------------------------------------- orders over time


def order_versions(headers_clean: DataFrame) -> DataFrame:
    """One row per (order, updated_at) version: the latest extract, then greatest status."""
    from strata.plans.silver import latest_per_key

    v = headers_clean.where(F.col("order_id").isNotNull())
    return latest_per_key(v, ["order_id", "updated_at"], ["extract_date", "status"])


def order_status_history(headers_clean: DataFrame) -> DataFrame:
    """Validity intervals of each captured order state, ordered by updated_at."""
    v = order_versions(headers_clean)
    w = Window.partitionBy("order_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return v.select(
        "order_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"), "status", "total_amount",
        nxt.isNull().alias("is_current"),
    )


def order_fulfilment_times(history: DataFrame, orders: DataFrame) -> DataFrame:
    """First time each order was seen paid, shipped and delivered, with lead times in hours."""
    firsts = history.groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == s, F.col("valid_from"))).alias(f"{s}_at") for s in ("paid", "shipped", "delivered")]
    )
    o = orders.select("order_id", "channel", "order_ts").join(firsts, "order_id", "left")
    return o.select(
        "order_id", "channel", "order_ts", "paid_at", "shipped_at", "delivered_at",
        hours_between(F.col("shipped_at"), F.col("order_ts")).alias("hours_to_ship"),
        hours_between(F.col("delivered_at"), F.col("order_ts")).alias("hours_to_deliver"),
    )


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose amounts disagree with their lines or with their own arithmetic."""
    per = lines.withColumn("line_net", line_net()).groupBy("order_id").agg(
        F.sum("line_net").cast("decimal(22,2)").alias("lines_subtotal")
    )
    o = orders.join(per, "order_id", "left").withColumn(
        "expected_total", (F.col("subtotal") - F.col("discount") + F.col("shipping")).cast("decimal(14,2)")
    )
    issue = F.explode(
        F.array_compact(
            F.array(
                F.when(F.col("lines_subtotal").isNull(), F.lit("no_lines")),
                F.when(F.col("lines_subtotal").isNotNull() & (F.col("lines_subtotal") != F.col("subtotal")), F.lit("subtotal_mismatch")),
                F.when(F.col("total_amount").isNull(), F.lit("total_missing")),
                F.when(F.col("total_amount") != F.col("expected_total"), F.lit("total_mismatch")),
            )
        )
    )
    return o.select("order_id", issue.alias("issue"), "subtotal", "lines_subtotal", "total_amount", "expected_total")


def referential_integrity_check(orders: DataFrame, lines: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Silver rows whose product, order or user reference points at nothing."""
    lp = lines.join(products.select("product_id"), "product_id", "left_anti").select(
        F.lit("line_product").alias("check_name"), "order_id", "line_no", F.col("product_id").alias("missing_id")
    )
    lo = lines.join(orders.select("order_id"), "order_id", "left_anti").select(
        F.lit("line_order").alias("check_name"), "order_id", "line_no", F.col("order_id").alias("missing_id")
    )
    ou = orders.where(F.col("user_id").isNotNull()).join(users.select("user_id"), "user_id", "left_anti").select(
        F.lit("order_user").alias("check_name"), "order_id", F.lit(None).cast("int").alias("line_no"),
        F.col("user_id").alias("missing_id"),
    )
    return lp.unionByName(lo).unionByName(ou)


# ---------------------------------------------------------------- campaigns


_FUNNEL = {
    "recipients": ("sent",),
    "delivered": ("delivered", "impression"),
    "opened": ("open",),
    "clicked": ("click",),
    "converted": ("convert",),
    "unsubscribed": ("unsubscribe",),
    "bounced": ("bounce",),
}


def campaign_funnel(touches: DataFrame) -> DataFrame:
    """Distinct recipients per funnel stage and campaign, with rates, revenue and cost."""
    t = touches.withColumn("recipient", recipient())
    stage = None
    for name, events in _FUNNEL.items():
        cond = F.col("event").isin(*events)
        stage = F.when(cond, F.lit(name)) if stage is None else stage.when(cond, F.lit(name))
    reached = t.select("campaign_id", stage.alias("stage"), "recipient").dropna(subset=["stage", "recipient"]).distinct()
    counts = reached.groupBy("campaign_id").agg(*[F.count_if(F.col("stage") == n).alias(n) for n in _FUNNEL])
    money = t.groupBy("campaign_id").agg(
        F.coalesce(F.sum(F.when(F.col("event") == "convert", F.col("revenue"))), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("event") == "sent", F.col("cost"))), F.lit(0)).cast("decimal(20,4)").alias("cost"),
    )

    def rate(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    out = money.join(counts, "campaign_id", "left").na.fill(0, list(_FUNNEL))
    return out.select(
        "campaign_id", *list(_FUNNEL),
        rate("opened", "delivered").alias("open_rate"),
        rate("clicked", "opened").alias("click_rate"),
        rate("converted", "clicked").alias("conversion_rate"),
        "revenue", "cost",
    )


def campaign_ab_test(touches: DataFrame) -> DataFrame:
    """Conversion of variants A and B per campaign and the two-proportion z-score."""
    t = touches.where(F.col("variant").isin("A", "B") & F.col("event").isin("sent", "convert"))
    d = t.select("campaign_id", "variant", "event", recipient().alias("recipient")).dropna(subset=["recipient"]).distinct()
    c = d.groupBy("campaign_id").agg(
        *[
            F.count_if((F.col("variant") == v) & (F.col("event") == e)).alias(f"{n}_{v.lower()}")
            for v in ("A", "B")
            for e, n in (("sent", "recipients"), ("convert", "converters"))
        ]
    ).where((F.col("recipients_a") > 0) & (F.col("recipients_b") > 0))
    ra = F.col("converters_a") / F.col("recipients_a")
    rb = F.col("converters_b") / F.col("recipients_b")
    p = (F.col("converters_a") + F.col("converters_b")) / (F.col("recipients_a") + F.col("recipients_b"))
    root = F.sqrt(p * (1 - p) * (1 / F.col("recipients_a") + 1 / F.col("recipients_b")))
    return c.select(
        "campaign_id", "recipients_a", "recipients_b", "converters_a", "converters_b",
        ra.alias("rate_a"), rb.alias("rate_b"), (rb - ra).alias("lift"),
        F.when(root != 0, (rb - ra) / root).alias("z_score"),
    )


def campaign_attribution(users: DataFrame, orders: DataFrame, touches: DataFrame, window_hours: int = 168) -> DataFrame:
    """Each buying order credited to the user's latest click in the window before it.

    A user's clicks and orders stand in one order of time, in which the latest click is carried
    forward: within a day from row to row, and between days as one row a day. No order meets more
    than one click, and the days of a busy customer spread over many tasks.
    """
    clicks = touches.where((F.col("event") == "click") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", F.struct(F.col("ts").alias("click_ts"), "touch_id", "campaign_id").alias("click")
    )
    bought = buying_orders(orders, users).where(F.col("order_ts").isNotNull()).select(
        "user_id", F.col("order_ts").alias("ts"), F.struct("order_id", "total_amount").alias("bought")
    )
    checkpoint_root(touches.sparkSession)
    events = clicks.unionByName(bought, allowMissingColumns=True).withColumn("day", F.to_date("ts")).checkpoint()
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(F.max("click").alias("click"))
    days = days.select("user_id", "day", F.max("click").over(earlier).alias("carried"))
    # Rows of one instant count as one, so a click made at the very time of the order is seen.
    same_day = F.max("click").over(Window.partitionBy("user_id", "day").orderBy("ts"))
    latest = events.withColumn("same_day", same_day).where(F.col("bought").isNotNull()).join(days, ["user_id", "day"])
    latest = latest.withColumn("click", F.coalesce("same_day", "carried"))
    return latest.where(F.col("click.click_ts") > F.col("ts") - F.expr(f"INTERVAL {window_hours} HOURS")).select(
        "bought.order_id", "user_id", "click.campaign_id", "click.touch_id", "click.click_ts",
        hours_between(F.col("ts"), F.col("click.click_ts")).alias("hours_to_order"), "bought.total_amount",
    )


def approx_campaign_reach(touches: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct recipients per campaign (relative error ~rsd)."""
    return touches.groupBy("campaign_id").agg(F.approx_count_distinct(recipient(), rsd).alias("reach"))


def late_touch_report(bronze_touches: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per export file: late lines, maximum lateness and lines repeating earlier touches."""
    first = bronze_touches.groupBy("touch_id").agg(F.min("exported_at").alias("_first"))
    t = bronze_touches.join(first, "touch_id").withColumn("_lag", hours_between(F.col("exported_at"), F.col("ts")))
    agg = t.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_lag") > late_hours).alias("late_lines"),
        F.max("_lag").alias("max_lateness_hours"),
        F.count_distinct(F.when(F.col("_first") >= F.col("exported_at"), F.col("touch_id"))).alias("_new"),
    )
    return agg.select("export_file", "lines", "late_lines", "max_lateness_hours", (F.col("lines") - F.col("_new")).alias("repeat_lines"))


# ---------------------------------------------------------------- support


def ticket_sla(tickets: DataFrame, bronze_tickets: DataFrame, reply_minutes: int = 1440) -> DataFrame:
    """First agent reply, resolution time and reply-target breach per ticket."""
    agent_at = F.array_min(
        F.transform(
            F.filter("messages", lambda m: (m["sender"] == "agent") & (m["at"] >= F.col("opened_at"))), lambda m: m["at"]
        )
    )
    resolved = bronze_tickets.where(F.col("status").isin("resolved", "closed")).groupBy("ticket_id").agg(
        F.min("updated_at").alias("resolved_at")
    )
    t = tickets.select("ticket_id", "opened_at", "priority", agent_at.alias("_reply")).join(resolved, "ticket_id", "left")
    frm = hours_between(F.col("_reply"), F.col("opened_at")) * 60
    return t.select(
        "ticket_id", "opened_at", "priority", frm.alias("first_response_minutes"), "resolved_at",
        hours_between(F.col("resolved_at"), F.col("opened_at")).alias("resolution_hours"),
        (F.col("_reply").isNull() | (frm > reply_minutes)).alias("sla_breached"),
    )


def support_ticket_metrics(tickets: DataFrame, sla: DataFrame) -> DataFrame:
    """Volume, backlog, satisfaction, escalation and resolution time per category and channel."""
    t = tickets.join(sla.select("ticket_id", "resolution_hours"), "ticket_id", "left")
    return t.groupBy("category", "channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status").isin("open", "pending")).alias("open_now"),
        F.count_if(F.col("status").isin("resolved", "closed")).alias("resolved"),
        F.count("csat").alias("csat_responses"),
        F.avg("csat").alias("mean_csat"),
        F.try_divide(F.count_if(F.col("escalated")), F.count("escalated")).alias("escalated_share"),
        F.avg("resolution_hours").alias("mean_resolution_hours"),
    ).withColumn("escalated_share", F.when(F.col("escalated_share").isNotNull(), F.col("escalated_share")))


def support_contact_rate(users: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets opened per hundred buying orders, by month."""
    o = buying_orders(orders, users).groupBy("month").agg(F.count(F.lit(1)).alias("buying_orders"))
    t = tickets.groupBy(month_start("opened_at").alias("month")).agg(F.count(F.lit(1)).alias("tickets"))
    j = o.join(t, "month", "full_outer").where(F.col("month").isNotNull())
    bo = F.coalesce(F.col("buying_orders"), F.lit(0))
    tk = F.coalesce(F.col("tickets"), F.lit(0))
    return j.select(
        "month", bo.alias("buying_orders"), tk.alias("tickets"),
        F.when(bo > 0, F.lit(100.0) * tk / bo).alias("tickets_per_100_orders"),
    )


def ticket_messages_flat(tickets: DataFrame) -> DataFrame:
    """One row per message of each ticket's current version."""
    e = tickets.select("ticket_id", F.posexplode("messages").alias("pos", "m"))
    return e.select(
        "ticket_id", (F.col("pos") + 1).cast("int").alias("message_no"), "m.at", "m.sender", "m.body",
        F.char_length("m.body").cast("int").alias("body_chars"),
    )


# ---------------------------------------------------------------- customer view


def customer_360(users: DataFrame, orders: DataFrame, tickets: DataFrame, touches: DataFrame) -> DataFrame:
    """One wide row per user: profile, purchases, support load, campaign clicks, last activity."""
    pb = purchase_behavior(users, orders).select("user_id", "order_count", "total_spend")
    last_order = orders.groupBy("user_id").agg(F.max("order_ts").alias("_lo"))
    tk = tickets.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status").isin("open", "pending")).alias("open_tickets"),
        F.max("updated_at").alias("_lt"),
    )
    ct = touches.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(F.col("event") == "click").alias("campaign_clicks"), F.max("ts").alias("_lc")
    )
    j = (
        users.select("user_id", "email", "country_code", "loyalty_tier")
        .join(pb, "user_id", "left")
        .join(last_order, "user_id", "left")
        .join(tk, "user_id", "left")
        .join(ct, "user_id", "left")
    )
    return j.select(
        "user_id", "email", "country_code", "loyalty_tier", "order_count", "total_spend",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        F.coalesce("open_tickets", F.lit(0)).alias("open_tickets"),
        F.coalesce("campaign_clicks", F.lit(0)).alias("campaign_clicks"),
        F.greatest("_lo", "_lt", "_lc").alias("last_activity_ts"),
    )
