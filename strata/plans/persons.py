"""Master data of persons: one record from all accounts that belong to a person, and whom a campaign may mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans import gold, gold_jobs, identity, silver
from strata.plans.silver import Silver

#: Each takes the value of the person's most recently updated account that has one.
MERGED = ("email", "full_name", "phone", "country_code", "loyalty_tier")


def golden_records(users: DataFrame, persons: DataFrame, behavior: DataFrame) -> DataFrame:
    """One row per person from silver users, (user_id, person_id) and purchase behaviour.

    A person agrees to marketing only if every account does. Values are merged in one
    aggregation, so a person with very many accounts isn't gathered in one place.
    """
    rank = F.struct("updated_at", "user_id")
    rows = users.join(persons.select("user_id", "person_id"), "user_id").join(behavior.select("user_id", "order_count", "total_spend"), "user_id", "left")
    return rows.groupBy("person_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in MERGED],
        F.bool_and(F.coalesce("marketing_opt_in", F.lit(False))).alias("marketing_opt_in"),
        F.min("signup_ts").alias("first_signup_ts"),
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
        F.coalesce(F.sum("total_spend"), F.lit(0)).cast("decimal(32,2)").alias("total_spend"),
    )


def campaign_audience(records: DataFrame, users: DataFrame, persons: DataFrame, touches: DataFrame) -> DataFrame:
    """Whether each person may be mailed, and the first reason against it.

    An account's refusal or unsubscription holds for all accounts of its person.
    """
    touched = touches.where(F.col("event").isin("unsubscribe", "sent")).groupBy("user_id").agg(
        F.bool_or(F.col("event") == "unsubscribe").alias("left"), F.max(F.when(F.col("event") == "sent", F.col("ts"))).alias("sent")
    )
    accounts = users.select("user_id", "status").join(persons.select("user_id", "person_id"), "user_id").join(touched, "user_id", "left")
    facts = accounts.groupBy("person_id").agg(
        F.coalesce(F.bool_or(F.col("status") == "active"), F.lit(False)).alias("active"),
        F.coalesce(F.bool_or("left"), F.lit(False)).alias("left"), F.max("sent").alias("last_sent_ts"),
    )
    decision = (
        F.when(~F.col("active"), "inactive").when(F.col("email").isNull(), "no_email").when(~F.col("marketing_opt_in"), "no_consent")
        .when(F.col("left"), "unsubscribed").otherwise("send")
    )
    return records.join(facts, "person_id").select("person_id", "email", decision.alias("decision"), "last_sent_ts")


def _records(spark: SparkSession, s: Silver, lake: Lake) -> tuple[DataFrame, DataFrame]:
    persons = lake.publish(identity.resolve(s.users()), "silver", "persons")
    return lake.publish(golden_records(s.users(), persons, gold.purchase_behavior(s.users(), s.orders())), "gold", "customer_records"), persons


def golden_customer_record(spark: SparkSession, tables_root: str) -> DataFrame:
    """The published master records."""
    return _records(spark, Silver(spark, tables_root), Lake.scratch(spark, "persons"))[0]


def mailing_decisions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publishes the next campaign's mailing list; returns the decision on every person."""
    s, lake = Silver(spark, tables_root), Lake.scratch(spark, "audience")
    records, persons = _records(spark, s, lake)
    decisions = lake.publish(campaign_audience(records, s.users(), persons, s.touches()), "gold", "campaign_decisions")
    lake.publish(decisions.where("decision = 'send'").select("person_id", "email"), "gold", "mailing_list")
    return decisions


_RANKED = ", ".join(f"first({c} ORDER BY updated_at DESC NULLS LAST, U.user_id DESC) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in MERGED)
GOLDEN_CUSTOMER_RECORD_SQL = f"""
SELECT person_id, {_RANKED}, bool_and(coalesce(marketing_opt_in, false)) AS marketing_opt_in, min(signup_ts) AS first_signup_ts,
       count(*) AS accounts, sum(order_count) AS order_count, sum(total_spend) AS total_spend
FROM ({silver.SILVER_USERS_SQL}) U JOIN ({identity.IDENTITY_RESOLUTION_SQL}) I ON U.user_id = I.user_id
JOIN ({gold_jobs.PURCHASE_BEHAVIOR_SQL}) B ON U.user_id = B.user_id GROUP BY person_id"""

CAMPAIGN_AUDIENCE_SQL = f"""
WITH G AS ({GOLDEN_CUSTOMER_RECORD_SQL}), I AS ({identity.IDENTITY_RESOLUTION_SQL}),
A AS (SELECT DISTINCT person_id FROM I JOIN ({silver.SILVER_USERS_SQL}) U ON U.user_id = I.user_id WHERE status = 'active'),
T AS (SELECT person_id, event, ts FROM I JOIN ({silver.SILVER_CAMPAIGN_TOUCHES_SQL}) C ON C.user_id = I.user_id)
SELECT person_id, email,
  CASE WHEN person_id NOT IN (FROM A) THEN 'inactive' WHEN email IS NULL THEN 'no_email' WHEN NOT marketing_opt_in THEN 'no_consent'
       WHEN person_id IN (SELECT person_id FROM T WHERE event = 'unsubscribe') THEN 'unsubscribed' ELSE 'send' END AS decision,
  (SELECT max(ts) FROM T WHERE T.person_id = G.person_id AND event = 'sent') AS last_sent_ts
FROM G"""
