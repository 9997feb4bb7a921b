"""Identity resolution: accounts that share a cleaned email or a phone number (by its digits)
belong to one person, followed transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.plans import silver
from strata.plans.silver import Silver

MIN_PHONE_DIGITS = 7


def identity_keys(users: DataFrame) -> DataFrame:
    """(user_id, key): 'e:' + cleaned email, 'p:' + phone digits when there are enough."""
    email = users.where(F.col("email").isNotNull()).select("user_id", F.concat(F.lit("e:"), "email").alias("key"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = users.where(F.length(digits) >= MIN_PHONE_DIGITS).select("user_id", F.concat(F.lit("p:"), digits).alias("key"))
    return email.unionByName(phone)


def resolve(users: DataFrame) -> DataFrame:
    """One row per account: person_id (smallest user_id of its component) and component size."""
    comp = connected_components(users.select("user_id"), identity_keys(users), node="user_id", key="key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return comp.join(sizes, "component").select("user_id", F.col("component").alias("person_id"), "accounts")


def identity_resolution(spark: SparkSession, tables_root: str) -> DataFrame:
    return resolve(Silver(spark, tables_root).users())


IDENTITY_RESOLUTION_SQL = f"""WITH RECURSIVE U AS ({silver.SILVER_USERS_SQL}),
K AS (SELECT user_id, 'e:' || email AS k FROM U WHERE email IS NOT NULL
      UNION ALL SELECT user_id, 'p:' || d FROM (SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM U)
      WHERE length(d) >= {MIN_PHONE_DIGITS}),
E AS (SELECT DISTINCT a.user_id AS s, b.user_id AS t FROM K a JOIN K b ON a.k = b.k),
R(s, t) AS (SELECT user_id, user_id FROM U UNION SELECT R.s, E.t FROM R JOIN E ON R.t = E.s)
SELECT s AS user_id, min(t) AS person_id, count(DISTINCT t) AS accounts FROM R GROUP BY s"""
