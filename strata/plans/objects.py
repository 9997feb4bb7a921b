"""Reports over the object listing of the sales landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.sales import pattern_skips
from strata.session import read_table

LANDING_PREFIX = "erp-data/supply_sales/raw-data/"

# Objects under the landing root the sales load skips (the archive still moves them).
LANDING_PATTERN_SKIPS_SQL = r"""
SELECT substr(object_key, 32) AS relative_path, size_bytes, last_modified
FROM object_listing
WHERE starts_with(object_key, 'erp-data/supply_sales/raw-data/')
  AND NOT ends_with(object_key, '/')
  AND NOT regexp_full_match(substr(object_key, 32), '.*supply_sales.*\.csv')
"""


def landing_pattern_skips(spark: SparkSession, tables_root: str) -> DataFrame:
    """Objects under the landing root whose relative path does not match the sales pattern."""
    return pattern_skips(read_table(spark, tables_root, "object_listing"), LANDING_PREFIX)
