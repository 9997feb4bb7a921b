"""Row validation: one ordered rule list gives the reject filter, its exact complement and
the reason label of the first failing rule."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_REASON = "Unknown Data Issue"


@dataclass(frozen=True)
class Rule:
    """``test()`` is true (never NULL) when the row breaks the rule."""

    reason: str
    test: Callable[[], Column]

    @property
    def failed(self) -> Column:
        return self.test()


def required(column: str, reason: str) -> Rule:
    return Rule(reason, lambda: F.col(column).isNull())


def non_negative(column: str, reason: str) -> Rule:
    """NULL or below zero fails; zero is valid."""
    return Rule(reason, lambda: F.col(column).isNull() | (F.col(column) < 0))


# Validation of the sales feed, in the order the reasons are reported.
SALES_RULES = (
    required("sales_order_number", "Missing Sales Order Number"),
    required("order_date", "Invalid Order Date"),
    non_negative("quantity", "Invalid Quantity"),
    non_negative("unitprice", "Invalid Unit Price"),
)


def any_failed(rules) -> Column:
    return reduce(lambda a, b: a | b, [r.failed for r in rules])


def filter_invalid(df: DataFrame, rules=SALES_RULES) -> DataFrame:
    """Rows breaking at least one rule."""
    return df.where(any_failed(rules))


def filter_valid(df: DataFrame, rules=SALES_RULES) -> DataFrame:
    """Exact complement of ``filter_invalid``: rows breaking no rule."""
    return df.where(~any_failed(rules))


def reject_reason(df: DataFrame, rules=SALES_RULES, column: str = "error_reason") -> DataFrame:
    """Adds the reason of the first failing rule (``Unknown Data Issue`` when none fails)."""
    expr = None
    for r in rules:
        expr = F.when(r.failed, F.lit(r.reason)) if expr is None else expr.when(r.failed, F.lit(r.reason))
    return df.withColumn(column, expr.otherwise(F.lit(UNKNOWN_REASON)))


def split_rejects(df: DataFrame, rules=SALES_RULES, column: str = "error_reason") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with reason) from one labelled pass."""
    labelled = df.withColumn("_failed", any_failed(rules))
    valid = labelled.where(~F.col("_failed")).drop("_failed")
    rejects = reject_reason(labelled.where(F.col("_failed")).drop("_failed"), rules, column)
    return valid, rejects
