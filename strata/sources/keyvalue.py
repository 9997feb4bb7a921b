"""Ingestion of key-value table exports (JSON lines of type-tagged items) into typed bronze
tables, with a quarantine for lines that cannot be ingested."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keyvalue import Attr, is_json, item_schema, value


@dataclass(frozen=True)
class ExportSpec:
    """A key-value export: its quarantine label, key attribute and typed attributes."""

    source: str
    key: str
    attrs: tuple[Attr, ...]


# Campaign touches of the enterprise-campaigns table.
CAMPAIGN_TOUCHES = ExportSpec(
    "campaigns",
    "touch_id",
    (
        Attr("touch_id", "text"),
        Attr("campaign_id", "text"),
        Attr("user_id", "number", "bigint"),
        Attr("anon_id", "text"),
        Attr("channel", "text"),
        Attr("event", "text"),
        Attr("ts", "time"),
        Attr("cost", "number", "decimal(10,4)"),
        Attr("variant", "text"),
        Attr("props", "map"),
    ),
)
# Tickets of the customer-support table.
SUPPORT_TICKETS = ExportSpec(
    "tickets",
    "ticket_id",
    (
        Attr("ticket_id", "text"),
        Attr("user_id", "number", "bigint"),
        Attr("email", "text"),
        Attr("order_id", "number", "bigint"),
        Attr("opened_at", "time"),
        Attr("updated_at", "time"),
        Attr("channel", "text"),
        Attr("category", "text"),
        Attr("status", "text"),
        Attr("priority", "number", "int"),
        Attr("csat", "number", "int"),
        Attr("escalated", "bool"),
        Attr("tags", "list"),
        Attr("messages", "records", fields=(("at", "at"), ("from", "sender"), ("body", "body"))),
    ),
)

QUARANTINE_COLUMNS = ["source", "export_file", "exported_at", "item", "reason"]


def parse(exports: DataFrame, spec: ExportSpec) -> DataFrame:
    """Every line of an export with its typed attributes and ``reason``, which is null for a valid line.

    A valid line is one JSON object with an ``Item`` object holding the key attribute as an
    ``S`` value; repeats are kept. Other lines are ``invalid_json`` or ``missing_key``, and they
    alone keep their text in ``item``.
    """
    parsed = exports.select(
        "export_file", "exported_at", "item",
        F.from_json("item", item_schema(spec.attrs))["Item"].alias("_item"),
        is_json(F.col("item")).alias("_json"),
    )
    key = F.col("_item")[spec.key]["S"]
    reason = F.when(~F.col("_json") | F.col("_item").isNull(), F.lit("invalid_json")).when(key.isNull(), F.lit("missing_key"))
    return parsed.withColumn("reason", reason).select(
        "export_file", "exported_at", *[value(F.col("_item"), a).alias(a.name) for a in spec.attrs],
        F.when(F.col("reason").isNotNull(), F.col("item")).alias("item"), "reason",
    )


def split(lines: DataFrame, spec: ExportSpec) -> tuple[DataFrame, DataFrame]:
    """(typed rows of valid lines, quarantined lines) of parsed lines."""
    rows = lines.where(F.col("reason").isNull()).select("export_file", "exported_at", *[a.name for a in spec.attrs])
    bad = lines.where(F.col("reason").isNotNull()).select(F.lit(spec.source).alias("source"), *QUARANTINE_COLUMNS[1:])
    return rows, bad


def ingest(exports: DataFrame, spec: ExportSpec) -> tuple[DataFrame, DataFrame]:
    """(typed rows of valid lines, quarantined lines) of one export; each parses the export when it is used."""
    return split(parse(exports, spec), spec)


def ingest_once(exports: DataFrame, spec: ExportSpec, folder: str) -> tuple[DataFrame, DataFrame]:
    """As ``ingest``, but one pass parses the export and stores valid and quarantined lines apart in ``folder``."""
    lines = parse(exports, spec).withColumn("quarantined", F.col("reason").isNotNull())
    lines.write.partitionBy("quarantined").parquet(folder)
    stored = exports.sparkSession.read.schema(lines.schema).parquet(folder)
    return split(stored.where("NOT quarantined"), spec)[0], split(stored.where("quarantined"), spec)[1]


def touch_rows(rows: DataFrame) -> DataFrame:
    """Bronze touches in their published column order."""
    return rows.select(
        "export_file", "exported_at", "touch_id", "campaign_id", "user_id", "anon_id", "channel", "event", "ts",
        "cost", "variant", "props",
    )
