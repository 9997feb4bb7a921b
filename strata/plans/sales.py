"""The sales ELT: type the landing CSVs, quarantine bad rows, keep the latest valid version
of each line, upsert the processed table and archive the files.

A run is named by ``run_id`` and keeps its intermediate results under
``<state>/run=<run_id>/``:

* ``manifest`` - the files that the run claims, from its one listing of the landing zone,
* ``bronze``   - the typed rows, materialised once (both the quarantine and the dedup read it),
* ``lineage``  - per-split row offsets and per-file lineage,
* ``merged``   - the new state of every month the run touches, staged before publishing,
* ``moves``    - the archive's move log.

The ledger keeps a row for every file that a run claimed: what it did with it and where it is now.

Rejects go to the error table's ``batch_id=<run_id>`` partition and the processed table is
partitioned by ``order_month``; both are published with dynamic partition overwrite, so a
restarted run replaces its own output instead of adding to it. A restart reuses a finished
staged merge instead of merging again (the merge itself is not idempotent: NULL key parts
never match and would be inserted twice).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import fs
from strata.functions.casts import month_start
from strata.operators import archive, dedup, merge, quality
from strata.sources import landing

ERROR_COLUMNS = [
    "sales_order_number", "sales_order_linenumber", "order_date", "customer_name", "email", "item",
    "quantity", "unitprice", "tax", "status", "file_row_number", "file_content_key", "file_name",
    "error_reason", "created_ts",
]
BRONZE_COLUMNS = [f.name for f in landing.SALES_FIELDS.fields] + landing.LINEAGE_COLUMNS

# Tasks among which a merge can divide one month.
MONTH_PARTS = 32
# Every run writes each month that it touches twice, staged and published.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class SalesPaths:
    """Where a sales ELT reads and writes.

    ``store`` is the object-store root; the landing zone is ``store/landing_prefix`` and
    the archive ``store/archive_prefix`` (prefixes end in '/').
    """

    store: str
    processed: str
    errors: str
    state: str
    landing_prefix: str = "erp-data/supply_sales/raw-data/"
    archive_prefix: str = "erp-data/supply_sales/archive/"
    changes: str | None = None
    ledger: str | None = None

    @property
    def landing(self) -> str:
        return f"{self.store.rstrip('/')}/{self.landing_prefix}".rstrip("/")


@dataclass
class SalesRun:
    """Results of one run, as DataFrames over what the run wrote."""

    run_id: str
    bronze: DataFrame
    rejects: DataFrame
    dedup: DataFrame
    merged: DataFrame | None = None
    processed: DataFrame | None = None
    moves: DataFrame | None = None
    touched_months: list = field(default_factory=list)


def ts_literal(value: dt.datetime | str):
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text))


def processed_schema(bronze_schema: T.StructType) -> T.StructType:
    by_name = {f.name: f.dataType for f in bronze_schema.fields}
    fields = []
    for c in merge.SALES_MERGE.columns:
        dtype = by_name.get(c, T.TimestampType())
        fields.append(T.StructField(c, dtype))
    fields.append(T.StructField("order_month", T.DateType()))
    return T.StructType(fields)


def write_once(df: DataFrame, path: str, **partition) -> DataFrame:
    """Writes ``df`` to ``path`` unless an earlier attempt already committed it there."""
    spark = df.sparkSession
    if not fs.is_committed(path):
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition.get("by"):
            writer = writer.partitionBy(*partition["by"])
        writer.parquet(path)
    return spark.read.parquet(path)


def list_landing(spark: SparkSession, paths: SalesPaths, run_dir: str, spec: landing.LandingSpec) -> DataFrame:
    """The run's claim: every file under the landing root, from one listing that is reused on restart.

    Files that match the pattern are to be loaded and have a content key. What lands later is not
    in the claim, so this run neither loads nor archives it.
    """
    path = f"{run_dir}/manifest"
    if not fs.is_committed(path):
        # Stored before it is used: the files with content keys and the others must come from one listing.
        listed = write_once(landing.list_files(spark, paths.landing), f"{run_dir}/listing")
        listed = listed.withColumn("loaded", landing.matches(F.col("file_name"), spec.pattern))
        keyed = landing.content_keys(landing.with_visible_copies(listed.where("loaded"), f"{run_dir}/visible"))
        rest = listed.where(~F.col("loaded")).withColumn("file_content_key", F.lit(None).cast("string"))
        keyed.unionByName(rest).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_bronze(
    spark: SparkSession, root: str, manifest: DataFrame, run_dir: str, spec: landing.LandingSpec = landing.SALES_FIELDS
) -> DataFrame:
    """Typed rows of the manifest's loaded files with lineage; drops no row."""
    raw = landing.scan_raw(spark, root, spec)
    if root != f"{run_dir}/visible" and fs.exists(f"{run_dir}/visible"):
        raw = raw.unionByName(landing.scan_raw(spark, f"{run_dir}/visible", replace(spec, pattern=None)))
    return bronze_from_raw(raw, manifest, run_dir, spec)


def bronze_from_raw(raw: DataFrame, manifest: DataFrame, run_dir: str, spec: landing.LandingSpec) -> DataFrame:
    """Materialises typed rows once, then attaches row numbers and file lineage."""
    staged = write_once(landing.typed(raw, spec), f"{run_dir}/bronze")
    loaded = manifest.where("loaded").select("read_path", "file_name", "stg_modified_ts", "file_content_key")
    lineage = write_once(landing.split_lineage(staged, loaded), f"{run_dir}/lineage")
    return landing.with_lineage(staged, lineage, spec)


def quarantine(bronze: DataFrame, run_ts) -> DataFrame:
    """Rejected rows with the first failing rule and the run time (the error table's columns)."""
    rejects = quality.reject_reason(quality.filter_invalid(bronze))
    return rejects.withColumn("created_ts", ts_literal(run_ts)).select(*ERROR_COLUMNS)


def latest_valid(bronze: DataFrame) -> DataFrame:
    """Latest valid version per (order number, item, email, order date); validation first."""
    return dedup.dedup_latest(quality.filter_valid(bronze))


def folded_by_file(bronze: DataFrame) -> DataFrame:
    """The valid lines of several files as one source that merges like the files one after the other.

    Of each file, the last line of a key counts. The first file with a key inserts the row and the last
    one gives its updated columns. Where a part of the key is NULL nothing ever matches, so each file
    keeps a row of its own. Files follow each other by modification time, then name.
    """
    spec = merge.SALES_MERGE
    apart = F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.keys]), F.col("file_name"))
    taken = [c for c in spec.update_columns if c not in spec.keys]
    kept = [c for c in landing.LINEAGE_COLUMNS if c not in taken]
    folded = quality.filter_valid(bronze).groupBy(*spec.keys, apart.alias("_apart")).agg(
        F.max_by(F.struct(*taken), F.struct("stg_modified_ts", "file_name", "file_row_number")).alias("_last"),
        F.min_by(F.struct(*kept), F.struct("stg_modified_ts", "file_name", -F.col("file_row_number"))).alias("_first"),
    )
    return folded.select(*spec.keys, "_last.*", "_first.*").select(*BRONZE_COLUMNS)


def append_rejects(rejects: DataFrame, errors_path: str, run_id: str) -> None:
    """Appends a run's rejects as its own ``batch_id`` partition (replaced on a rerun)."""
    (
        rejects.withColumn("batch_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(errors_path)
    )


def read_errors(spark: SparkSession, errors_path: str) -> DataFrame:
    """All rejects so far; none if no run had any."""
    spec = landing.SALES_FIELDS
    raw = spark.createDataFrame([], T.StructType([*spec.reader_schema().fields, *T.StructType.fromDDL("_path string, _block long, _rid long").fields]))
    lineage = {"file_row_number": "long", "file_content_key": "string", "file_name": "string", "stg_modified_ts": "timestamp"}
    none = landing.typed(raw, spec).withColumns({name: F.lit(None).cast(kind) for name, kind in lineage.items()})
    return spark.read.schema(quarantine(none, "2000-01-01 00:00:00").schema).parquet(errors_path).select(*ERROR_COLUMNS)


def read_processed(spark: SparkSession, processed_path: str, schema: T.StructType) -> DataFrame:
    if fs.exists(processed_path):
        return spark.read.schema(schema).parquet(processed_path)
    return spark.createDataFrame([], schema)


def stage_merge(
    spark: SparkSession, source: DataFrame, paths: SalesPaths, run_dir: str, run_ts, spec: merge.MergeSpec,
    months_from: DataFrame | None = None,
) -> tuple[DataFrame, list]:
    """Merges the deduplicated source into the months it touches and stages the result.

    ``months_from`` may give the valid rows before deduplication: order_date is part of the
    key, so they fall in the same months, and reading them avoids computing the dedup twice.
    """
    staged_path = f"{run_dir}/merged"
    source = source.withColumn("order_month", month_start("order_date"))
    schema = processed_schema(source.schema)
    if not fs.is_committed(staged_path):
        # Bounded by the calendar: one value per month the run's lines fall in.
        basis = source if months_from is None else months_from.select(month_start("order_date").alias("order_month"))
        months = [r[0] for r in basis.select("order_month").distinct().collect()]
        target = read_processed(spark, paths.processed, schema).where(F.col("order_month").isin(months))
        # All versions of a key fall in one part of a month, so the merge leaves the rows where they are written.
        part = F.pmod(F.xxhash64(*spec.keys), F.lit(MONTH_PARTS))
        merged = merge.merge_upsert(target, source, spec, ts_literal(run_ts), {"order_month": month_start("order_date"), "_part": part})
        merged.drop("_part").write.mode("overwrite").option("compression", COMPRESSION).partitionBy("order_month").parquet(staged_path)
    staged = spark.read.schema(T.StructType(schema.fields[:-1] + [T.StructField("_change", T.StringType()), schema.fields[-1]])).parquet(staged_path)
    months = [r[0] for r in staged.select("order_month").distinct().collect()]
    return staged, months


def publish_merge(staged: DataFrame, paths: SalesPaths, run_id: str, spec: merge.MergeSpec) -> None:
    """Replaces the touched months of the processed table with the staged ones."""
    (
        staged.select(*spec.columns, "order_month")
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month")
        .parquet(paths.processed)
    )
    if paths.changes:
        (
            merge.merge_changes(staged, spec)
            .withColumn("batch_id", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(paths.changes)
        )


def archive_landing(
    spark: SparkSession, manifest: DataFrame, paths: SalesPaths, run_dir: str, run_ts
) -> DataFrame:
    """Moves every listed object to ``archive_prefix/<stamp>/`` and writes the move log once."""
    objects = manifest.select(
        F.concat(F.lit(paths.landing_prefix), F.col("file_name")).alias("object_key"), "size_bytes"
    )
    return archive.archive_objects(
        objects, paths.store, paths.landing_prefix, paths.archive_prefix, ts_literal(run_ts), f"{run_dir}/moves"
    )


def write_ledger(spark: SparkSession, manifest: DataFrame, moves: DataFrame, paths: SalesPaths, run_id: str, run_dir: str, run_ts) -> None:
    """Stores what became of each file of one run; a rerun replaces its own rows.

    ``outcome`` is 'loaded' or, for names that the pattern leaves out, 'skipped'.
    """
    rows = spark.read.parquet(f"{run_dir}/lineage").groupBy("file_name").agg(F.sum("_rows").alias("bronze_rows"))
    errors = read_errors(spark, f"{paths.errors}/batch_id={run_id}") if fs.exists(f"{paths.errors}/batch_id={run_id}") else None
    rejected = errors.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected")) if errors else rows.select("file_name", F.lit(0).alias("rejected"))
    key = F.concat(F.lit(paths.landing_prefix), F.col("file_name"))
    ledger = manifest.join(rows, "file_name", "left").join(rejected, "file_name", "left").withColumn("source_key", key)
    ledger = ledger.join(moves.select("source_key", "target_key"), "source_key", "left").select(
        F.col("source_key").alias("object_key"),
        F.col("stg_modified_ts").alias("arrived_at"),
        ts_literal(run_ts).alias("run_ts"),
        F.when(F.col("loaded"), "loaded").otherwise("skipped").alias("outcome"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bronze_rows", "rejected")),
        F.col("target_key").alias("archive_key"),
        F.lit(run_id).alias("batch_id"),
    )
    ledger.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(paths.ledger)


def run_sales_elt(
    spark: SparkSession,
    paths: SalesPaths,
    run_id: str,
    run_ts,
    *,
    merge_spec: merge.MergeSpec = merge.SALES_MERGE,
    spec: landing.LandingSpec = landing.SALES_FIELDS,
    archive_files: bool = True,
) -> SalesRun:
    """One run: list, type, quarantine, deduplicate, upsert, then archive.

    Rerunning with the same ``run_id`` after a stop resumes it: rejects are replaced, a
    finished staged merge is published again instead of merged again, and the archive
    skips objects already moved.
    """
    run_dir = f"{paths.state.rstrip('/')}/run={run_id}"
    manifest = list_landing(spark, paths, run_dir, spec)
    bronze = load_bronze(spark, paths.landing, manifest, run_dir, spec)
    result = process_bronze(spark, paths, run_id, run_dir, run_ts, bronze, merge_spec)
    if archive_files:
        result.moves = archive_landing(spark, manifest, paths, run_dir, run_ts)
        if paths.ledger:
            write_ledger(spark, manifest, result.moves, paths, run_id, run_dir, run_ts)
    return result


def process_bronze(
    spark: SparkSession, paths: SalesPaths, run_id: str, run_dir: str, run_ts, bronze: DataFrame,
    merge_spec: merge.MergeSpec = merge.SALES_MERGE, file_by_file: bool = False,
) -> SalesRun:
    """Quarantine, deduplicate and upsert one run's typed rows.

    ``file_by_file`` leaves what a run for each file would (with the standard merge), in one merge.
    """
    bronze.createOrReplaceTempView("sales_bronze")
    rejects = quarantine(bronze, run_ts)
    append_rejects(rejects, paths.errors, run_id)
    latest = folded_by_file(bronze) if file_by_file else latest_valid(bronze)
    latest.createOrReplaceTempView("sales_dedup")
    staged_rows = spark.read.parquet(f"{run_dir}/bronze")
    staged, months = stage_merge(
        spark, latest.drop("rn"), paths, run_dir, run_ts, merge_spec, months_from=quality.filter_valid(staged_rows)
    )
    publish_merge(staged, paths, run_id, merge_spec)
    processed = read_processed(spark, paths.processed, processed_schema(latest.schema)).select(*merge_spec.columns)
    return SalesRun(run_id, bronze, rejects, latest, staged, processed, None, months)


def with_merge_options(null_safe: bool = False, newer_only: bool = False) -> merge.MergeSpec:
    """The sales merge with NULL-safe keys and/or updates only from newer files."""
    return replace(
        merge.SALES_MERGE, null_safe=null_safe, newer_only_by="stg_modified_ts" if newer_only else None
    )


def revenue_by_item_month(latest: DataFrame) -> DataFrame:
    """Exact decimal revenue and line count per (item, order month)."""
    return latest.groupBy("item", month_start("order_date").alias("order_month")).agg(
        F.sum(F.col("quantity") * F.col("unitprice")).cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def reject_summary(rejects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rejects per (file, reason) with the file's data-row count and reject share."""
    per_file = bronze.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_rows"))
    counts = rejects.groupBy("file_name", "error_reason").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(per_file, "file_name", "left").select(
        "file_name", "error_reason", "rejected", "file_rows",
        (F.col("rejected") / F.col("file_rows")).cast("double").alias("reject_share"),
    )


def reject_repairs(bronze: DataFrame) -> DataFrame:
    """Every rejected line, and the earliest later file with a valid line of the same order and item.

    Rejects and deliveries of one order and item stand in one order of time, so each reject looks
    up the next delivery without meeting all of them. A line without order number or item stays open.
    """
    key = ["sales_order_number", "item"]
    valid, rejects = quality.split_rejects(bronze)
    rejects = rejects.select(*key, "file_name", "file_row_number", "error_reason", F.unix_micros("stg_modified_ts").alias("at"))
    arrived = valid.dropna(subset=key).groupBy(*key, "stg_modified_ts").agg(F.min("file_name").alias("by"))
    arrived = arrived.select(*key, F.unix_micros("stg_modified_ts").alias("at"), F.struct("stg_modified_ts", "by").alias("repair"))
    later = Window.partitionBy(*key).orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    both = rejects.dropna(subset=key).unionByName(arrived, allowMissingColumns=True).withColumn("repair", F.min("repair").over(later))
    known = both.where(F.col("error_reason").isNotNull())
    unknown = rejects.where(F.col("sales_order_number").isNull() | F.col("item").isNull())
    return known.unionByName(unknown, allowMissingColumns=True).select(
        "file_name", "file_row_number", "error_reason", *key, F.col("repair.by").alias("repaired_by"), F.col("repair.stg_modified_ts").alias("repaired_at")
    )


def approx_item_buyers(latest: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct buyers (trimmed, lower-cased email) per item, HyperLogLog++."""
    buyer = F.lower(F.trim(F.col("email")))
    return (
        latest.where(F.col("email").isNotNull())
        .groupBy("item")
        .agg(F.approx_count_distinct(buyer, rsd).alias("buyers"))
    )


def duplicate_deliveries(manifest: DataFrame, bronze_all: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's: group by content key, smallest name labels."""
    rows = bronze_all.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    groups = manifest.groupBy("file_content_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("file_name").alias("content_group")
    ).where(F.col("copies") > 1)
    return (
        manifest.join(groups, "file_content_key", "inner")
        .join(rows, "file_name", "left")
        .select(
            "file_name", "content_group", "copies",
            F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
            F.col("stg_modified_ts").alias("modified"),
        )
    )


def pattern_skips(objects: DataFrame, landing_prefix: str, pattern: str = landing.SALES_PATTERN) -> DataFrame:
    """Objects under the landing root that the load never reads (but the archive moves)."""
    rel = F.col("object_key").substr(F.lit(len(landing_prefix) + 1), F.lit(1 << 30))
    return objects.where(
        F.col("object_key").startswith(landing_prefix) & ~F.col("object_key").endswith("/")
    ).where(~landing.matches(rel, pattern)).select(
        rel.alias("relative_path"), "size_bytes", "last_modified"
    )


def partition_report(spark: SparkSession, paths: SalesPaths, run: SalesRun) -> DataFrame:
    """Rows per processed-table partition and whether ``run`` rewrote it."""
    stored = spark.read.parquet(paths.processed)
    return stored.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "rewritten", F.col("order_month").isin(run.touched_months)
    )
