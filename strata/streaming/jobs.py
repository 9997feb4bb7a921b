"""Incremental jobs on Structured Streaming.

Every job reads a file source with a checkpoint, so a restart picks up only files not yet
committed, and writes through ``foreachBatch`` into a folder partitioned by micro-batch id
with dynamic partition overwrite: a batch that is run again after a failure replaces its
own output instead of adding to it (exactly-once on top of the checkpoint).

Current-state tables (orders, tickets) are stored in buckets by key and are current after every
batch; a batch reads and rewrites only the buckets it touches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import fs
from strata.plans import sales, silver
from strata.plans.silver import latest_per_key
from strata.sources import keyvalue, landing


def _batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: the batch's rows become partition ``batch_id=<id>`` of ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def run_until_caught_up(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Processes everything available now, in micro-batches, then stops.

    State is kept by RocksDB, so the number of keys is not bounded by memory.
    """
    conf = df.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Each partition has its own store; space set aside in advance would outweigh small ones.
    conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    q = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1, fmt: str = "parquet") -> DataFrame:
    """Files under ``path`` as a stream, oldest modification time first."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


@dataclass(frozen=True)
class CurrentTable:
    """A stored table with one row for every key, in folders by hash of the key.

    Where a batch brings a key again, the greatest version by ``order`` stays, or what ``combine``
    makes of all rows of the key. A batch rewrites only the buckets that its keys fall in. The merged
    buckets are stored under ``staging`` first and then put in place; a batch that comes again after
    a stop puts the same ones in place again. Take as many ``buckets`` as keep one at a size that a
    few tasks rewrite quickly; their number is fixed once the table exists.
    """

    path: str
    staging: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    buckets: int = 16
    combine: Callable[[DataFrame], DataFrame] | None = None

    def _merge(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows) if self.combine else latest_per_key(rows, self.keys, self.order)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The rows as they are now."""
        stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        rows = spark.read.schema(stored).parquet(self.path) if fs.exists(self.path) else spark.createDataFrame([], stored)
        return rows.drop("bucket")

    def beside(self, batch: DataFrame) -> DataFrame:
        """The stored rows of the buckets that the keys of ``batch`` fall in."""
        stored = T.StructType([*batch.schema.fields, T.StructField("bucket", T.IntegerType())])
        if not fs.exists(self.path):
            return batch.limit(0)
        # One value a bucket at most.
        touched = [row[0] for row in batch.select(self._bucket()).distinct().collect()]
        return batch.sparkSession.read.schema(stored).parquet(self.path).where(F.col("bucket").isin(touched)).drop("bucket")

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merges the rows of ``batch`` into the table."""
        staged = f"{self.staging}/batch-{batch_id:08d}"
        if not fs.is_committed(staged):
            # Kept, as both the choice of buckets and the merge read them: a batch is worked out once.
            latest = self._merge(batch).persist()
            merged = self._merge(self.beside(latest).unionByName(latest)).withColumn("bucket", self._bucket())
            merged.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(staged)
            latest.unpersist()
        rows = batch.sparkSession.read.schema(T.StructType([*batch.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(staged)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)


# ---------------------------------------------------------------- orders


def stream_current_orders(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, table: str, files_per_batch: int = 1
) -> DataFrame:
    """Upserts each arriving extract into the table of current orders at ``table``."""
    cleaned = silver.clean_orders(file_stream(spark, source, schema, files_per_batch)).where(F.col("order_id").isNotNull())
    current = CurrentTable(table, f"{checkpoint}-staging", ("order_id",), ("updated_at", "extract_date", "status"))
    run_until_caught_up(cleaned, checkpoint, current.upsert)
    return current.read(spark, cleaned.schema)


# ---------------------------------------------------------------- tickets


def stream_current_tickets(
    spark: SparkSession, source: str, checkpoint: str, table: str, quarantine: str, files_per_batch: int = 1
) -> DataFrame:
    """Each export line updates its ticket's status unless a later version is already stored."""
    schema = T.StructType(
        [T.StructField("export_file", T.StringType()), T.StructField("exported_at", T.TimestampType()),
         T.StructField("item", T.StringType())]
    )
    current = CurrentTable(table, f"{checkpoint}-staging", ("ticket_id",), ("updated_at", "last_exported_at", "export_file"))
    kept = T.StructType.fromDDL("ticket_id string, status string, updated_at timestamp, last_exported_at timestamp, export_file string")
    used = replace(keyvalue.SUPPORT_TICKETS, attrs=tuple(a for a in keyvalue.SUPPORT_TICKETS.attrs if a.name in kept.names))

    def take(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for the quarantine and the table; of valid lines only what the table holds is kept.
        lines = keyvalue.parse(batch, keyvalue.SUPPORT_TICKETS)
        lines = lines.select("export_file", "exported_at", *[a.name for a in used.attrs], "item", "reason").persist()
        rows, bad = keyvalue.split(lines, used)
        _batch_sink(quarantine)(bad, batch_id)
        current.upsert(rows.withColumnRenamed("exported_at", "last_exported_at").select(*kept.names), batch_id)
        lines.unpersist()

    run_until_caught_up(file_stream(spark, source, schema, files_per_batch), checkpoint, take)
    return current.read(spark, kept).drop("export_file")


# ---------------------------------------------------------------- campaign touches


def stream_touch_counts(
    spark: SparkSession, source: str, checkpoint: str, counts: str, files_per_batch: int = 1
) -> DataFrame:
    """Distinct touches per (campaign, event, day of ts), each touch counted once.

    The ids of all touches stay in the state store, on disk, so a touch that is delivered again
    is never counted twice, however late. Each batch's counts are stored under its batch id and
    the result sums them.
    """
    schema = T.StructType(
        [T.StructField("export_file", T.StringType()), T.StructField("exported_at", T.TimestampType()),
         T.StructField("item", T.StringType())]
    )
    rows, _ = keyvalue.ingest(file_stream(spark, source, schema, files_per_batch), keyvalue.CAMPAIGN_TOUCHES)
    first = (
        rows.select("touch_id", "campaign_id", "event", "ts", "exported_at")
        .dropDuplicates(["touch_id"])
    )

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy("campaign_id", "event", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("touches"))
        _batch_sink(counts)(per_day, batch_id)

    run_until_caught_up(first, checkpoint, count_batch)
    stored = spark.read.parquet(counts)
    return stored.groupBy("campaign_id", "event", "day").agg(F.sum("touches").cast("bigint").alias("touches"))


# ---------------------------------------------------------------- sales feed


def stream_sales_elt(
    spark: SparkSession, paths: sales.SalesPaths, checkpoint: str, files_per_batch: int = 1,
    spec: landing.LandingSpec = landing.SALES_FIELDS, clock: Callable[[], dt.datetime] | None = None,
) -> DataFrame:
    """Each newly landed file is quarantined, deduplicated and merged as if in a run of its own.

    A batch may take several files: it leaves the rows that merging them one by one would leave, so a
    long backlog need not rewrite the table for every file. The change log has a row for each merged key.

    What lies in the landing zone when the stream starts is read by the time it has caught up, so
    exactly those files, with the ones that no load reads, go to the archive then. Later ones wait
    for the next call. Matching files that the stream's reader passes over are merged last.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    opts = dict(landing.CSV_OPTIONS)
    opts.update(spec.csv_options)
    opts["maxFilesPerTrigger"] = str(files_per_batch)
    stream = spark.readStream.options(**opts).schema(spec.reader_schema()).csv(paths.landing)
    rel = landing.relative_name(landing.decoded_path(F.col("_metadata.file_path")), paths.landing)
    stream = stream.where(landing.matches(rel, spec.pattern)).select(
        *[F.col(f"_c{i}") for i in range(len(spec.fields))],
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )

    def rel_of(c: Column) -> Column:
        return landing.relative_name(landing.decoded_path(c), paths.landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        run_id = f"stream-{batch_id:08d}"
        run_dir = f"{paths.state.rstrip('/')}/run={run_id}"
        files = batch.select("_path").distinct().select(
            "_path", rel_of(F.col("_path")).alias("file_name"), landing.plain_path(F.col("_path")).alias("read_path"), F.lit(None).cast("bigint").alias("size_bytes"),
            F.lit(None).cast("timestamp").alias("stg_modified_ts"),
        )
        manifest = sales.write_once(landing.content_keys(files).withColumn("loaded", F.lit(True)), f"{run_dir}/manifest")
        raw = batch.withColumn("_rid", F.monotonically_increasing_id())
        bronze = sales.bronze_from_raw(raw, manifest, run_dir, spec)
        sales.process_bronze(spark, paths, run_id, run_dir, clock(), bronze, file_by_file=True)

    claim = f"files-{uuid.uuid4().hex[:12]}"
    claim_dir = f"{paths.state.rstrip('/')}/run={claim}"
    listed = sales.write_once(landing.list_files(spark, paths.landing), f"{claim_dir}/listing")
    run_until_caught_up(stream, checkpoint, process)
    hidden = listed.where(landing.passed_over(F.col("file_name")) & landing.matches(F.col("file_name"), spec.pattern))
    if not hidden.isEmpty():
        shown = landing.with_visible_copies(landing.content_keys(hidden), f"{claim_dir}/visible").withColumn("loaded", F.lit(True))
        manifest = sales.write_once(shown, f"{claim_dir}/manifest")
        bronze = sales.load_bronze(spark, f"{claim_dir}/visible", manifest, claim_dir, replace(spec, pattern=None))
        sales.process_bronze(spark, paths, claim, claim_dir, clock(), bronze, file_by_file=True)
    sales.archive_landing(spark, listed, paths, claim_dir, clock())
    return sales.read_processed(spark, paths.processed, sales.processed_schema(_bronze_schema(spark, paths))).select(
        *sales.merge.SALES_MERGE.columns
    )


def _bronze_schema(spark: SparkSession, paths: sales.SalesPaths) -> T.StructType:
    stored = spark.read.parquet(paths.processed)
    return T.StructType([f for f in stored.schema.fields if f.name != "order_month"])


# ---------------------------------------------------------------- bookmarked gold


def line_totals() -> dict[str, Column]:
    """What a bookmarked run adds up for each extract of order lines."""
    return {"units": F.sum("quantity"), "amount": F.sum(F.col("quantity") * F.col("unit_price"))}


def order_totals() -> dict[str, Column]:
    """The same for extracts of orders, which have no units."""
    return {"units": F.lit(None), "amount": F.sum("total_amount")}


def bookmarked_totals(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, out: str, sums: Mapping[str, Column]
) -> DataFrame:
    """One bookmarked run: aggregates only extracts not seen by earlier runs.

    The checkpoint is the bookmark. Each run is one micro-batch over everything new, whose
    per-extract totals (rows, units, amount) are stored under the batch id, so the stored table
    shows which run aggregated which extract and no extract is counted twice.
    """
    stream = file_stream(spark, source, schema, files_per_batch=None)

    def totals(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy("extract_date").agg(
            F.count(F.lit(1)).alias("rows"), sums["units"].cast("bigint").alias("units"), sums["amount"].cast("decimal(22,2)").alias("amount")
        )
        _batch_sink(out)(agg, batch_id)

    run_until_caught_up(stream, checkpoint, totals)
    return spark.read.parquet(out).select(F.col("batch_id").alias("run"), "extract_date", "rows", "units", "amount")
