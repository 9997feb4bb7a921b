"""Landing-zone scans: headered CSV files read by position, with per-row file lineage.

A landing zone is a folder of CSV drops. A load lists it once (the manifest), reads the
listed files whose relative path matches a pattern, types the positional fields and tags
every row with its file's relative name, modification time, content fingerprint and the
row's position inside the file.

Row positions survive file splitting: the scan records each row's
``monotonically_increasing_id`` and its split's ``_metadata.file_block_start``; after one
materialisation, a running sum of rows per split gives each split's offset in its file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import fs
from strata.functions import casts

# The sales feed's file-name rule: the relative path must fully match it (case-sensitive).
SALES_PATTERN = r".*supply_sales.*\.csv"


@dataclass(frozen=True)
class Field:
    """One positional CSV field: its output name and how its text is typed."""

    name: str
    kind: str  # text | integer | decimal | date


@dataclass(frozen=True)
class LandingSpec:
    """Positional layout of a landing feed and the file-name pattern it loads."""

    fields: tuple[Field, ...]
    pattern: str | None = SALES_PATTERN
    csv_options: dict = field(default_factory=dict)

    def reader_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(self.fields))])


# The ten fields of the ERP sales feed, in file order.
SALES_FIELDS = LandingSpec(
    fields=(
        Field("sales_order_number", "text"),
        Field("sales_order_linenumber", "integer"),
        Field("order_date", "date"),
        Field("customer_name", "text"),
        Field("email", "text"),
        Field("item", "text"),
        Field("quantity", "integer"),
        Field("unitprice", "decimal"),
        Field("tax", "decimal"),
        Field("status", "text"),
    )
)

LINEAGE_COLUMNS = ["file_row_number", "file_content_key", "file_name", "stg_modified_ts"]

_TYPERS = {
    "text": casts.cast_text,
    "integer": casts.try_integer,
    "decimal": casts.try_decimal,
    "date": casts.try_date,
}

# CSV dialect of the drops: comma, UTF-8, one header line, doubled quotes inside quoted
# fields, empty field as NULL, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "recursiveFileLookup": "true",
}


def decoded_path(c: Column) -> Column:
    """``_metadata.file_path`` is a URI; decode it (a literal '+' stays a '+')."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _path_marker(root: str) -> str:
    root = root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    elif "://" in root:
        root = root.split("://", 1)[1]
        root = root[root.index("/"):] if "/" in root else ""
    return root + "/"


def relative_name(decoded: Column, root: str) -> Column:
    """The decoded path relative to ``root``."""
    marker = _path_marker(root)
    start = F.locate(marker, decoded) + F.lit(len(marker))
    return decoded.substr(start, F.lit(1 << 30))


def matches(rel: Column, pattern: str | None) -> Column:
    """Full, case-sensitive match of a relative path against ``pattern``."""
    if pattern is None:
        return F.lit(True)
    return rel.rlike(f"^(?:{pattern})$")


def plain_path(uri: Column) -> Column:
    """A path as Spark reports it, decoded and without scheme and host."""
    return F.regexp_replace(decoded_path(uri), r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "")


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Every file under ``root`` whose relative path matches ``pattern``, from one listing.

    Columns: ``_path``, ``file_name`` (relative), ``size_bytes``, ``stg_modified_ts`` and
    ``read_path``, by which the file's rows are recognised. Names that Spark's readers pass over
    are listed like any other.
    """
    listed = spark.createDataFrame(fs.list_files(root), "_path string, file_name string, size_bytes bigint, modified_us bigint")
    return listed.where(matches(F.col("file_name"), pattern)).select(
        F.concat(F.lit(root.rstrip("/") + "/"), "file_name").alias("_path"),
        "file_name",
        "size_bytes",
        F.timestamp_micros("modified_us").alias("stg_modified_ts"),
        F.concat(F.lit(_path_marker(root)), "file_name").alias("read_path"),
    )


def passed_over(file_name: Column) -> Column:
    """Whether Spark's readers skip the file: its name, or a folder on the way, starts with ``_`` or ``.``."""
    return file_name.rlike(r"(^|/)[_.]")


def with_visible_copies(manifest: DataFrame, folder: str) -> DataFrame:
    """``manifest`` with a copy under ``folder`` for each file that Spark's readers pass over.

    The copies are made on executors; ``_path`` and ``read_path`` of those rows name them.
    """
    hidden = passed_over(F.col("file_name"))
    copy = F.concat(F.sha2(F.col("file_name").cast("binary"), 256), F.lit(".csv"))
    moved = manifest.where(hidden).withColumn("target", F.concat(F.lit(f"{folder}/"), copy))

    def copy_files(batches):
        for pdf in batches:
            for source, target in zip(pdf["_path"], pdf["target"]):
                fs.copy(fs_path(source), target)
            yield pdf

    from strata.session import ship_package

    ship_package(manifest.sparkSession)
    copies = moved.mapInPandas(copy_files, moved.schema).withColumns({"_path": F.col("target"), "read_path": F.concat(F.lit(_path_marker(folder)), copy)})
    return manifest.where(~hidden).unionByName(copies.drop("target"))


def content_keys(manifest: DataFrame) -> DataFrame:
    """Adds ``file_content_key`` (MD5 of the file's bytes), read on executors in chunks.

    Files with identical bytes get the same key. A null ``stg_modified_ts`` is filled from the
    file system, which knows microseconds where Hadoop reports whole milliseconds.
    """
    from strata.session import ship_package

    ship_package(manifest.sparkSession)

    def hash_files(batches):
        for pdf in batches:
            found = [fs.fingerprint(fs_path(p)) for p in pdf["_path"]]
            yield pdf.assign(file_content_key=[key for key, _ in found], _modified=[time for _, time in found])

    schema = T.StructType([*manifest.schema.fields, T.StructField("file_content_key", T.StringType()), T.StructField("_modified", T.LongType())])
    # Spread files over tasks: hashing is I/O bound and files are independent.
    n = max(1, manifest.sparkSession.sparkContext.defaultParallelism)
    keyed = manifest.repartition(n, "_path").mapInPandas(hash_files, schema)
    return keyed.withColumn("stg_modified_ts", F.coalesce("stg_modified_ts", F.timestamp_micros("_modified"))).drop("_modified")


def fs_path(uri: str) -> str:
    """A Spark file URI as a path pyarrow can open (decoding %-escapes for local files)."""
    from urllib.parse import unquote

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return unquote(path)
    return uri


def scan_raw(spark: SparkSession, root: str, spec: LandingSpec) -> DataFrame:
    """Positional text fields of the matching files, plus the split coordinates needed for row numbering.

    The result must be materialised once before row numbers are derived from it.
    """
    opts = dict(CSV_OPTIONS)
    opts.update(spec.csv_options)
    raw = spark.read.options(**opts).schema(spec.reader_schema()).csv(root)
    rel = relative_name(decoded_path(F.col("_metadata.file_path")), root)
    raw = raw.where(matches(rel, spec.pattern))
    return raw.select(
        *[F.col(f"_c{i}") for i in range(len(spec.fields))],
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )


def typed(raw: DataFrame, spec: LandingSpec) -> DataFrame:
    """Names and types the positional fields; drops no row (failed casts are NULL)."""
    cols = [_TYPERS[f.kind](F.col(f"_c{i}")).alias(f.name) for i, f in enumerate(spec.fields)]
    return raw.select(*cols, "_path", "_block", "_rid")


def split_lineage(staged: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per (file, split): the split's row offset in its file, plus file lineage.

    ``manifest`` carries ``read_path``, ``file_name``, ``stg_modified_ts`` and
    ``file_content_key`` per listed file.
    """
    blocks = staged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_rid").alias("_first_rid")
    )
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    return blocks.withColumn("read_path", plain_path(F.col("_path"))).join(manifest, "read_path", "inner").select(
        "_path", "_block", "_offset", "_first_rid", "_rows", "file_name", "stg_modified_ts", "file_content_key"
    )


def with_lineage(staged: DataFrame, lineage: DataFrame, spec: LandingSpec) -> DataFrame:
    """Typed rows of listed files with ``file_row_number`` (from 1) and file lineage.

    The lineage table has one row per split. Rows of files missing from the manifest
    (arrived after the listing) are left out.
    """
    joined = staged.join(lineage, ["_path", "_block"], "inner")
    row_number = (F.col("_offset") + F.col("_rid") - F.col("_first_rid") + F.lit(1)).cast("bigint")
    return joined.select(
        *[f.name for f in spec.fields],
        row_number.alias("file_row_number"),
        "file_content_key",
        "file_name",
        "stg_modified_ts",
    )
