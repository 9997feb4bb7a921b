"""The lake's layout: one folder per layer (bronze, silver, gold) and one per table.

Each publish of a table is a version in a folder of its own, and counts once Spark has marked it
complete. Then the catalog's entry, in the database named by the layer, is pointed at it. Until
then readers see the version before, and a publish that breaks off takes no number.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import fs
from strata.session import scratch_dir

_VERSION = "version-"


class Lake:
    """Publishes DataFrames as layer tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "lake") -> Lake:
        """A fresh lake under the session's checkpoint root."""
        return cls(spark, scratch_dir(spark, name))

    def folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> dict[int, str]:
        """The folder of every complete version, by number."""
        folder = self.folder(layer, table)
        names = sorted(n for n in fs.list_folders(folder) if n.startswith(_VERSION))
        return {int(n.split("-")[1]): f"{folder}/{n}" for n in names if fs.is_committed(f"{folder}/{n}")}

    def path(self, layer: str, table: str) -> str:
        """Where the table's current rows lie: its last version, or its folder if it is only appended to."""
        versions = self.versions(layer, table)
        return versions[max(versions)] if versions else self.folder(layer, table)

    def publish(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (), register: bool = True
    ) -> DataFrame:
        """Writes ``df`` as the table's next version and (re)registers it; returns the table."""
        number = max(self.versions(layer, table), default=0) + 1
        path = f"{self.folder(layer, table)}/{_VERSION}{number:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if register:
            self.register(layer, table, path, partitioned=bool(partition_by))
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        df.write.mode("append").parquet(self.folder(layer, table))

    def register(self, layer: str, table: str, path: str, partitioned: bool = False) -> None:
        """External table ``layer.table`` over ``path`` with the schema found in its files.

        A table that is known with the same columns only changes its location, in one step.
        """
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        name = f"`{layer}`.`{table}`"
        if spark.catalog.tableExists(f"{layer}.{table}"):
            known, found = (s.simpleString() for s in (spark.table(name).schema, spark.read.parquet(path).schema))
            if known == found and not partitioned:
                return self.relocate(layer, table, path)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(f"{layer}.{table}", path=path, source="parquet")
        if partitioned:
            spark.catalog.recoverPartitions(f"{layer}.{table}")

    def relocate(self, layer: str, table: str, path: str, partitioned: bool = False) -> None:
        """Points a registered table, with the columns it has, at a new folder and its partitions."""
        spark, name = self.spark, f"`{layer}`.`{table}`"
        if partitioned:
            # Partitions remember their folders; there is one for each month or so.
            held = [
                ", ".join("`{}` = '{}'".format(*part.split("=", 1)) for part in row[0].split("/"))
                for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
            ]
            if held:
                spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(f"PARTITION ({spec})" for spec in held))
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        if partitioned:
            spark.catalog.recoverPartitions(f"{layer}.{table}")
        spark.catalog.refreshTable(f"{layer}.{table}")

    def table(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        """The table as it is, or as it was in an earlier ``version``."""
        return self.spark.read.parquet(self.path(layer, table) if version is None else self.versions(layer, table)[version])

    def version_changes(self, layer: str, table: str, key: str) -> DataFrame:
        """(version, row, added, changed) for each row of every version; ``row`` holds its columns.

        ``added`` means that the version before has no row with this key, ``changed`` that it has a
        different one (null equals null).
        """
        stored = [self.spark.read.parquet(path).select(F.lit(n).alias("version"), F.struct("*").alias("row")) for n, path in self.versions(layer, table).items()]
        rows = reduce(DataFrame.unionByName, stored)
        before = F.lag(F.struct("version", "row")).over(Window.partitionBy(f"row.{key}").orderBy("version"))
        follows = F.coalesce(F.col("before.version") == F.col("version") - 1, F.lit(False))
        return rows.withColumn("before", before).select(
            "version", "row", (~follows).alias("added"), (follows & ~F.col("before.row").eqNullSafe(F.col("row"))).alias("changed")
        )
