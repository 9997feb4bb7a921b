"""What lies in a folder of Parquet tables, read from the files' footers on executors.

The result has the shape of a crawler's observations, so all catalog jobs work on real folders.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import fs
from strata.session import ship_package

#: Under this key Spark keeps a file's own schema, which names types that Parquet does not know.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


def file_columns(path: str) -> list[tuple[str, str, bool]]:
    """(name, Spark type, nullable) of each column of one Parquet file; only its footer is read."""
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import from_arrow_schema

    store, name = fs.resolve(path)
    found = pq.read_schema(name, filesystem=store)
    stored = (found.metadata or {}).get(SPARK_SCHEMA)
    schema = T.StructType.fromJson(json.loads(stored)) if stored else from_arrow_schema(found)
    return [(f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields]


def list_tables(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """(path, table_root, partition_path) of every Parquet file under ``folders``.

    Folders named ``key=value`` are partitions; the one above them is the table. Of a table that is
    published in versions, only the last complete one counts. Hidden and temporary files do not.
    """
    listed = [(f"{folder.rstrip('/')}/{name}",) for folder in folders for _, name, _, _ in fs.list_files(folder)]
    files = spark.createDataFrame(listed, "path string")
    place = F.regexp_replace("path", "/[^/]*$", "")
    partition = F.regexp_extract(place, "/((?:[^/=]+=[^/]*/?)+)$", 1)
    files = files.select("path", partition.alias("partition_path"), F.regexp_replace(place, "(/[^/=]+=[^/]*)+$", "").alias("stored"))
    files = files.withColumn("table_root", F.regexp_replace("stored", "/version-[0-9]+-[^/]*$", ""))
    complete = files.where(F.col("path").endswith("/_SUCCESS") & (F.col("stored") != F.col("table_root")))
    last = complete.groupBy("table_root").agg(F.max("stored").alias("last"))
    data = files.where(F.col("path").endswith(".parquet") & ~F.col("path").rlike("/[_.][^/]*$|/_temporary/"))
    data = data.join(last, "table_root", "left").where((F.col("stored") == F.col("table_root")) | (F.col("stored") == F.col("last")))
    return data.select("path", "table_root", "partition_path", "stored")


def observe_folders(spark: SparkSession, folders: Sequence[str], crawl_id: int = 1) -> DataFrame:
    """Observations (crawl_id, table_root, stored, partition_path, column_name, data_type, ordinal, is_nullable).

    ``stored`` is the folder that the table's files lie in. One row for each different column of a
    partition, however many files have it. Files without columns show nothing.
    """
    ship_package(spark)
    names = ["table_root", "stored", "partition_path"]

    def read_footers(batches):
        import pandas as pd

        for pdf in batches:
            rows = [(*place, k, *column) for path, *place in pdf[["path", *names]].itertuples(index=False) for k, column in enumerate(file_columns(path))]
            yield pd.DataFrame(rows, columns=[*names, "ordinal", "column_name", "data_type", "is_nullable"])

    schema = "table_root string, stored string, partition_path string, ordinal int, column_name string, data_type string, is_nullable boolean"
    files = list_tables(spark, folders).repartition(spark.sparkContext.defaultParallelism, "path")
    return files.mapInPandas(read_footers, schema).distinct().withColumn("crawl_id", F.lit(crawl_id).cast("bigint"))
