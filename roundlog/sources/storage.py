"""Stored layers: bronze and quarantine partitioned by run, silver and gold whole.

All layers are zstd Parquet. Run-partitioned layers are written with dynamic
partition overwrite, so writing a set of runs replaces exactly those runs'
folders and leaves every other run as it was; repeating a write changes
nothing. Layers are read back with their declared schema, which keeps run ids
such as ``00123456`` as text.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LAKE_CONF = "spark.roundlog.lake.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    return d


def lake_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Where the layers of the input folder ``data_dir`` are kept.

    ``spark.roundlog.lake.dir`` when set, else a folder under the checkpoint
    folder. Each input folder gets its own subfolder, so two inputs never
    overwrite each other's layers.
    """
    base = spark.conf.get(LAKE_CONF, None) or os.path.join(checkpoint_root(spark), "roundlog-lake")
    if data_dir is None:
        return base
    place = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return os.path.join(base, key)


def write_runs(df: DataFrame, path: str, whole: bool = False) -> None:
    """Write rows partitioned by run_id, replacing only the runs present in ``df``.

    With ``whole`` the table is replaced, so runs absent from ``df`` go. Each
    task writes a file for every run it holds, so ``df`` should have
    its runs gathered in few tasks.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .option("compression", "zstd")
        .partitionBy("run_id")
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch: int | str, part: str = "batch_id") -> None:
    """Write ``df`` as the folder of ``batch``; other batches stay, and writing a batch again replaces it.

    However many runs a batch touches, each task writes one file, in the order
    of runs so that readers of a few runs can skip most of it.
    """
    write_table(df.sortWithinPartitions("run_id"), os.path.join(path, f"{part}={batch}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table that is kept by batch, with their ``batch_id``."""
    return spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(path)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Of a table that is kept by batch, each run's rows from the latest batch that holds the run."""
    rows = read_batches(spark, path, schema)
    latest = rows.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["run_id", "batch_id"], "left_semi").select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` wholly."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a run-partitioned layer with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def row_counts(spark: SparkSession, tables: dict[str, str], key: str = "table_name") -> DataFrame:
    """One row per stored table: its name and row count, counted by Spark from the files."""
    parts = [
        spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias(key), F.col("count").cast("long").alias("n_rows")
        )
        for name, path in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_layer_stats(spark: SparkSession, path: str) -> DataFrame:
    """Files and rows of a stored layer, counted from the files' own metadata column."""
    return spark.read.parquet(path).agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )
