"""A Spark session with settings suited to large round logs.

Only settings the user or the cluster has not set are filled in, so
``spark-submit --conf`` and ``spark-defaults.conf`` always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Defaults for big inputs: adaptive execution re-plans joins and splits
# skewed partitions at run time, shuffles start with many partitions that are
# coalesced towards the advisory size, and layers are written as zstd Parquet.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "roundlog", **overrides: str) -> SparkSession:
    """Get or create a session, filling in ``SCALE_DEFAULTS`` where nothing is set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in SCALE_DEFAULTS.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    return spark
