"""Questions about paths, asked of the file system that holds them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def exists(spark: SparkSession, path: str) -> bool:
    system, hadoop = _status(spark, path)
    return system.exists(hadoop)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, hadoop = _status(spark, path)
    return system.exists(hadoop) and system.getFileStatus(hadoop).isDirectory()
