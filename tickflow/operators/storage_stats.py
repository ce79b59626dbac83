"""Storage reports: object listings, per-extension counts and table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIB = 1024 * 1024


def file_extension(key) -> F.Column:
    """Lower-cased text after the key's last '.', or the whole key without one."""
    return F.lower(F.substring_index(key, ".", -1))


def storage_metrics(files: DataFrame) -> DataFrame:
    """One row over an object listing (``key``, ``size_bytes``): totals, raw and
    processed file counts and a map of objects per extension.

    The per-extension counts are reduced by a grouped aggregate first, so the
    final map is built from one row per distinct extension, not per object.
    """
    per_ext = (files.groupBy(file_extension(F.col("key")).alias("ext"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum("size_bytes").alias("bytes"),
                    F.count_if(F.col("key").startswith("raw/")).alias("raw"),
                    F.count_if(F.col("key").startswith("processed/")).alias("processed")))
    total = per_ext.agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_size_bytes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_objects"),
        F.coalesce(F.sum("raw"), F.lit(0)).cast("bigint").alias("raw_data_files"),
        F.coalesce(F.sum("processed"), F.lit(0)).cast("bigint").alias("processed_data_files"),
        F.map_from_entries(F.collect_list(F.struct("ext", "n"))).alias("file_types_distribution"))
    return total.select(
        "total_size_bytes",
        F.round(F.col("total_size_bytes") / float(MIB), 2).alias("total_size_mb"),
        "total_objects", "raw_data_files", "processed_data_files", "file_types_distribution")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (all subfolders) with size and modification time.

    Uses the ``binaryFile`` source without its content column, so only the file
    listing is read; hidden and underscore-prefixed files are skipped by Spark.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified")))


def parquet_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every Parquet file below ``root`` (files with rows only),
    taken from the scan's per-file metadata column."""
    return (spark.read.option("recursiveFileLookup", "true").parquet(root)
            .groupBy(F.col("_metadata.file_path").alias("path"))
            .agg(F.count(F.lit(1)).alias("record_count")))


def table_stats(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per table (name -> path): rows, bytes of its files (each counted once) and
    mean row size, plus a ``total`` row. All tables are reduced in one job."""
    parts = []
    for name, path in tables.items():
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        size = list_files(spark, path).agg(F.coalesce(F.sum("size_bytes"), F.lit(0))
                                           .alias("size_bytes"))
        parts.append(rows.select(F.lit(name).alias("table_name"), "row_count",
                                 F.lit(None).cast("bigint").alias("size_bytes")))
        parts.append(size.select(F.lit(name).alias("table_name"),
                                 F.lit(None).cast("bigint").alias("row_count"), "size_bytes"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_table = union.groupBy("table_name").agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"))
    total = per_table.agg(F.lit("total").alias("table_name"),
                          F.sum("row_count").cast("bigint").alias("row_count"),
                          F.sum("size_bytes").cast("bigint").alias("size_bytes"))
    out = per_table.unionByName(total)
    return out.withColumn("avg_row_bytes",
                          F.try_divide(F.col("size_bytes").cast("double"), F.col("row_count")))
