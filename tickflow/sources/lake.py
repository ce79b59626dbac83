"""The hour-partitioned Parquet lake of ticks and its catalog table.

Rows are filed under unpadded ``year=/month=/day=/hour=`` folders of their UTC
batch (arrival) time. Writes append; the catalog table is an external table over
the lake folder and only shows partitions that were registered, so a partition
becomes visible once its files are complete. Partitions are registered
individually (``ADD IF NOT EXISTS``), never by re-listing the whole lake.

Before writing, rows are rebalanced on the partition columns: adaptive execution
splits a heavy hour into several tasks and merges light ones, so file sizes stay
even however skewed the batch is. Within a file rows are sorted by symbol and
fetch time, which lets Parquet row-group statistics skip data on symbol lookups.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.functions.timeparse import parse_iso_timestamp
from tickflow.sources import files
from tickflow.session import observed

LAKE_PARTITIONS = ["year", "month", "day", "hour"]
LAKE_DATABASE = "market_lake"


class EmptyBatchError(ValueError):
    """Raised when a write is asked to store no rows."""


def with_hour_partition(df: DataFrame, column: str) -> DataFrame:
    """Add ``year, month, day, hour`` (UTC parts of ``column``)."""
    c = F.col(column)
    return df.withColumns({"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c),
                           "hour": F.hour(c)})


def lake_rows(ticks: DataFrame, batch_column: str = "batch_timestamp") -> DataFrame:
    """Ticks prepared for the lake: rows with a batch time, its partition columns
    and partition text, lake lineage and the parsed last-update time."""
    bt = F.col(batch_column)
    rows = ticks.where(bt.isNotNull())
    rows = with_hour_partition(rows, batch_column)
    return rows.withColumns({
        "partition_date": F.date_format(bt, "yyyy-MM-dd"),
        "partition_hour": F.date_format(bt, "HH"),
        "data_type": F.lit("batch"),
        "pipeline_stage": F.lit("s3_storage"),
        "last_updated_ts": parse_iso_timestamp(F.col("last_updated")),
    })


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class LakeTable:
    """An external, partitioned Parquet table in the session catalog."""

    def __init__(self, spark: SparkSession, path: str, name: str,
                 partitions: list[str] | None = None, database: str = LAKE_DATABASE):
        self.spark = spark
        self.path = path.rstrip("/")
        self.database = database
        self.name = f"{database}.{name}"
        self.partitions = list(partitions or LAKE_PARTITIONS)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def declare(self, schema: StructType) -> None:
        """Create the database and the external table if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        data_cols = StructType([f for f in schema.fields if f.name not in self.partitions])
        part_cols = [schema[p] for p in self.partitions]
        columns = _ddl(StructType(data_cols.fields + part_cols))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partitions)}) LOCATION '{self.path}'")

    def add_new_columns(self, schema: StructType) -> list[str]:
        """Add columns of ``schema`` the table lacks, so later files can add fields."""
        have = {f.name for f in self.spark.table(self.name).schema.fields}
        new = [f for f in schema.fields if f.name not in have]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_ddl(StructType(new))})")
        return [f.name for f in new]

    def register(self, partitions: list[tuple]) -> int:
        """Register partitions (tuples in partition-column order); idempotent."""
        if not partitions:
            return 0
        specs = " ".join(
            "PARTITION (" + ", ".join(f"{c}={_sql_value(v)}" for c, v in zip(self.partitions, p)) + ")"
            for p in partitions)
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        return len(partitions)

    def registered(self) -> DataFrame:
        """Registered partitions as a DataFrame of typed partition columns."""
        schema = self.spark.table(self.name).schema
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        parts = rows.select(F.split("partition", "/").alias("kv"))
        return parts.select(*[
            F.element_at(F.split(F.col("kv")[i], "="), 2).cast(schema[c].dataType).alias(c)
            for i, c in enumerate(self.partitions)])

    def drop(self, partitions: list[tuple]) -> None:
        """Unregister partitions. The table is external, so files stay where they
        are (for the storage lifecycle to expire); readers no longer see them.
        ``recover`` leaves them out: they are listed beside the table."""
        if not partitions:
            return
        kinds = StructType([self.table().schema[p] for p in self.partitions])
        self.spark.createDataFrame(partitions, kinds).coalesce(1).write.mode("append").parquet(f"{self.path}-dropped")
        self._unregister(partitions)

    def recover(self) -> None:
        """Register all partitions found in the table's folder, except dropped ones."""
        before = {tuple(r) for r in self.registered().collect()}
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        if files.exists(self.spark, f"{self.path}-dropped"):
            dropped = {tuple(r) for r in self.spark.read.parquet(f"{self.path}-dropped").distinct().collect()}
            self._unregister(sorted(dropped - before))

    def _unregister(self, partitions: list[tuple]) -> None:
        if not partitions:
            return
        specs = ", ".join(
            "PARTITION (" + ", ".join(f"{c}={_sql_value(v)}" for c, v in zip(self.partitions, p)) + ")"
            for p in partitions)
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def attach(self, locations: dict[tuple, str]) -> None:
        """Point partitions at folders: registered ones are moved, new ones are
        added with their location (one statement for all new partitions)."""
        if not locations:
            return
        have = {tuple(r) for r in self.registered().collect()}
        new = {p: loc for p, loc in locations.items() if p not in have}
        for p, loc in locations.items():
            if p in have:
                self.relocate(p, loc)
        if new:
            specs = " ".join(
                "PARTITION (" + ", ".join(f"{c}={_sql_value(v)}" for c, v in zip(self.partitions, p))
                + f") LOCATION '{loc}'" for p, loc in sorted(new.items()))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def write_version(self, rows: DataFrame, sort_by: list[str] | None = None) -> dict[tuple, str]:
        """Write ``rows`` as a new version folder of the table, partitioned like
        it, and return each written partition's folder. Nothing existing is
        replaced or removed; ``attach`` makes the version visible."""
        version = f"{self.path}/v-{uuid.uuid4().hex[:12]}"
        seen = Observation(f"version_{uuid.uuid4().hex[:8]}")
        watched = rows.observe(seen, F.collect_set(F.struct(*self.partitions)).alias("parts"))
        (watched.hint("rebalance", *self.partitions)
         .sortWithinPartitions(*self.partitions, *(sort_by or []))
         .write.partitionBy(*self.partitions).parquet(version))
        parts = sorted((tuple(r) for r in observed(seen, parts=[])["parts"]), key=_null_first)
        return {p: version + "/" + "/".join(f"{c}={_path_value(v)}" for c, v in zip(self.partitions, p))
                for p in parts}

    def relocate(self, partition: tuple, location: str) -> None:
        """Point one registered partition at a rewritten copy of its rows."""
        spec = ", ".join(f"{c}={_sql_value(v)}" for c, v in zip(self.partitions, partition))
        self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({spec}) SET LOCATION '{location}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def within(self, partitions: list[tuple]) -> DataFrame:
        """Rows of the given partitions; Spark reads no other, as the filter is on partition columns alone."""
        named = F.concat_ws("/", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in self.partitions])
        return self.table().where(named.isin(["/".join("" if v is None else str(v) for v in p) for p in partitions]))

    def append(self, rows: DataFrame, sort_by: list[str] | None = None,
               allow_empty: bool = False) -> list[tuple]:
        """Append ``rows`` under their partition folders, declare the table if
        absent, add new columns and register the written partitions.

        Returns the written partitions. Refuses an empty batch unless
        ``allow_empty``, in which case nothing is written.
        """
        written = sorted((tuple(r) for r in rows.select(*self.partitions).distinct().collect()), key=_null_first)
        if not written and not allow_empty:
            raise EmptyBatchError(f"refusing to write an empty batch to {self.name}")
        if not self.exists():
            self.declare(rows.schema)
        else:
            self.add_new_columns(rows.schema)
        if written:
            self.insert(rows, written, sort_by)
        return written

    def insert(self, rows: DataFrame, partitions: list[tuple], sort_by: list[str] | None = None) -> None:
        """Insert ``rows``, which are in ``partitions``, where the catalog has these partitions.

        A partition that was dropped while its files stayed gets a new folder, so that its old
        rows don't come back. Columns that ``rows`` lacks are null.
        """
        have = {tuple(r) for r in self.registered().collect()}
        absent = [p for p in partitions if p not in have and None not in p]
        if absent and files.exists(self.spark, self.path):
            folder = lambda top, p: top + "/" + "/".join(
                f"{c}={_path_value(v)}" for c, v in zip(self.partitions, p))
            version = f"{self.path}/v-{uuid.uuid4().hex[:12]}"
            self.attach({p: folder(version, p) for p in absent
                         if files.exists(self.spark, folder(self.path, p))})
        given = set(rows.columns)
        columns = [F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in self.table().schema]
        # The writer needs rows ordered by partition; ordering by the partition
        # columns and then ``sort_by`` meets that with one sort and keeps each
        # file ordered for row-group skipping.
        (rows.select(*columns).hint("rebalance", *self.partitions)
         .sortWithinPartitions(*self.partitions, *(sort_by or [])).write.insertInto(self.name))
        # Rows of a micro-batch are written by the stream's own session; this one still lists the old files.
        self.spark.catalog.refreshTable(self.name)


def _null_first(values: tuple) -> tuple:
    return tuple((v is not None, v) for v in values)


def _sql_value(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    if isinstance(v, dt.date):
        return f"DATE '{v.isoformat()}'"
    return str(v)


def _path_value(v) -> str:
    return v.isoformat() if isinstance(v, dt.date) else str(v)


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Point the unpartitioned catalog table ``database.name`` at the Parquet folder
    ``path``, declaring it if absent; readers change from the old rows to the new at once."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")


def read_lake(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read the lake folder directly, with the union of all files' columns."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
