"""Reading the landed tables and writing result tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.  Results
are written to a fresh sub-folder of an output root so that a job never replaces
or removes data it did not create in the same run.  The root is the caller's
``out_dir`` or, when none is given, a folder under the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster names shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SUFFIX = ".parquet"
# A table whose rows take up to this many bytes is sent whole to every task that joins it.
BROADCAST_BYTES = 64 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    With none configured, a folder under the session's warehouse, which all executors
    share, takes its place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which a job writes its tables."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/tally-tables"


def new_run_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """A fresh folder for one run of one job; nothing is ever written over."""
    return f"{output_root(spark, out_dir)}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading the written table back cuts the lineage, so later steps start from
    stored data instead of recomputing the plan after a lost executor.  A table
    partitioned by folder is read back with the schema it was written with, so
    partition values keep their type (a file name such as ``000123`` stays a string)
    and the columns keep their order.
    """
    writer = df.write.mode("errorifexists")
    if not partition_by:
        writer.parquet(path)
        return df.sparkSession.read.parquet(path)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the session's checkpoint folder and read it back."""
    return write_table(df, new_run_dir(df.sparkSession, None, name))


def join_side(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Prepare the smaller table of a join: broadcast when its rows prove small, stored otherwise.

    A table aggregated on the join key would keep that partitioning, and adaptive
    execution then can't split a hot key of the other side.  A stored one is shuffled
    for the join, which lets it.
    """
    n_bytes = table.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    return F.broadcast(table) if n_bytes <= BROADCAST_BYTES else store(table, "join-side")


def one_per_line(lines: DataFrame) -> DataFrame:
    """Drop re-delivered copies of whole lines.

    The rows are shuffled by ``line_id`` first, so they are sorted once, after the
    shuffle, and not a second time before it.
    """
    return lines.repartition("line_id").dropDuplicates(["line_id"])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least as many partitions as there are cores.

    Jobs that explode every token of every article do far more work per line than
    the scan.  A table stored as one large row group is read by a single task, so
    that work would run on one core; such a scan is spread by a round-robin
    repartition.  When the scan already yields enough splits, as any large table
    does, the DataFrame is returned unchanged.  Column pruning and filters still
    reach the scan below the repartition.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
