"""Building blocks shared by the streaming jobs.

* **Source.**  A landing folder of Parquet files, read with the file stream source;
  files are taken in the order they landed, a bounded number per micro-batch.
* **Exactly once per line.**  A streaming ``dropDuplicates`` on ``line_id`` keeps the
  ids already seen in the checkpointed state store, so a line landing again adds
  nothing, across any number of stops and restarts.  With a known bound on how late
  a re-delivery can land, ``redelivery_window`` switches to
  ``dropDuplicatesWithinWatermark`` and the state stays bounded.  Large deployments
  should use the RocksDB state store provider.
* **Outputs** are written once per micro-batch, each to its own folder; a replayed
  batch finds them committed.  One stream writes all outputs of a job, so a job keeps the
  seen line ids once and reads each batch once.
* **Running results** are whole tables as of each batch: the one before plus what the
  batch adds.  The work of a batch therefore doesn't grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import checkpoint_dir, new_run_dir

# Landed files taken into one micro-batch.
FILES_PER_BATCH = 1000


def landing_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of one table landing in ``landing_dir`` (``<table>*.parquet``, files or folders)."""
    landed = f"{landing_dir.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(landed).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landed)


def once_per_line(stream: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Drop lines whose ``line_id`` was seen before, in this batch or any earlier one."""
    if redelivery_window:
        return stream.withWatermark("arrived_at", redelivery_window).dropDuplicatesWithinWatermark(["line_id"])
    return stream.dropDuplicates(["line_id"])


def run_dirs(spark: SparkSession, out_dir: str | None, job: str) -> tuple[str, str]:
    """A fresh output folder and a fresh checkpoint folder for one job."""
    out = new_run_dir(spark, out_dir, job)
    ckpt = f"{checkpoint_dir(spark).rstrip('/')}/streams/{out.rsplit('/', 1)[-1]}"
    return out, ckpt


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_batch_once(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output to its own folder unless a committed copy exists.

    A committed folder carries ``_SUCCESS``; a replay of the same batch id after a
    failure finds it and writes nothing.  A folder without it was left by an attempt of
    the same batch that broke off, perhaps after moving its files, and is written anew.
    """
    if _fs_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def batches_to(stream: DataFrame, checkpoint: str, name: str, store: Callable[[DataFrame, int], None]):
    """Start a stream that hands each batch to ``store`` with its id; the batch is evaluated once."""

    def store_kept(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            store(kept, batch_id)
        finally:
            kept.unpersist()

    return (
        stream.writeStream.foreachBatch(store_kept)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What batch ``batch_id`` wrote under ``path``; nothing before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(path, batch_id))


def add_to_totals(partial: DataFrame, path: str, batch_id: int, schema: str, keys: list[str]) -> DataFrame:
    """Store the totals as of this batch: those of the batch before plus ``partial``, summed per key."""
    spark = partial.sparkSession
    both = read_batch(spark, path, batch_id - 1, schema).unionByName(partial)
    sums = [F.sum(c).alias(c) for c in both.columns if c not in keys]
    write_batch_once(both.groupBy(*keys).agg(*sums), batch_path(path, batch_id))
    return read_batch(spark, path, batch_id, schema)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A running result as of the last batch (empty if none yet)."""
    batches = read_partials(spark, path, schema)
    last = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def drain(*queries) -> None:
    """Wait until each available-now query has processed everything landed, then stop."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream {query.name} failed: {error}")


def read_partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed per-batch outputs under ``path`` with their ``batch_id`` (empty if none yet).

    ``schema`` lists the stored columns; ``batch_id`` comes from the folder names.
    """
    full = f"{schema}, batch_id bigint"
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def stream_name(job: str, out: str) -> str:
    return f"{job}_{out.rsplit('-', 1)[-1]}"

