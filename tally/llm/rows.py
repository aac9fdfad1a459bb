"""Working on documents batch by batch in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ROWS = 256


def read_shared(spark: SparkSession, path: str):
    """Broadcast a small model file, so that only the driver needs to see its path."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough that long texts and their tokens fit in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def per_document(
    docs: DataFrame, id_col: str, text_col: str, schema: str,
    make: Callable[[], Callable[[str], tuple]], release: Callable[[], None] | None = None,
) -> DataFrame:
    """One output row per document: its id, then what the function from ``make`` returns.

    ``make`` runs once per task, and ``release`` when the task has ended.  A null text counts as empty.  Only the two named
    columns are read, so other columns, whatever they are called, cannot clash.
    """
    selected = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result_of = None
        try:
            for batch in small_batches(batches):
                result_of = result_of or make()
                results = [result_of(text or "") for text in batch["text"].to_pylist()]
                columns = [batch["id"], *(pa.array(column) for column in zip(*results, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])
        finally:
            if release and result_of:
                release()

    names = [part.split()[0] for part in schema.split(",")]
    id_type = docs.schema[id_col].dataType.simpleString()
    plain = ", ".join([f"`0` {id_type}", *(f"`{i + 1}` {part.split()[1]}" for i, part in enumerate(schema.split(",")))])
    return selected.mapInArrow(run, plain).toDF(id_col, *names)
