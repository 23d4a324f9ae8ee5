"""Intermediate tables staged in shared storage, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.files import open_in_task
from payrank.workspace import Store, materialize_with_metrics, scratch_tables, stored

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"

# Approximate number of bytes of a side table that a task holds in memory at once.
SIDE_BLOCK_BYTES = 16 * 2**20
MAX_BROADCAST_BYTES = 8 * 2**20


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: bool | int
) -> Iterator[None]:
    """Temporarily override a Spark config. Use only for settings that do not affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def stored_steps(spark: SparkSession, job: str) -> Iterator[Store]:
    """Yield a scratch table store that deletes shuffle files after each write, not at job end."""
    with scratch_tables(spark, job) as store, session_setting(
        spark, SHUFFLE_CLEANUP, True
    ):
        yield store


@dataclass(frozen=True)
class SideTable:
    """A side input of any size that every task scans in full, such as a set of queries.

    Tables up to `MAX_BROADCAST_BYTES` are broadcast. Larger ones stay in shared storage, and tasks
    stream them with pyarrow.
    """

    small: Broadcast | None
    files: list[str]
    n_bytes: int

    @classmethod
    def of(
        cls, rows: DataFrame, row_bytes: Column, store: Store = stored
    ) -> "SideTable":
        table, metrics = materialize_with_metrics(rows, store, n_bytes=F.sum(row_bytes))
        n_bytes = metrics["n_bytes"] or 0
        if n_bytes <= MAX_BROADCAST_BYTES:
            return cls(
                rows.sparkSession.sparkContext.broadcast(table.toArrow()), [], n_bytes
            )
        return cls(None, table.inputFiles(), n_bytes)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """Yield all rows in non-empty blocks of about `SIDE_BLOCK_BYTES`."""
        buffer, buffered_bytes = [], 0
        for batch in filter(len, self._batches()):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= SIDE_BLOCK_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def _batches(self, rows: int = 256) -> Iterator[pa.RecordBatch]:
        if self.small:
            yield from self.small.value.to_batches(rows)
        for file in self.files:
            with open_in_task(file) as stream:
                yield from pq.ParquetFile(stream).iter_batches(rows, use_threads=False)
