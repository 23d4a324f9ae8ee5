"""Parquet tables that are updated incrementally in numbered steps.

Each step writes its own folder, which is committed once Spark adds the success marker. An
interrupted job therefore leaves the previous state readable, and steps are idempotent.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrank.files import list_complete_folders, locate, list_entry_names, touch
from payrank.operators.ordering import get_latest_per_key
from payrank.operators.small_tables import create_literal_table
from payrank.workspace import spread, estimate_task_count

# Target bucket size. A task that writes or joins a bucket holds about this many rows.
ROWS_PER_BUCKET = 500_000

# Up to FEW_KEYS keys use a broadcast join. Above that, an unbucketed table is repartitioned by key
# into partitions of about VERSIONS_PER_TASK rows, regardless of spark.sql.shuffle.partitions.
FEW_KEYS = 10_000
VERSIONS_PER_TASK = 100_000

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_BUCKETS_MARKER = "_BUCKETS_"


def write_folder(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: int
) -> None:
    """Write the rows with a success marker, overwriting any output of an interrupted attempt."""
    writer = rows.write.option(_SUCCESS_MARKER_SETTING, "true")
    writer.save(path, file_format, mode="overwrite", **options)


@dataclass(frozen=True)
class StepFolders:
    """Write-once partition folders at `<path>/step=<n>`."""

    spark: SparkSession
    path: str
    ddl: str
    file_format: str = "parquet"

    def steps(self) -> list[int]:
        """Return the committed steps in ascending order."""
        folder_names = list_complete_folders(self.spark, self.path)
        return sorted(int(name.removeprefix("step=")) for name in folder_names)

    def write(self, rows: DataFrame, step: int) -> None:
        """Write the rows for a step, unless it is already committed."""
        if step in self.steps():
            # A replayed micro-batch must still be evaluated so that Spark commits its state.
            rows.write.format("noop").mode("append").save()
        else:
            write_folder(rows, f"{self.path}/step={step}", self.file_format)

    def read(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Read the given steps (by default, all committed steps), including the `step` column."""
        steps = self.steps() if steps is None else steps
        ddl = f"{self.ddl}, step bigint"
        if not steps:
            return create_literal_table(self.spark, [], ddl)
        reader = self.spark.read.schema(ddl).option("basePath", self.path)
        return reader.load(
            [f"{self.path}/step={step}" for step in steps], self.file_format
        )


class KeyedTable:
    """A merge-on-read Parquet table with one row per key: an initial load plus a per-step change log.

    Null is a valid key. Storage is append-only; to compact a long history, initialize a new
    table from `read()`.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, ddl: str) -> None:
        self.key = key
        self.loaded = StepFolders(spark, f"{path}/loaded", ddl)
        self.changes = StepFolders(spark, f"{path}/changes", f"{ddl}, removed boolean")

    def last_step(self) -> int | None:
        """Return the latest committed step, or None if nothing has been written."""
        return max(self.loaded.steps() + self.changes.steps(), default=None)

    def start(self, rows: DataFrame, step: int = 0) -> None:
        """Write the initial load, unless the table already exists."""
        if self.last_step() is None:
            self.loaded.write(rows, step)

    def upsert(
        self, rows: DataFrame, step: int, remove_if: Column | None = None
    ) -> None:
        """Insert or update rows by key, and delete the keys of rows that match `remove_if`."""
        is_removed = F.lit(False) if remove_if is None else remove_if
        self.changes.write(rows.withColumn("removed", is_removed), step)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        base_df = self.loaded.read().drop("step")
        steps = self.changes.steps()
        if not steps:
            return base_df
        changes_df = self.changes.read(steps)
        if changes_df.count() > FEW_KEYS:
            return self._surviving(spread(self.versions(), self.key, VERSIONS_PER_TASK))
        unchanged_df = self._joined(base_df, F.broadcast(changes_df), "left_anti")
        return unchanged_df.unionByName(self._surviving(changes_df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for `keys_df` (read twice). Small key sets shuffle only matches."""
        versions_df = self.versions()
        num_keys = keys_df.count()
        if num_keys <= FEW_KEYS:
            return self._surviving(
                self._joined(versions_df, F.broadcast(keys_df), "left_semi")
            )
        # Union the keys in as rows with a null step, so one shuffle suffices and null keys match.
        combined_df = versions_df.unionByName(
            keys_df.select(self.key), allowMissingColumns=True
        )
        num_partitions = (
            estimate_task_count(versions_df, VERSIONS_PER_TASK)
            + num_keys // VERSIONS_PER_TASK
        )
        is_requested = F.max(F.col("step").isNull()).over(Window.partitionBy(self.key))
        flagged_df = combined_df.repartition(num_partitions, self.key).withColumn(
            "_wanted", is_requested
        )
        return self._surviving(
            flagged_df.filter("_wanted AND step IS NOT NULL").drop("_wanted")
        )

    def versions(self) -> DataFrame:
        """Return all row versions with their `removed` flag and `step` (-1 for the initial load)."""
        base_df = self.loaded.read().withColumns(
            {"step": F.lit(-1), "removed": F.lit(False)}
        )
        return base_df.unionByName(self.changes.read())

    def _joined(self, rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_keys_df = keys_df.select(F.col(self.key).alias("_other"))
        return rows.join(join_keys_df, F.col(self.key).eqNullSafe(F.col("_other")), how)

    def _surviving(self, versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(versions_df, self.key, ["step"])
        return latest_df.filter("NOT removed").drop("removed", "step")


class BucketedTable(KeyedTable):
    """A keyed table whose large initial load is bucketed by key, so it is shuffled only once.

    Reads and lookups then shuffle only the changes, regardless of their volume. An empty marker
    file next to the buckets records the bucket count; a load without one is read as plain Parquet.
    """

    def start(self, rows: DataFrame, step: int = 0) -> None:
        """Deduplicate and write the initial load, unless the table exists. `rows` should be cheap to count."""
        if self.last_step() is not None:
            return
        num_buckets = estimate_task_count(rows, ROWS_PER_BUCKET)
        folder = self._folder(step)
        writer = (
            rows.repartition(num_buckets, self.key)
            .distinct()
            .write.option(_SUCCESS_MARKER_SETTING, "true")
        )
        with _temporary_table_name(rows.sparkSession) as table_name:
            bucketed_writer = writer.bucketBy(num_buckets, self.key).sortBy(self.key)
            bucketed_writer.saveAsTable(
                table_name, "parquet", mode="overwrite", path=folder
            )
        touch(rows.sparkSession, f"{folder}/{_BUCKETS_MARKER}{num_buckets}")

    def first_load(self) -> DataFrame:
        """Return the rows of the initial load, including the `step` column."""
        spark = self.loaded.spark
        steps = self.loaded.steps()
        file_names = list_entry_names(spark, self._folder(steps[0])) if steps else []
        markers = [name for name in file_names if name.startswith(_BUCKETS_MARKER)]
        if not markers:
            return self.loaded.read(steps)
        num_buckets = int(markers[0].removeprefix(_BUCKETS_MARKER))
        with _temporary_table_name(spark) as table_name:
            create_table_sql = f"""CREATE TABLE {table_name} ({self.loaded.ddl}) USING parquet
                CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION :folder"""
            spark.sql(create_table_sql, {"folder": self._folder(steps[0])})
            return spark.table(table_name).withColumn(
                "step", F.lit(steps[0]).cast("bigint")
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        base_df = self.first_load().drop("step")
        steps = self.changes.steps()
        if not steps:
            return base_df
        changes_df = self.changes.read(steps)
        unmatched_df = base_df.join(changes_df.select(self.key), self.key, "left_anti")
        unchanged_df = unmatched_df.filter(~self._is_null_in(changes_df)).select(
            base_df.columns
        )
        return unchanged_df.unionByName(self._surviving(changes_df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for `keys_df`, which is read more than once."""
        base_df = self.first_load().withColumn("removed", F.lit(False))
        non_null_matches_df = base_df.join(
            keys_df.select(self.key), self.key, "left_semi"
        )
        base_matches_df = base_df.filter(self._is_null_in(keys_df)).unionByName(
            non_null_matches_df
        )
        change_matches_df = self._joined(self.changes.read(), keys_df, "left_semi")
        return self._surviving(base_matches_df.unionByName(change_matches_df))

    def _is_null_in(self, keys_df: DataFrame) -> Column:
        """Match null keys with a separate predicate, because a null-safe join cannot use bucketing."""
        is_null = F.col(self.key).isNull()
        return is_null & F.lit(not keys_df.filter(is_null).isEmpty())

    def _folder(self, step: int) -> str:
        # Qualify the path, as the catalog resolves relative paths against the warehouse directory.
        fs, folder = locate(self.loaded.spark, f"{self.loaded.path}/step={step}")
        return fs.makeQualified(folder).toString()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for the external table that bucketing requires. Drop it on exit, keeping its files."""
    table_name = f"payrank_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
