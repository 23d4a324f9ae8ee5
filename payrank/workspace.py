"""Where intermediate results live: the shared folder named by `spark.checkpoint.dir`.

Nothing is kept on an executor, so losing one costs only its running tasks.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import count
from typing import Any

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from payrank.errors import InputError
from payrank.files import locate, list_entry_names, touch

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_MARKER = "_PAYRANK_OUTPUT"

Store = Callable[[DataFrame], DataFrame]

# Maps each shared folder in use to the subfolder this process created for `stored` tables.
_APP_LIFETIME_FOLDERS: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder, which all executors can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_folder(
            sc.master
        )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="payrank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return the `chosen` output folder, defaulting to a new path for `job` in the shared folder.

    Jobs overwrite their previous outputs, so a non-empty folder without the marker is rejected.
    """
    if not chosen:
        return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    entry_names = list_entry_names(spark, chosen)
    if entry_names and OUTPUT_MARKER not in entry_names:
        raise InputError(
            f"{chosen} holds other files; choose a new or empty output folder"
        )
    touch(spark, f"{chosen}/{OUTPUT_MARKER}")
    return chosen


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that repeated reads do not recompute them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, store: Store = materialize, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` with `store` and compute aggregate metrics in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *aliased_metrics)), observation.get


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table that is deleted when the process exits.

    Parquet gives Spark accurate size statistics for join planning, whereas a checkpoint inherits
    an estimate, which iterative joins inflate until planning stalls.
    """
    shared_folder = get_shared_folder(rows.sparkSession)
    if shared_folder not in _APP_LIFETIME_FOLDERS:
        _APP_LIFETIME_FOLDERS[shared_folder] = _get_app_lifetime_folder(
            rows.sparkSession
        )
    return _written(rows, f"{_APP_LIFETIME_FOLDERS[shared_folder]}/{uuid.uuid4().hex}")


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Store]:
    """Yield a `stored`-like function whose tables are deleted on exit; materialize results first."""
    folder = resolve_output_folder(spark, None, job)
    table_ids = count()
    try:
        yield lambda rows: _written(rows, f"{folder}/{next(table_ids)}")
    finally:
        fs, hadoop_path = locate(spark, folder)
        fs.delete(hadoop_path, True)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_app_lifetime_folder(spark: SparkSession) -> str:
    folder = resolve_output_folder(spark, None, "tables")
    fs, hadoop_path = locate(spark, folder)

    @atexit.register
    def delete_folder() -> None:
        with suppress(Py4JError, OSError):
            fs.delete(hadoop_path, True)

    return folder


def spread(rows: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Repartition by `key` across all cores, for rows that are cheap to count but costly to process.

    The partition count is explicit, because Spark would otherwise coalesce partitions by size.
    """
    return rows.repartition(estimate_task_count(rows, rows_per_task), key)


def estimate_task_count(rows: DataFrame, rows_per_task: int) -> int:
    """Return enough tasks to use all cores and limit each task to about `rows_per_task` rows."""
    return max(get_parallelism(rows), rows.count() // rows_per_task)


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark steps in parallel threads to use cores that would otherwise be idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
