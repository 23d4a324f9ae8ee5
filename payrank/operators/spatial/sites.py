"""Customers as weighted points, with the sum and top-k aggregations that models run over them.

Customers with identical features and labels are deduplicated into one *site*, so a vector shared
by a third of the portfolio is one row. Each pass reduces a partition to partial sums or top-k
candidates. Only aggregates are collected, and their size depends on the model, not on the data.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.draws import generate_uniform_series
from payrank.functions.geometry import group_indices_by_label, to_list_array, to_matrix
from payrank.operators.features import FEATURES
from payrank.operators.ordering import top_n_per_group
from payrank.workspace import get_parallelism, materialize, materialize_with_metrics

# Array column with a customer's zero-based cluster label in each segmentation.
LABELS = "labels"

# Sites are partitioned across all cores, within these per-task bounds.
MIN_SITES_PER_TASK = 2_000
MAX_SITES_PER_TASK = 1_000_000

# Partial sums with up to this many values are collected directly; otherwise Spark reduces them first.
MAX_DIRECT_NUMBERS = 3_000_000

# (segmentation index in the labels array, cluster label)
ClusterKey = tuple[int, int]

# For each group: its key, the indices of its candidates in a batch, and their scores.
CandidateEntries = Iterable[tuple[tuple[int, ...], np.ndarray, np.ndarray]]

Finding = TypeVar("Finding")

_MATRIX_DDL = "matrix bigint, height bigint, entries array<double>"


def filter_by_segmentation(
    results: Mapping[ClusterKey, Finding], segmentation: int
) -> dict[int, Finding]:
    """Return the per-cluster results of one segmentation, keyed by label in ascending order."""
    return {
        label: results[index, label]
        for index, label in sorted(results)
        if index == segmentation
    }


def with_sort_key(
    rows: DataFrame, arrays: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a hash of the arrays for fast sorting, and return the rows with their grouping keys."""
    return rows.withColumn("sort_key", F.xxhash64(*arrays)), ["sort_key", *arrays]


def deduplicate_into_sites(customers: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate by features and labels, keeping the count as `weight` and the minimum document.

    Also returns the number of sites and of dimensions. Unlabelled customers share one label.
    """
    if LABELS not in customers.columns:
        customers = customers.withColumn(LABELS, F.expr("array(0)"))
    keyed_df, group_keys = with_sort_key(customers, [FEATURES, LABELS])
    deduplicated_df = keyed_df.groupBy(group_keys).agg(
        F.expr("count(*) AS weight"),
        F.expr(f"min({DOCUMENT_COLUMN}) AS {DOCUMENT_COLUMN}"),
    )
    rows, metrics = materialize_with_metrics(
        deduplicated_df.drop("sort_key"),
        count=F.count("*"),
        dimensions=F.max(F.size(FEATURES)),
    )
    return rows, metrics["count"], metrics["dimensions"] or 0


class Batch(NamedTuple):
    """A batch of sites as NumPy arrays, with one row per site."""

    points: np.ndarray
    weights: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> "Batch":
        weights = rows["weight"].to_numpy().astype(float)
        return cls(to_matrix(rows[FEATURES]), weights, to_matrix(rows[LABELS]))

    def clusters(self) -> Iterator[tuple[ClusterKey, np.ndarray]]:
        """Yield the key and member indices of each cluster in the batch."""
        for segmentation, labels in enumerate(self.labels.T):
            for label, members in group_indices_by_label(labels):
                yield (segmentation, label), members


class TopSites(NamedTuple):
    """The top-scoring sites of a group, in descending score order."""

    documents: list[str]
    points: np.ndarray


@dataclass(frozen=True)
class Sites:
    """The `count` sites, checkpointed as `rows` and as Arrow `blocks` in `tasks` partitions.

    Passes read the blocks, so that Spark does not convert every row again in each iteration.
    """

    rows: DataFrame
    count: int
    dimensions: int
    blocks: DataFrame
    tasks: int

    @classmethod
    def of(cls, customers: DataFrame) -> "Sites":
        rows, count, dimensions = deduplicate_into_sites(customers)
        cores = get_parallelism(rows)
        tasks = max(
            min(cores, count // MIN_SITES_PER_TASK), count // MAX_SITES_PER_TASK, 2
        )
        partitioned_df = rows.withColumn(
            "ticket", F.xxhash64(DOCUMENT_COLUMN)
        ).repartition(tasks, DOCUMENT_COLUMN)
        blocks = materialize(
            partitioned_df.mapInArrow(_serialize_batches, "block binary")
        )
        return cls(rows, count, dimensions, blocks, tasks)

    def total(
        self, measure: Callable[[Batch], list[np.ndarray]], numbers: int = 50_000
    ) -> list[np.ndarray]:
        """Sum the matrices returned by `measure` element-wise across all batches.

        Their shapes must be fixed; `numbers` is an approximate upper bound on their combined size.
        """

        def sum_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch_sums = (
                enumerate(measure(Batch.of(rows)))
                for rows in _deserialize_batches(blocks)
            )
            return _matrices_to_batches(_sum_matrices(chain.from_iterable(batch_sums)))

        partial_sums_df = self.blocks.mapInArrow(sum_partition, _MATRIX_DDL)
        if self.tasks * numbers > MAX_DIRECT_NUMBERS:
            partial_sums_df = partial_sums_df.repartition("matrix").mapInArrow(
                lambda rows: _matrices_to_batches(
                    _sum_matrices(_batches_to_matrices(rows))
                ),
                _MATRIX_DDL,
            )
        sums = _sum_matrices(
            _batches_to_matrices(partial_sums_df.toArrow().to_batches())
        )
        return [sums[matrix_id] for matrix_id in sorted(sums)]

    def best(
        self,
        score_candidates: Callable[[Batch], CandidateEntries],
        keep: int,
        sampling_seed: str | None = None,
    ) -> dict[tuple[int, ...], TopSites]:
        """Return the top `keep` sites by score in each group, breaking ties by lowest document.

        If `sampling_seed` is given, sites are instead sampled without replacement, with
        probability proportional to their score.
        """

        def select_partition_top_k(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_scores = {}
            for rows in _deserialize_batches(blocks):
                if entries := list(score_candidates(Batch.of(rows))):
                    yield _select_local_top_k(
                        rows,
                        entries,
                        _compute_sampling_factors(rows, sampling_seed),
                        top_scores,
                        keep,
                    )

        candidates_df = self.blocks.mapInArrow(
            select_partition_top_k,
            f"{DOCUMENT_COLUMN} string, {FEATURES} array<double>, contest array<bigint>, merit double",
        )
        top_k_df = top_n_per_group(
            candidates_df, ["contest"], [F.desc("merit"), DOCUMENT_COLUMN], keep
        )
        return _group_top_sites(top_k_df.toArrow().sort_by("position"))


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in filter(len, batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write(rows)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blocks in batches:
        for block in blocks["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def _sum_matrices(matrices: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    sums = {}
    for matrix_id, matrix in matrices:
        sums[matrix_id] = sums.get(matrix_id, 0.0) + matrix
    return sums


def _matrices_to_batches(
    matrices: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for matrix_id, matrix in matrices.items():
        entries = to_list_array(matrix.reshape(1, -1))
        yield pa.record_batch(
            {"matrix": [matrix_id], "height": [len(matrix)], "entries": entries}
        )


def _batches_to_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for rows in batches:
        for matrix_id, height, entries in zip(*rows.columns):
            yield matrix_id.as_py(), entries.values.to_numpy().reshape(
                height.as_py(), -1
            )


def _compute_sampling_factors(
    rows: pa.RecordBatch, sampling_seed: str | None
) -> np.ndarray:
    """Return per-site score multipliers. Dividing by exponential draws makes top-k a weighted sample."""
    if not sampling_seed:
        return np.ones(rows.num_rows)
    step = np.array([zlib.crc32(sampling_seed.encode())])
    return -1 / np.log(generate_uniform_series(rows["ticket"].to_numpy(), step)[:, 0])


def _select_local_top_k(
    rows: pa.RecordBatch,
    entries: CandidateEntries,
    sampling_factors: np.ndarray,
    top_scores: dict,
    keep: int,
) -> pa.RecordBatch:
    """Return the candidates in the partition's running top-k, updating `top_scores` in place."""
    selected = []
    for group_key, candidate_indices, scores in entries:
        scores = scores * sampling_factors[candidate_indices]
        top_scores[group_key] = np.sort(
            np.concatenate([top_scores.get(group_key, ()), scores])
        )[-keep:]
        in_top_k = scores >= top_scores[group_key].min(initial=np.inf)
        selected.append(
            (
                np.tile(group_key, (in_top_k.sum(), 1)),
                candidate_indices[in_top_k],
                scores[in_top_k],
            )
        )
    group_keys, indices, scores = map(np.concatenate, zip(*selected))
    candidates = rows.select([DOCUMENT_COLUMN, FEATURES]).take(indices)
    return candidates.append_column("contest", to_list_array(group_keys)).append_column(
        "merit", scores
    )


def _group_top_sites(top_rows: pa.Table) -> dict[tuple[int, ...], TopSites]:
    if not top_rows.num_rows:
        return {}
    group_keys, group_ids = np.unique(
        to_matrix(top_rows["contest"]), axis=0, return_inverse=True
    )
    documents = top_rows[DOCUMENT_COLUMN].to_numpy()
    points = to_matrix(top_rows[FEATURES])
    return {
        tuple(group_keys[group_id].tolist()): TopSites(
            list(documents[indices]), points[indices]
        )
        for group_id, indices in group_indices_by_label(group_ids)
    }
