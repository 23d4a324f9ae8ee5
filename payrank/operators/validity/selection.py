"""Model selection: compare candidate segmentations on three validity measures and choose one."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.clustering.rules import AssignmentRule
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import LABELS, Sites, filter_by_segmentation
from payrank.operators.validity.connectivity import total_connectivity
from payrank.operators.validity.dunn import dunn_index, measure_extents
from payrank.operators.validity.many_clusters import ManyClusters
from payrank.operators.validity.silhouette import Widths, measure_silhouettes
from payrank.workspace import materialize, run_concurrently

# Maps each measure to whether higher values are better.
MEASURES = {"connectivity": False, "dunn": True, "silhouette": True}

# Candidates with at most this many clusters are evaluated in shared passes over the data, with a
# summary of each cluster sent to every task.
FEW_CLUSTERS_THRESHOLD = 64


class Candidate(NamedTuple):
    """A cluster count and a clustering method. Candidates sort in tie-breaking order."""

    k: int
    method: str

    @property
    def family(self) -> str:
        """The method name without the suffix that distinguishes candidates with the same `k`."""
        return self.method.partition("_")[0]


@dataclass(frozen=True)
class Comparison:
    """Customers with their label under each candidate, and each candidate's measures.

    `medoids` holds the documents of the cluster medoids, for candidates that have them.
    `rules` assign new customers, for candidates where cluster membership alone is not enough.
    """

    labelled: DataFrame
    values: dict[Candidate, dict[str, float | None]]
    medoids: dict[Candidate, list[str]] = field(default_factory=dict)
    rules: dict[Candidate, AssignmentRule] = field(default_factory=dict)

    def winners(self) -> dict[str, Candidate]:
        """Return the best candidate for each measure that has at least one non-null value."""
        winners = {}
        for measure, higher_is_better in MEASURES.items():
            ranked = sorted(
                (-value if higher_is_better else value, candidate)
                for candidate, values in self.values.items()
                if (value := values[measure]) is not None
            )
            if ranked:
                winners[measure] = ranked[0][1]
        return winners

    def chosen(self) -> Candidate | None:
        """Return the candidate that ranks first on the most measures."""
        wins = Counter(self.winners().values())
        return min(
            wins, key=lambda candidate: (-wins[candidate], candidate), default=None
        )

    def measures_table(self) -> DataFrame:
        """Return one row per candidate and measure."""
        rows = [
            (method, k, measure, value)
            for (k, method), values in self.values.items()
            for measure, value in values.items()
        ]
        return self._table(rows, "method string, k int, measure string, value double")

    def choice_table(self) -> DataFrame:
        """Return one row per measure with its best candidate and the overall chosen candidate."""
        chosen = self.chosen()
        rows = [
            (
                measure,
                best.method,
                best.k,
                self.values[best][measure],
                chosen.method,
                chosen.k,
            )
            for measure, best in self.winners().items()
        ]
        ddl = """measure string, method string, k int, value double,
            chosen_method string, chosen_k int"""
        return self._table(rows, ddl)

    def league_table(self) -> DataFrame:
        """Return one row per candidate with its measures, win count and whether it is chosen.

        `name` matches `method` in the other tables, where it has a suffix if candidates share a `k`.
        """
        wins = Counter(self.winners().values())
        chosen = self.chosen()
        rows = [
            (candidate.family, candidate.k, *(values[name] for name in MEASURES))
            + (wins[candidate], candidate == chosen, candidate.method)
            for candidate, values in self.values.items()
        ]
        measure_ddl = ", ".join(f"{name} double" for name in MEASURES)
        ddl = f"method string, k int, {measure_ddl}, wins int, chosen boolean, name string"
        return self._table(rows, ddl)

    def all_labels(self, *keep: str) -> DataFrame:
        """Return each customer's one-based `cluster` under every candidate, plus the `keep` columns."""
        lookup_rows = [(idx, method, k) for idx, (k, method) in enumerate(self.values)]
        exploded = self.labelled.selectExpr(
            DOCUMENT_COLUMN, *keep, f"posexplode({LABELS}) AS (at, label)"
        )
        joined = exploded.join(
            F.broadcast(self._table(lookup_rows, "at int, method string, k int")), "at"
        )
        return joined.selectExpr(
            DOCUMENT_COLUMN, "method", "k", "label + 1 AS cluster", *keep
        )

    def chosen_labels(self) -> DataFrame:
        """Return the customers with the chosen `method`, `k` and `cluster`, null if none is chosen."""
        chosen = self.chosen()
        k, method = chosen or (None, None)
        label = (
            F.col(LABELS)[list(self.values).index(chosen)] if chosen else F.lit(None)
        )
        columns = {
            "method": F.lit(method).cast("string"),
            "k": F.lit(k).cast("int"),
            "cluster": (label + 1).cast("int"),
        }
        return self.labelled.withColumns(columns).drop(LABELS)

    def _table(self, rows: list[tuple], ddl: str) -> DataFrame:
        return create_literal_table(self.labelled.sparkSession, rows, ddl)


def compare_candidates(
    labelled: DataFrame, candidates: Sequence[Candidate]
) -> Comparison:
    """Evaluate all candidates on customers that have a feature vector and one label per candidate."""
    labelled = materialize(labelled)
    if not candidates:
        return Comparison(labelled, {})
    small_k_positions = [
        idx
        for idx, candidate in enumerate(candidates)
        if candidate.k <= FEW_CLUSTERS_THRESHOLD
    ]
    large_k_positions = [
        idx for idx in range(len(candidates)) if idx not in small_k_positions
    ]
    steps = [partial(total_connectivity, labelled)]
    steps += [
        partial(_measure_single_segmentation, labelled, idx)
        for idx in large_k_positions
    ]
    steps += (
        [partial(_measure_segmentations, labelled, small_k_positions)]
        if small_k_positions
        else []
    )
    connectivity, *results = run_concurrently(labelled.sparkSession, *steps)
    measures_by_position = {
        idx: measures for result in results for idx, measures in result.items()
    }
    values = {
        candidate: dict(
            zip(MEASURES, (connectivity.get(idx, 0.0), *measures_by_position[idx]))
        )
        for idx, candidate in enumerate(candidates)
    }
    return Comparison(labelled, values)


def _measure_segmentations(
    labelled: DataFrame, positions: Sequence[int]
) -> dict[int, tuple]:
    """Compute the Dunn index and silhouette of the segmentations at `positions` in the label array."""
    labels = F.array(*(F.col(LABELS)[position] for position in positions))
    sites = Sites.of(labelled.withColumn(LABELS, labels))
    extents, widths = run_concurrently(
        labelled.sparkSession,
        lambda: measure_extents(sites),
        lambda: measure_silhouettes(sites, len(positions)),
    )
    return {
        position: (
            dunn_index(filter_by_segmentation(extents, idx).values()),
            Widths.combined(filter_by_segmentation(widths, idx).values()).mean,
        )
        for idx, position in enumerate(positions)
    }


def _measure_single_segmentation(
    labelled: DataFrame, position: int
) -> dict[int, tuple]:
    clusters = ManyClusters.of(labelled, F.col(LABELS)[position])
    dunn, widths = run_concurrently(
        labelled.sparkSession, clusters.dunn, clusters.silhouette
    )
    return {position: (dunn, widths.mean)}
