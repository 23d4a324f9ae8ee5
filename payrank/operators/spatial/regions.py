"""Partition the feature space into regions of bounded size and find pairs of neighbouring regions.

Regions are the leaves of a k-d tree, numbered so that dropping the last bit gives the parent ID.
Splits and bounding boxes stay in Spark DataFrames regardless of their number. Regions only
determine where a row is processed; results do not depend on the split points.

For multi-pass algorithms, regions can be *packed*: rows are then stored and shuffled as Arrow IPC
payloads, so that Spark does not convert and sort individual rows on every pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrank.conventions import DEFAULT_SEED, DOCUMENT_COLUMN
from payrank.functions.draws import seeded_hash, uniform
from payrank.functions.geometry import group_indices_by_label, to_matrix
from payrank.operators.features import FEATURES
from payrank.operators.joins import join_lookup
from payrank.workspace import get_parallelism, materialize, materialize_with_metrics

REGION = "region"
BOX_DDL = f"{REGION} int, low array<double>, high array<double>"

PAYLOAD = "parcel"
PAYLOAD_DDL = f"{REGION} int, {PAYLOAD} binary"

# Regions are sized to use all cores, within these row count bounds.
MIN_REGION_ROWS = 500
TARGET_REGION_ROWS = 20_000
REGIONS_PER_TASK = 2

# Splitting continues while a region exceeds this multiple of the target size.
MAX_REGION_SIZE_FACTOR = 2

# Maximum tree levels added per pass, and rows sampled per new region to choose the splits.
LEVELS_PER_PASS = 6
SAMPLE_ROWS_PER_REGION = 100

# Tree levels descended between successive joins that prune bounding box pairs.
LEVELS_PER_JOIN = 3

_BOUND_COLUMNS = ("reach", "floor")


@dataclass(frozen=True)
class Regions:
    """Materialized `rows`, each assigned to a `region` of a k-d tree with `depth` levels."""

    rows: DataFrame
    depth: int
    dimensions: int
    tasks: int

    @classmethod
    def of(
        cls, rows: DataFrame, count: int, min_regions: int | None = None
    ) -> "Regions":
        """Partition `count` rows, which must be non-empty and have bounded duplicates per vector.

        Given enough rows, this creates at least `min_regions` regions, by default one per core.
        """
        cores = get_parallelism(rows)
        target = min(
            max(count / (min_regions or cores), MIN_REGION_ROWS), TARGET_REGION_ROWS
        )
        sized_df = rows.withColumns({REGION: F.lit(0), "region_rows": F.lit(count)})
        depth, max_size = 0, count
        while True:
            levels = min(
                max(math.ceil(math.log2(max_size / target)), 1), LEVELS_PER_PASS
            )
            split_df = _split_regions(sized_df, levels, target).select(
                *rows.columns, REGION
            )
            assigned_df, metrics = materialize_with_metrics(
                split_df, dimensions=F.max(F.size(FEATURES))
            )
            depth += levels
            if max_size <= MAX_REGION_SIZE_FACTOR * TARGET_REGION_ROWS:
                break
            sizes_df = assigned_df.groupBy(REGION).agg(
                F.count("*").alias("region_rows")
            )
            sizes_df, size_metrics = materialize_with_metrics(
                sizes_df, largest=F.max("region_rows")
            )
            # Also stop if the largest region did not shrink: identical vectors cannot be split.
            if (
                not MAX_REGION_SIZE_FACTOR * TARGET_REGION_ROWS
                < size_metrics["largest"]
                < max_size
            ):
                break
            sized_df = join_lookup(assigned_df, sizes_df, REGION)
            max_size = size_metrics["largest"]
        num_regions = math.ceil(count / target)
        # An odd task count avoids partition skew from patterns in the low bits of the region IDs.
        tasks = max(min(cores, num_regions), num_regions // REGIONS_PER_TASK, 2) | 1
        return cls(assigned_df, depth, metrics["dimensions"], tasks)

    @property
    def is_packed(self) -> bool:
        return PAYLOAD in self.rows.columns

    def packed(
        self, prepare: Callable[[pa.Table], pa.Table] = lambda rows: rows
    ) -> "Regions":
        """Apply `prepare` to each region's rows and serialize the result as one payload each."""
        payloads_df = self.each(
            lambda rows: serialize_by_region(prepare(rows)), PAYLOAD_DDL
        )
        return replace(self, rows=materialize(payloads_df))

    def updated(
        self, other_df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> "Regions":
        """Like `packed`, but `func` also receives the rows of `other_df` for the same region."""
        return replace(self, rows=materialize(self._parcels_with(other_df, func)))

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each region's rows. It must return columns in schema order."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payloads in batches:
                for i in range(len(payloads)):
                    yield from func(deserialize_rows(payloads.slice(i, 1))).to_batches()

        if self.is_packed:
            return self.rows.mapInArrow(map_partition, schema)
        return self.apply(self.rows, func, schema)

    def apply(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Group `rows` by region and apply `func` to each group, deserializing any payloads."""
        return self._by_region(rows).applyInArrow(
            lambda group: func(deserialize_rows(group)), schema
        )

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[..., pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the rows with `other_df` by region and apply `func` to each pair of groups."""
        # Re-alias the columns to avoid ambiguous references when `other_df` derives from the rows.
        other_grouped = self._by_region(other_df.toDF(*other_df.columns))
        cogrouped = self._by_region(self.rows).cogroup(other_grouped)
        return cogrouped.applyInArrow(
            lambda left, right: func(deserialize_rows(left), right), schema
        )

    def boxes(self, rows: DataFrame) -> DataFrame:
        """Compute the bounding box and maximum bounds for each region and kind.

        `reach` and `floor` are bounds; all other columns are grouping keys that define the kind.
        """
        points_df = rows.withColumns(
            {"low": F.col(FEATURES), "high": F.col(FEATURES)}
        ).drop(FEATURES)
        return self._merged(points_df, _get_kind_columns(points_df), 0)

    def send(
        self,
        targets_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        *double_columns: str,
    ) -> DataFrame:
        """Replicate rows by applying `func` to each region's rows and its target boxes.

        `func` must return the output of `with_replicas`. Packed regions emit serialized payloads.
        """
        if self.is_packed:
            return self._parcels_with(targets_df, func)
        schema = StructType(list(self.rows.schema))
        for name in double_columns:
            schema.add(name, "double")
        schema.add("at_home", "boolean").add("travels", "boolean")
        return self.apply_with(targets_df, func, schema)

    def hosts(
        self, boxes_df: DataFrame, predicate: str, alike: Sequence[str] = ()
    ) -> DataFrame:
        """Pair each materialized box with target boxes in other regions, prefixed with `host_`.

        Paired boxes match on the `alike` columns and satisfy `predicate`, a SQL expression that may
        use their minimum (`gap`) and maximum (`span`) distance. It must also hold for any boxes
        enclosing such a pair: boxes of the same kind are merged up the tree, and pairs are pruned
        top-down.

        `host_is_tighter` is true for one direction of a pair. Replicating only in that direction
        copies rows from sparse regions to dense ones, which avoids skew in wide regions.
        """
        kind_columns = _get_kind_columns(boxes_df)
        axis_gap = "greatest(low[{0}] - host_high[{0}], host_low[{0}] - high[{0}], 0)"
        axis_span = "greatest(high[{0}] - host_low[{0}], host_high[{0}] - low[{0}])"
        distance_exprs = (
            f"{self._norm(axis_gap)} AS gap",
            f"{self._norm(axis_span)} AS span",
        )
        pairs_df = None
        for shift in reversed(range(0, self.depth, LEVELS_PER_JOIN)):
            source_df = (
                self._merged(boxes_df, kind_columns, shift) if shift else boxes_df
            )
            source_df = source_df.withColumn(
                "parent", F.shiftright(REGION, LEVELS_PER_JOIN)
            )
            target_df = source_df.toDF(*(f"host_{name}" for name in source_df.columns))
            if pairs_df is None:
                join_conditions = [
                    F.col(name) == F.col(f"host_{name}") for name in ("parent", *alike)
                ]
                pairs_df = source_df.join(target_df, join_conditions)
            else:
                keys, target_keys = (
                    [prefix + name for name in kind_columns] for prefix in ("", "host_")
                )
                parent_exprs = f"{REGION} AS parent", f"host_{REGION} AS host_parent"
                parents_df = pairs_df.selectExpr(*parent_exprs, *keys, *target_keys)
                pairs_df = parents_df.join(source_df, ["parent", *keys]).join(
                    target_df, ["host_parent", *target_keys]
                )
            pairs_df = pairs_df.selectExpr("*", *distance_exprs).withColumn(
                "matters", F.expr(predicate)
            )
            pairs_df = pairs_df.filter("matters").drop("matters")
        source_size = f"array({self._norm('high[{0}] - low[{0}]')}, {REGION})"
        target_size = (
            f"array({self._norm('host_high[{0}] - host_low[{0}]')}, host_{REGION})"
        )
        cross_region_df = pairs_df.filter(f"{REGION} <> host_{REGION}")
        return cross_region_df.selectExpr(
            "*", f"{target_size} < {source_size} AS host_is_tighter"
        )

    def _parcels_with(
        self, other_df: DataFrame, func: Callable[..., pa.Table]
    ) -> DataFrame:
        return self.apply_with(
            other_df,
            lambda left, right: serialize_by_region(func(left, right)),
            PAYLOAD_DDL,
        )

    def _merged(
        self, boxes_df: DataFrame, kind_columns: Sequence[str], shift: int
    ) -> DataFrame:
        corners = [
            F.array(
                *(agg(F.col(corner)[axis]) for axis in range(self.dimensions))
            ).alias(corner)
            for agg, corner in ((F.min, "low"), (F.max, "high"))
        ]
        bounds = [
            F.max(name).alias(name)
            for name in boxes_df.columns
            if name in _BOUND_COLUMNS
        ]
        by_ancestor = boxes_df.withColumn(REGION, F.shiftright(REGION, shift)).groupBy(
            REGION, *kind_columns
        )
        return by_ancestor.agg(*corners, *bounds)

    def _norm(self, side: str) -> str:
        squares = (f"pow({side.format(axis)}, 2)" for axis in range(self.dimensions))
        return f"sqrt({' + '.join(squares)})"

    def _by_region(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.tasks, REGION).groupBy(REGION)


def serialize_by_region(rows: pa.Table) -> pa.Table:
    """Serialize the rows into one Arrow IPC payload per region, matching `PAYLOAD_DDL`."""
    regions, payloads = [], []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for region, indices in group_indices_by_label(rows[REGION].to_numpy()):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write(rows.take(indices))
        regions.append(region)
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            REGION: pa.array(regions, pa.int32()),
            PAYLOAD: pa.array(payloads, pa.binary()),
        }
    )


def deserialize_rows(rows: pa.Table | pa.RecordBatch) -> pa.Table:
    """Deserialize one or more payloads into a table. Plain rows are returned unchanged."""
    if PAYLOAD not in rows.column_names:
        return rows
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(payload.as_buffer(), options=options)
        for payload in rows[PAYLOAD]
    )
    return pa.concat_tables([reader.read_all() for reader in readers]).combine_chunks()


def _get_kind_columns(boxes_df: DataFrame) -> list[str]:
    return [
        name
        for name in boxes_df.columns
        if name not in (REGION, "low", "high", *_BOUND_COLUMNS)
    ]


def _split_regions(sized_df: DataFrame, levels: int, target: float) -> DataFrame:
    """Assign each row to a region `levels` deeper, using splits computed from per-region samples."""

    def compute_splits(sample: pa.Table) -> pa.Table:
        points = to_matrix(sample[FEATURES])
        row_count = sample["region_rows"][0].as_py()
        axes, thresholds = _compute_median_splits(
            points, levels, enough=0.75 * target / row_count * len(points)
        )
        return pa.table(
            {REGION: sample[REGION][:1], "axes": [axes], "values": [thresholds]}
        )

    random_value = uniform(seeded_hash(DEFAULT_SEED, "guide", DOCUMENT_COLUMN, REGION))
    sample_df = sized_df.filter(
        random_value * F.col("region_rows") < 2**levels * SAMPLE_ROWS_PER_REGION
    )
    ddl = f"{REGION} int, axes array<bigint>, values array<double>"
    splits_df = (
        sample_df.select(REGION, "region_rows", FEATURES)
        .groupBy(REGION)
        .applyInArrow(compute_splits, ddl)
    )
    assigned_df = join_lookup(sized_df, splits_df, REGION).withColumn("_node", F.lit(1))
    child_node = F.expr(
        f"2 * _node + IF({FEATURES}[axes[_node]] > `values`[_node], 1, 0)"
    )
    for _ in range(levels):
        assigned_df = assigned_df.withColumn("_node", child_node)
    return assigned_df.withColumn(
        REGION, (F.col(REGION) - 1) * 2**levels + F.col("_node")
    )


def _compute_median_splits(
    points: np.ndarray, levels: int, enough: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split axis and threshold. Node n has children 2n (<=) and 2n + 1 (>)."""
    axes = np.zeros(2**levels, int)
    thresholds = np.full(2**levels, np.inf)
    points_by_node = {1: points}
    for node in range(1, 2**levels):
        node_points = points_by_node.pop(node)
        if (
            len(node_points) > enough
            and (has_spread := np.ptp(node_points, axis=0) > 0).any()
        ):
            axes[node] = np.where(has_spread, node_points.std(axis=0), -1).argmax()
            coordinates, counts = np.unique(
                node_points[:, axes[node]], return_counts=True
            )
            thresholds[node] = coordinates[
                np.abs(counts.cumsum()[:-1] - len(node_points) / 2).argmin()
            ]
        is_above = node_points[:, axes[node]] > thresholds[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~is_above],
            node_points[is_above],
        )
    return axes, thresholds


def compute_bounding_box(region_rows: pa.Table, **extra_columns: float) -> pa.Table:
    """Return one row with the region's ID and bounding box (`BOX_DDL`), plus any extra columns."""
    points = to_matrix(region_rows[FEATURES])
    row = {"low": points.min(axis=0), "high": points.max(axis=0), **extra_columns}
    return pa.table(
        {REGION: region_rows[REGION][:1]}
        | {name: [value] for name, value in row.items()}
    )


def iter_target_boxes(targets: pa.Table, *extra_columns: str) -> Iterable[tuple]:
    """Iterate over each target box's region, low corner, high corner and any extra columns."""
    names = f"host_{REGION}", "host_low", "host_high", *extra_columns
    return zip(*(targets[name].to_numpy() for name in names))


def with_replicas(
    region_rows: pa.Table, destinations: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Return a region's rows plus replicas for the other regions they must be compared in.

    `destinations` pairs each target region with the indices of the rows to replicate there.
    `at_home` is true for originals, and `travels` flags both a replicated row and its replicas.
    """
    num_rows = region_rows.num_rows
    source_region = region_rows[REGION][0].as_py()
    keys = [
        int(region) * num_rows + indices
        for region, indices in [(source_region, np.arange(num_rows)), *destinations]
    ]
    regions, indices = np.divmod(np.unique(np.concatenate(keys)), num_rows)
    replicated = region_rows.take(indices).set_column(
        region_rows.schema.get_field_index(REGION),
        REGION,
        pa.array(regions, pa.int32()),
    )
    flagged = replicated.append_column("at_home", pa.array(regions == source_region))
    return flagged.append_column("travels", pa.array(np.bincount(indices)[indices] > 1))
