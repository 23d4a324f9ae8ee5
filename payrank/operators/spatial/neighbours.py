"""Exact k-nearest-neighbour search using spatial partitioning.

Each row's search radius, an upper bound on the distance to its neighbours, is computed within its
home region. The row is then replicated to the few regions within that radius. Each region returns
its nearest candidates, which are merged into a global top k.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.geometry import (
    box_gap,
    squared_distances,
    to_list_array,
    to_matrix,
)
from payrank.operators.features import FEATURES
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import top_n_per_group
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.regions import (
    BOX_DDL,
    PAYLOAD_DDL,
    REGION,
    Regions,
    compute_bounding_box,
    iter_target_boxes,
    serialize_by_region,
    deserialize_rows,
    with_replicas,
)
from payrank.operators.spatial.sites import LABELS, with_sort_key
from payrank.operators.spatial.tiles import (
    DISTANCE_EPSILON,
    iter_blocks_within_radius,
    split_into_tiles,
)
from payrank.workspace import materialize, materialize_with_metrics, stored

NEIGHBOUR = "neighbour_document"

# Distances are compared at nine decimal places; ties are broken by ascending document.
DISTANCE_STEPS = 1e9

# A row's search radius is the distance to its k-th neighbour in a tile of about this many rows.
REACH_TILE_POINTS = 256

# Cells per unit of the grid used to detect groups of near-duplicate vectors that all tie.
_TIE_GRID_CELLS = 2**20

_PAIRS_DDL = f"{DOCUMENT_COLUMN} string, {NEIGHBOUR} string, distance double"


def find_nearest_per_region(
    df: DataFrame,
    row_count: int,
    k: int,
    radius: float = np.inf,
    seeks: Column | None = None,
) -> DataFrame:
    """Return candidate pairs with their `distance`, including each row's `k` nearest within `radius`.

    `df` must be materialized, with `row_count` rows and a bounded number of duplicates per vector.
    Rows where `seeks` is false are not queried, but can still be returned as neighbours.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    if not row_count:
        return create_literal_table(df.sparkSession, [], _PAIRS_DDL)

    def search_region(region_rows: pa.Table) -> pa.Table:
        region_rows = region_rows.sort_by(DOCUMENT_COLUMN)
        return _to_document_pairs(
            region_rows, _find_local_neighbours(region_rows, k, radius)
        )

    regions = _partition_into_regions(
        df, row_count, F.lit(True) if seeks is None else seeks
    ).packed()
    return regions.apply(
        replicate_within_radius(regions, k, radius), search_region, _PAIRS_DDL
    )


def compute_distances_per_region(
    sites: DataFrame, site_count: int, k: int
) -> DataFrame:
    """Return candidate `distances` arrays that cover each site's `k` nearest customers.

    A site represents `weight` customers and counts as its own nearest neighbour. Short arrays are
    padded with infinity.
    """
    ddl = f"{DOCUMENT_COLUMN} string, distances array<double>"
    if not site_count:
        return create_literal_table(sites.sparkSession, [], ddl)

    def search_region(region_rows: pa.Table) -> pa.Table:
        points = to_matrix(region_rows[FEATURES])
        radii = region_rows["reach"].to_numpy().clip(0)
        repeats = (
            region_rows["weight"].to_numpy().clip(max=k)
            * region_rows["at_home"].to_numpy()
        )
        top_k = np.full((len(points), k), np.inf)
        for rows, _, distances in iter_blocks_within_radius(
            points, radii, points.repeat(repeats, axis=0)
        ):
            merged = np.hstack([top_k[rows], distances])
            top_k[rows] = np.partition(merged, k - 1, axis=1)[:, :k]
        distance_lists = pa.table(
            {
                DOCUMENT_COLUMN: region_rows[DOCUMENT_COLUMN],
                "distances": to_list_array(top_k),
            }
        )
        return distance_lists.filter(top_k.min(axis=1) <= radii + DISTANCE_EPSILON)

    regions = _partition_into_regions(
        sites, site_count, F.col("weight") < k, "weight"
    ).packed()
    return regions.apply(
        replicate_within_radius(regions, max(k - 1, 1), np.inf), search_region, ddl
    )


def summarize_cross_region_neighbours(
    df: DataFrame, row_count: int, k: int, summarize: Callable[..., pa.Table], ddl: str
) -> DataFrame:
    """Apply `summarize` to each region's representatives and their `k` nearest-neighbour pairs.

    `df` is the output of `select_representatives`. The callback receives the region's rows and,
    for every pair, the query row's index, the neighbour's 1-based rank and a mask of the labels
    that differ. Rows whose neighbours all share their labels may have no pairs.
    """
    if not row_count:
        return create_literal_table(df.sparkSession, [], ddl)

    def add_origin_columns(home_rows: pa.Table) -> pa.Table:
        indexed_rows = home_rows.append_column(
            "slot", pa.array(np.arange(len(home_rows)))
        )
        return indexed_rows.append_column("home", home_rows[REGION])

    def find_candidates(region_rows: pa.Table) -> pa.Table:
        region_rows = region_rows.sort_by(DOCUMENT_COLUMN)
        query_indices, neighbour_indices = pairs = _find_local_neighbours(
            region_rows, k, np.inf
        )
        labels = np.ascontiguousarray(to_matrix(region_rows[LABELS]).T)
        label_differs = np.array(
            [values[query_indices] != values[neighbour_indices] for values in labels]
        )
        document_pairs = _to_document_pairs(region_rows, pairs)
        candidates = {
            REGION: region_rows["home"].take(query_indices),
            "slot": region_rows["slot"].take(query_indices),
            "steps": np.rint(document_pairs["distance"].to_numpy() * DISTANCE_STEPS),
            NEIGHBOUR: document_pairs[NEIGHBOUR],
            "differs": to_list_array(np.packbits(label_differs, axis=0).T),
        }
        # Always keep replicated rows: they may have differently labelled neighbours in another region.
        keep_mask = region_rows["travels"].to_numpy().copy()
        keep_mask[query_indices[label_differs.any(axis=0)]] = True
        return serialize_by_region(
            pa.table(candidates).filter(keep_mask[query_indices])
        )

    def rank_and_summarize(home_rows: pa.Table, payloads: pa.Table) -> pa.Table:
        label_count = len(home_rows[LABELS][0])
        row_indices = np.arange(0)
        if not len(payloads):
            return summarize(
                home_rows, row_indices, row_indices, np.zeros((0, label_count), bool)
            )
        sort_keys = [(name, "ascending") for name in ("slot", "steps", NEIGHBOUR)]
        candidates = deserialize_rows(payloads).sort_by(sort_keys)
        row_indices = candidates["slot"].to_numpy()
        ranks = (
            np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) + 1
        )
        in_top_k = ranks <= k
        label_differs = np.unpackbits(
            to_matrix(candidates["differs"])[in_top_k], axis=1, count=label_count
        )
        return summarize(
            home_rows, row_indices[in_top_k], ranks[in_top_k], label_differs.view(bool)
        )

    regions = _partition_into_regions(
        df, row_count, F.col("weight") > 0, "weight", LABELS
    ).packed(add_origin_columns)
    candidates_df = regions.apply(
        replicate_within_radius(regions, k, np.inf), find_candidates, PAYLOAD_DDL
    )
    return regions.apply_with(candidates_df, rank_and_summarize, ddl)


def _partition_into_regions(
    df: DataFrame, row_count: int, seeks: Column, *extra_columns: str
) -> Regions:
    return Regions.of(
        df.select(DOCUMENT_COLUMN, FEATURES, seeks.alias("seeks"), *extra_columns),
        row_count,
    )


def replicate_within_radius(regions: Regions, k: int, radius: float) -> DataFrame:
    """Add each row's search radius as `reach` and replicate the row to other regions within it."""

    def compute_region_bounds(home_rows: pa.Table) -> pa.Table:
        return compute_bounding_box(
            home_rows, reach=_compute_search_radii(home_rows, k, radius).max()
        )

    def replicate_rows(home_rows: pa.Table, target_boxes: pa.Table) -> pa.Table:
        radii = _compute_search_radii(home_rows, k, radius)
        (query_indices,) = np.nonzero(radii >= 0)
        points = to_matrix(home_rows[FEATURES])[query_indices]
        max_distances = radii[query_indices] + DISTANCE_EPSILON
        replica_assignments = [
            (region, query_indices[box_gap(points, points, low, high) <= max_distances])
            for region, low, high in iter_target_boxes(target_boxes)
        ]
        return with_replicas(
            home_rows.append_column("reach", pa.array(radii)), replica_assignments
        )

    boxes = materialize(regions.each(compute_region_bounds, f"{BOX_DDL}, reach double"))
    return regions.send(
        regions.hosts(boxes, f"gap <= reach + {DISTANCE_EPSILON}"),
        replicate_rows,
        "reach",
    )


def _compute_search_radii(home_rows: pa.Table, k: int, radius: float) -> np.ndarray:
    """Return an upper bound on each row's neighbour distances, or -1 for rows that are not queried."""
    points = to_matrix(home_rows[FEATURES])
    is_query = home_rows["seeks"].to_numpy()
    radii = np.where(is_query, float(radius), -1)
    for tile in split_into_tiles(points, REACH_TILE_POINTS + 2 * k):
        if len(tile) > k and len(query_indices := tile[is_query[tile]]):
            sq_distances = np.partition(
                squared_distances(points[query_indices], points[tile]), k, axis=1
            )
            radii[query_indices] = np.minimum(np.sqrt(sq_distances[:, k]), radius)
    return radii


def _find_local_neighbours(region_rows: pa.Table, k: int, radius: float) -> np.ndarray:
    """Return a 2 x n array of query indices and the indices of their nearest non-replica rows.

    Ties are broken by row order.
    """
    points = to_matrix(region_rows[FEATURES])
    radii = region_rows["reach"].to_numpy()
    query_indices = np.flatnonzero(radii >= 0)
    home_indices = np.flatnonzero(region_rows["at_home"].to_numpy())

    # Encode each pair as one integer sort key: the rounded distance, then the neighbour's index.
    sentinel = np.iinfo(np.int64).max
    top_k = np.full((len(points), k), sentinel)
    blocks = iter_blocks_within_radius(
        points[query_indices], radii[query_indices], points[home_indices]
    )
    for rows, columns, distances in blocks:
        rows = query_indices[rows]
        columns = home_indices[columns]
        sort_keys = (
            np.rint(distances * DISTANCE_STEPS).astype(np.int64) * len(points) + columns
        )
        out_of_range = distances > np.minimum(
            radii[rows, None] + DISTANCE_EPSILON, radius
        )
        sort_keys = np.where(
            out_of_range | (rows[:, None] == columns), sentinel, sort_keys
        )
        top_k[rows] = np.partition(np.hstack([top_k[rows], sort_keys]), k - 1, axis=1)[
            :, :k
        ]
    found = top_k != sentinel
    return np.array([np.nonzero(found)[0], top_k[found] % len(points)])


def _to_document_pairs(region_rows: pa.Table, pairs: np.ndarray) -> pa.Table:
    (query_indices, neighbour_indices), points = pairs, to_matrix(region_rows[FEATURES])
    return pa.table(
        {
            DOCUMENT_COLUMN: region_rows[DOCUMENT_COLUMN].take(query_indices),
            NEIGHBOUR: region_rows[DOCUMENT_COLUMN].take(neighbour_indices),
            "distance": np.sqrt(
                np.square(points[query_indices] - points[neighbour_indices]).sum(axis=1)
            ),
        }
    )


def with_tie_groups(customers: DataFrame, k: int) -> DataFrame:
    """Add a `tie` key shared by customers guaranteed to have the same neighbours at rounded distance 0.

    This holds for identical vectors and for near-duplicate groups, flagged `in_spot`. Such a group
    is less than half a rounding step (1 / `DISTANCE_STEPS`) in diameter, and more than one step
    from every other vector.
    """
    snapped_vector = F.transform(
        FEATURES, lambda x: F.rint(x * _TIE_GRID_CELLS) / _TIE_GRID_CELLS + 0.0
    )
    gridded_df = customers.withColumn("cell", F.xxhash64(snapped_vector))
    vector_hash = F.xxhash64(FEATURES)
    is_dense = (F.count("*") > k + 1) & (F.min(vector_hash) < F.max(vector_hash))
    dense_cells = (
        gridded_df.groupBy("cell").agg(is_dense.alias("is_crowd")).filter("is_crowd")
    )
    if not dense_cells.count():
        return customers.withColumns({"in_spot": F.lit(False), "tie": F.col(FEATURES)})

    coordinates = gridded_df.join(stored(dense_cells), "cell").select(
        "cell", F.posexplode(FEATURES)
    )
    centre_offset_sql = f"abs(col - rint(col * {_TIE_GRID_CELLS}) / {_TIE_GRID_CELLS})"
    extents = coordinates.groupBy("cell", "pos").agg(
        F.expr("max(col) - min(col) AS side"),
        F.expr(f"max({centre_offset_sql}) AS off_centre"),
    )
    is_compact = F.sqrt(F.sum(F.col("side") ** 2)) < 0.49 / DISTANCE_STEPS
    is_isolated = F.max("off_centre") < 0.5 / _TIE_GRID_CELLS - 1 / DISTANCE_STEPS
    cell_flags = extents.groupBy("cell").agg(
        (is_compact & is_isolated).alias("in_spot")
    )
    flagged_df = join_lookup(gridded_df, cell_flags, "cell").drop("cell")
    return flagged_df.withColumn(
        "tie", F.when(F.col("in_spot"), snapped_vector).otherwise(F.col(FEATURES))
    )


def select_representatives(
    tie_groups: DataFrame, k: int, *keys: str
) -> tuple[DataFrame, int]:
    """Materialize enough customers to find everyone's `k` neighbours; return them and their count.

    Customers are grouped by `tie` and `keys` and ordered by document. Those after the first `k` + 1
    have the same neighbours as the last one kept, whose `weight` is the number of customers it
    represents. For identical vectors, the later rows can never be neighbours and are dropped. In a
    near-duplicate group they can be, because distances from outside the group may round
    differently, so they are kept with weight 0.
    """

    def take_first_per_group(
        df: DataFrame, vector_column: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        keyed_df, group_columns = with_sort_key(
            df.select(columns), [vector_column, *keys]
        )
        return (
            top_n_per_group(keyed_df, group_columns, [DOCUMENT_COLUMN], k + 1),
            keyed_df,
            group_columns,
        )

    columns = [DOCUMENT_COLUMN, FEATURES, "tie", *keys]
    first_rows, keyed_df, group_columns = take_first_per_group(tie_groups, "tie")
    large_groups = (
        keyed_df.groupBy(group_columns).count().filter(F.col("count") > k + 1)
    )
    weight_sql = f"coalesce(IF(position > {k}, count - {k}, NULL), 1L) AS weight"
    weighted_df = first_rows.join(large_groups, group_columns, "left").selectExpr(
        *columns, weight_sql
    )
    zero_weight_df = take_first_per_group(tie_groups.filter("in_spot"), FEATURES)[
        0
    ].join(first_rows, DOCUMENT_COLUMN, "left_anti")
    combined_df = weighted_df.union(zero_weight_df.selectExpr(*columns, "0L"))
    representatives, metrics = materialize_with_metrics(combined_df, size=F.count("*"))
    return representatives, metrics["size"]


def find_nearest_customers(customers: DataFrame, k: int) -> DataFrame:
    """Return each customer's `k` nearest other customers, including those with identical vectors."""
    tie_groups = with_tie_groups(customers.select(DOCUMENT_COLUMN, FEATURES), k)
    representatives, row_count = select_representatives(tie_groups, k)
    order_by = ["distance", NEIGHBOUR]
    pairs = find_nearest_per_region(
        representatives, row_count, k, seeks=F.col("weight") > 0
    )
    neighbours = materialize(top_n_per_group(pairs, [DOCUMENT_COLUMN], order_by, k))

    large_groups = representatives.filter("weight > 1").selectExpr(
        "tie", f"{DOCUMENT_COLUMN} AS stand_in"
    )
    group_neighbours = large_groups.join(
        neighbours.selectExpr(f"{DOCUMENT_COLUMN} AS stand_in", NEIGHBOUR), "stand_in"
    )
    neighbour_vectors = representatives.selectExpr(
        f"{DOCUMENT_COLUMN} AS {NEIGHBOUR}", f"{FEATURES} AS theirs"
    )
    member_pairs = join_lookup(
        tie_groups, group_neighbours.join(neighbour_vectors, NEIGHBOUR), "tie", "inner"
    )
    squared_diffs_sql = (
        f"zip_with({FEATURES}, theirs, (own, other) -> (own - other) * (own - other))"
    )
    distance = F.expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square))"
    )
    inherited_pairs = member_pairs.filter(f"{DOCUMENT_COLUMN} > stand_in").withColumn(
        "distance", distance
    )
    inherited_neighbours = top_n_per_group(
        inherited_pairs, [DOCUMENT_COLUMN], order_by, k
    )

    columns = [DOCUMENT_COLUMN, "position", NEIGHBOUR, "distance"]
    return neighbours.select(columns).union(inherited_neighbours.select(columns))
