"""Exact, spatially partitioned search for each component's nearest point in another component.

The mutual reachability distance (`reach`) of two rows is the maximum of their distance and their
two core distances (`floor`). Each component (`party`) first searches its own regions. The best
local result bounds the search, and only rows that could still improve on it are replicated to the
regions that hold points of other components within that bound.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.geometry import (
    box_gap,
    box_span,
    group_indices_by_label,
    iter_row_blocks,
    to_list_array,
    to_matrix,
)
from payrank.operators.features import FEATURES
from payrank.operators.ordering import top_n_per_group
from payrank.operators.spatial.regions import (
    BOX_DDL,
    REGION,
    Regions,
    iter_target_boxes,
    with_replicas,
)
from payrank.operators.spatial.tiles import Tiling
from payrank.workspace import materialize, materialize_with_metrics, stored

FOREIGN_NEIGHBOUR = "stranger_document"

# Components of at least this size get their own bounding boxes, so that their rows are not
# replicated to each other's regions. All smaller ones share the boxes of `_MIXED_COMPONENTS`.
LARGE_PARTY = 200
_MIXED_COMPONENTS = -1

# Bounds are widened by this factor, so that rounding errors never prune a valid pair.
_TOLERANCE_FACTOR = 1 + 1e-12

EDGES_DDL = f"""{REGION} int, party bigint, {DOCUMENT_COLUMN} string, floor double, other_party bigint,
    {FOREIGN_NEIGHBOUR} string, other_floor double, reach double, members bigint"""
_BOXES_DDL = f"{BOX_DDL}, kind bigint, is_seeker boolean, reach double, floor double"

# A box known to hold only other components bounds the search radius at its farthest corner.
_IS_CANDIDATE_REGION = f"is_seeker AND NOT host_is_seeker AND (kind <> host_kind OR kind = {_MIXED_COMPONENTS})"
_GUARANTEED_RADIUS = f"IF({_IS_CANDIDATE_REGION} AND kind <> host_kind, greatest(span, floor, host_floor), NULL)"
_SHOULD_SEARCH_REGION = f"""{_IS_CANDIDATE_REGION} AND gap <= {_TOLERANCE_FACTOR!r}D * least(
    reach, min({_GUARANTEED_RADIUS}) OVER (PARTITION BY {REGION}, kind, is_seeker))"""


class Pairs(NamedTuple):
    """Endpoint indices into rows sorted by document, and each pair's reachability distance."""

    one: np.ndarray
    other: np.ndarray
    reach: np.ndarray

    def at(self, selector: np.ndarray) -> "Pairs":
        return Pairs(*(column[selector] for column in self))

    def lightest(self, components: np.ndarray) -> "Pairs":
        """Return the minimum-weight pair for each component found at the first endpoint."""
        endpoints = self.one, self.other
        order = np.lexsort([np.maximum(*endpoints), np.minimum(*endpoints), self.reach])
        return self.at(
            order[np.unique(components[self.one[order]], return_index=True)[1]]
        )


_EMPTY_PAIRS = Pairs(np.arange(0), np.arange(0), np.zeros(0))


def nearest_strangers(regions: Regions, at_home: DataFrame | None = None) -> DataFrame:
    """Return each component's minimum-`reach` edge from a `seeks` row to an `is_target` row.

    Rows must also have a core distance (`floor`) and a component id (`party`) numbered from 0.
    Ties are broken by the smaller document, then the larger, so both endpoints rank edges alike.

    If each region's `select_best_edges` result is already known, pass it as the stored table
    `at_home`. Rows may also have `way_out`, a lower bound on their `reach` to any other region.
    """
    if at_home is None:
        regions = regions.packed(lambda residents: residents.sort_by(DOCUMENT_COLUMN))
        at_home = stored(regions.each(_search_local_region, EDGES_DDL))
    bounds = at_home.selectExpr(
        REGION,
        "party",
        "ifnull(min(reach) OVER (PARTITION BY party), double('inf')) AS reach",
        f"IF(sum(members) OVER (PARTITION BY party) >= {LARGE_PARTY}, party, {_MIXED_COMPONENTS}) AS kind",
    )
    regions = regions.updated(bounds, _with_search_bounds)
    target_regions = regions.hosts(
        materialize(regions.each(_compute_bounding_boxes, _BOXES_DDL)),
        _SHOULD_SEARCH_REGION,
    )
    replicated = regions.send(target_regions, _replicate_candidate_queries)
    edges = at_home.union(
        regions.apply(replicated, _search_for_remote_queries, EDGES_DDL)
    ).dropna()
    order = [
        "reach",
        F.least(DOCUMENT_COLUMN, FOREIGN_NEIGHBOUR),
        F.greatest(DOCUMENT_COLUMN, FOREIGN_NEIGHBOUR),
    ]
    return top_n_per_group(edges, ["party"], order, 1).drop(
        REGION, "members", "position"
    )


def find_nearest_targets(seekers: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each query point's document, its nearest target's document and their `distance`.

    Both inputs must be stored tables of documents and feature vectors, with no duplicate vectors.
    """
    queries = seekers.selectExpr(
        DOCUMENT_COLUMN, FEATURES, "1 + monotonically_increasing_id() AS party"
    )
    all_points = queries.union(
        targets.selectExpr(DOCUMENT_COLUMN, FEATURES, "0L")
    ).selectExpr("*", "0D AS floor", "party > 0 AS seeks", "party = 0 AS is_target")
    rows, counts = materialize_with_metrics(
        all_points, all=F.count("*"), seekers=F.count_if("seeks")
    )
    if not 0 < counts["seekers"] < counts["all"]:
        return rows.limit(0).selectExpr(
            DOCUMENT_COLUMN,
            f"{DOCUMENT_COLUMN} AS {FOREIGN_NEIGHBOUR}",
            "floor AS distance",
        )
    nearest = nearest_strangers(Regions.of(rows, counts["all"]))
    return nearest.selectExpr(DOCUMENT_COLUMN, FOREIGN_NEIGHBOUR, "reach AS distance")


def lookup_by_component(rows: pa.Table, components: pa.Table) -> pa.Table:
    """Look up each row's component in `components`, which must have one row per component."""
    return components.take(
        pc.index_in(rows["party"], components["party"].combine_chunks())
    )


def _search_local_region(residents: pa.Table) -> pa.Table:
    limits = np.where(residents["seeks"].to_numpy(), np.inf, -1)
    return select_best_edges(
        residents,
        _search_best_pairs(residents, limits, residents["is_target"].to_numpy()),
    )


def _with_search_bounds(residents: pa.Table, bounds: pa.Table) -> pa.Table:
    """Add the component's `reach` and `kind`; clear `seeks` on rows that cannot improve on it."""
    row_bounds = lookup_by_component(residents, bounds)
    lower_bound = residents[
        "way_out" if "way_out" in residents.column_names else "floor"
    ]
    is_query = pc.and_(
        residents["seeks"], pc.less_equal(lower_bound, row_bounds["reach"])
    )
    base_columns = {
        name: residents[name]
        for name in (REGION, DOCUMENT_COLUMN, FEATURES, "floor", "party")
    }
    role_flags = {"seeks": is_query, "is_target": residents["is_target"]}
    return pa.table(
        base_columns
        | role_flags
        | {"reach": row_bounds["reach"], "kind": row_bounds["kind"]}
    )


def _compute_bounding_boxes(residents: pa.Table) -> pa.Table:
    """Compute query and target bounding boxes per `kind`, with their max `reach` and `floor`."""
    columns = [to_matrix(residents[FEATURES]), residents["reach"], residents["floor"]]
    boxes = []
    values = np.column_stack(columns)
    kinds = residents["kind"].to_numpy()
    for is_query, flag_column in ((True, "seeks"), (False, "is_target")):
        (indices,) = np.nonzero(residents[flag_column].to_numpy())
        indices = indices[np.argsort(kinds[indices])]
        unique_kinds, starts = np.unique(kinds[indices], return_index=True)
        low, high = (
            ufunc.reduceat(values[indices], starts)
            for ufunc in (np.minimum, np.maximum)
        )
        box = {
            REGION: pa.repeat(residents[REGION][0], len(unique_kinds)),
            "low": to_list_array(low[:, :-2]),
            "high": to_list_array(high[:, :-2]),
            "kind": unique_kinds,
            "is_seeker": np.full(len(unique_kinds), is_query),
            "reach": high[:, -2],
            "floor": high[:, -1],
        }
        boxes.append(pa.table(box))
    return pa.concat_tables(boxes)


def _search_for_remote_queries(present: pa.Table) -> pa.Table:
    present = present.sort_by(DOCUMENT_COLUMN)
    is_local = present["at_home"].to_numpy()
    limits = np.where(is_local, -1, present["reach"].to_numpy())
    pairs = _search_best_pairs(
        present, limits, is_local & present["is_target"].to_numpy()
    )
    return select_best_edges(present, pairs).drop_null()


def _replicate_candidate_queries(residents: pa.Table, hosts: pa.Table) -> pa.Table:
    points = to_matrix(residents[FEATURES])
    core_distances = residents["floor"].to_numpy()
    kinds = residents["kind"].to_numpy()
    radii = residents["reach"].to_numpy().copy()
    (queries,) = np.nonzero(residents["seeks"].to_numpy())
    queries_by_kind = {
        kind: queries[members]
        for kind, members in group_indices_by_label(kinds[queries])
    }
    boxes = list(iter_target_boxes(hosts, "kind", "host_kind", "host_floor"))
    for _, low, high, kind, target_kind, target_core_distance in boxes:
        if kind != target_kind:
            rows = queries_by_kind[kind]
            max_distances = box_span(points[rows], points[rows], low, high)
            radii[rows] = np.minimum(
                radii[rows],
                max_distances.clip(core_distances[rows].clip(target_core_distance)),
            )
    replicas = []
    for region, low, high, kind, *_ in boxes:
        rows = queries_by_kind[kind]
        gaps = box_gap(points[rows], points[rows], low, high)
        replicas.append((region, rows[gaps <= _TOLERANCE_FACTOR * radii[rows]]))
    return with_replicas(residents, replicas)


def select_best_edges(rows: pa.Table, pairs: Pairs) -> pa.Table:
    """Return an `EDGES_DDL` row per component: its local row count and its pair, if it has one."""
    components, component_indices, sizes = np.unique(
        rows["party"], return_inverse=True, return_counts=True
    )
    best = np.full(len(components), -1)
    best[component_indices[pairs.one]] = np.arange(len(pairs.one))
    pair_indices = pa.array(best, mask=best < 0)
    queries, targets, weights = (
        pa.array(column).take(pair_indices) for column in pairs
    )
    return pa.table(
        {
            REGION: pa.repeat(rows[REGION][0], len(components)),
            "party": components,
            DOCUMENT_COLUMN: rows[DOCUMENT_COLUMN].take(queries),
            "floor": rows["floor"].take(queries),
            "other_party": rows["party"].take(targets),
            FOREIGN_NEIGHBOUR: rows[DOCUMENT_COLUMN].take(targets),
            "other_floor": rows["floor"].take(targets),
            "reach": weights,
            "members": sizes,
        }
    )


def _search_best_pairs(
    rows: pa.Table, limits: np.ndarray, is_target: np.ndarray
) -> Pairs:
    """Find each component's best pair within its rows' limits. Negative limits mark non-queries."""
    queries = np.flatnonzero(limits >= 0)
    targets = np.flatnonzero(is_target)
    if not (len(queries) and len(targets)):
        return _EMPTY_PAIRS
    points, (_, components) = to_matrix(rows[FEATURES]), np.unique(
        rows["party"], return_inverse=True
    )
    component_limits = np.full(components.max() + 1, -1.0)
    np.maximum.at(component_limits, components, limits)
    tilings = Tiling.of(points, queries), Tiling.of(points, targets)
    return find_min_weight_pairs(
        points, rows["floor"].to_numpy(), components, component_limits, *tilings
    )


def find_min_weight_pairs(
    points: np.ndarray,
    core_distances: np.ndarray,
    components: np.ndarray,
    limits: np.ndarray,
    seekers: Tiling,
    targets: Tiling,
) -> Pairs:
    """Find each component's minimum-weight pair to another component, if within its limit."""
    best, candidates = limits.copy(), [_EMPTY_PAIRS]
    target_core_distances = core_distances[targets.members]
    target_components = components[targets.members]
    for queries, target_tiles in _iter_candidate_blocks(
        core_distances, components, best, seekers, targets
    ):
        for block in iter_row_blocks(len(queries), targets.places[:, 0].size):
            rows = queries[block]
            tile_ids = target_tiles[block]
            weights = np.maximum(
                targets.distances(points[rows], tile_ids),
                target_core_distances[tile_ids],
            )
            np.maximum(weights, core_distances[rows, None], out=weights)
            np.putmask(
                weights, components[rows, None] == target_components[tile_ids], np.inf
            )
            nearest = weights.argmin(axis=1)
            min_weights = weights[np.arange(len(rows)), nearest]
            np.minimum.at(best, components[rows], min_weights)
            is_best = (min_weights == best[components[rows]]) & (min_weights < np.inf)
            candidates.append(
                Pairs(rows, targets.members[tile_ids, nearest], min_weights).at(is_best)
            )
    pairs = Pairs(*map(np.concatenate, zip(*candidates)))
    return pairs.at(pairs.reach == best[components[pairs.one]]).lightest(components)


def _iter_candidate_blocks(
    core_distances: np.ndarray,
    components: np.ndarray,
    best: np.ndarray,
    seekers: Tiling,
    targets: Tiling,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices, each with a target tile that could match its component's `best` weight.

    Each query tile scans the target tiles nearest first, in growing batches, until none of its
    components can improve. The caller lowers `best` in place during iteration.
    """

    def get_tile_components(tiling: Tiling) -> np.ndarray:
        member_components = components[tiling.members]
        return np.where(
            np.ptp(member_components, axis=1),
            _MIXED_COMPONENTS,
            member_components[:, 0],
        )

    def get_limits(rows: np.ndarray) -> np.ndarray:
        limits = best[components[rows]]
        return np.where(core_distances[rows] <= limits, limits, -1)

    query_components = get_tile_components(seekers)
    target_components = get_tile_components(targets)
    min_core_distances = core_distances[targets.members].min(axis=1)
    all_target_tiles = np.arange(len(target_components))
    (active_tiles,) = np.nonzero(get_limits(seekers.members).max(axis=1) >= 0)
    for tiles in (
        active_tiles[block]
        for block in iter_row_blocks(len(active_tiles), len(all_target_tiles))
    ):
        gaps = targets.gaps(
            seekers.low[:, tiles, None], seekers.high[:, tiles, None], all_target_tiles
        )
        gaps = np.maximum(gaps / _TOLERANCE_FACTOR, min_core_distances)
        gaps[
            (query_components[tiles, None] == target_components)
            & (target_components != _MIXED_COMPONENTS)
        ] = np.inf
        order, start = gaps.argsort(axis=1), 0
        while start < len(all_target_tiles):
            batch = order[:, start : 2 * start + 1]
            start = 2 * start + 1
            max_limits = get_limits(seekers.members[tiles]).max(axis=1, keepdims=True)
            batch_gaps = np.take_along_axis(gaps, batch, axis=1)
            rank, tile = np.nonzero(
                ((batch_gaps <= max_limits) & (batch_gaps < np.inf)).T
            )
            if not len(tile):
                break
            for block in iter_row_blocks(len(tile), seekers.places[:, 0].size):
                query_tiles = tiles[tile[block]]
                target_tiles = batch[tile[block], rank[block], None]
                rows, coords = (
                    seekers.members[query_tiles],
                    seekers.places[:, query_tiles],
                )
                lower_bounds = np.maximum(
                    targets.gaps(coords, coords, target_tiles) / _TOLERANCE_FACTOR,
                    min_core_distances[target_tiles],
                )
                may_match = (lower_bounds <= get_limits(rows)) & (
                    components[rows] != target_components[target_tiles]
                )
                pair, member = np.nonzero(may_match)
                yield rows[pair, member], target_tiles[pair, 0]
