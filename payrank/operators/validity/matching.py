"""Maximum-weight bipartite matching of two sets of clusters, weighted by shared customers.

Spark reduces the contingency table without changing the optimum, and tasks solve the remainder:

1. A cell at least as large as the runners-up of its row and column combined is always matched.
2. The other cells split into blocks (connected components), which are solved independently.
3. If one side of a block has m clusters, each of those needs only its m largest cells.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.operators.joins import join_lookup
from payrank.operators.ordering import top_n_per_group
from payrank.operators.spatial.components import (
    connected_components,
    replace_with_roots,
)
from payrank.workspace import materialize_with_metrics, stored

_KEY_COLUMNS = ("left_key", "right_key")
_CELL_COLUMNS = [*_KEY_COLUMNS, "customers"]
_LARGEST_FIRST = ["-customers", *_KEY_COLUMNS]


def find_best_matching(cells: DataFrame) -> DataFrame:
    """Return the matched rows of a materialized table of `left_key`, `right_key` and `customers`."""
    dominant = stored(_find_dominant_cells(cells))
    remaining = cells.join(dominant, "left_key", "left_anti").join(
        dominant, "right_key", "left_anti"
    )
    # A hash collision is harmless: it would only put two blocks into the same task.
    node_ids = {
        "node": F.xxhash64(F.lit(0), "left_key"),
        "other": F.xxhash64(F.lit(1), "right_key"),
    }
    remaining = stored(remaining.withColumns(node_ids))
    block_cells = replace_with_roots(remaining, "node", connected_components(remaining))
    block_cells = stored(block_cells.selectExpr(*_CELL_COLUMNS, "node AS block"))

    counts = block_cells.groupBy("block").agg(
        *(F.count_distinct(key).alias(key) for key in _KEY_COLUMNS)
    )
    shape_exprs = "left_key <= right_key AS is_wide", "least(left_key, right_key) AS m"
    shapes = counts.selectExpr("block", *shape_exprs)
    shapes, metrics = materialize_with_metrics(shapes, stored, most=F.max("m"))
    oriented = join_lookup(block_cells, shapes, "block").selectExpr(
        "*",
        "to_json(array(IF(is_wide, left_key, right_key))) AS chooser",
        "to_json(array(IF(is_wide, right_key, left_key))) AS choice",
    )
    order = list(map(F.expr, _LARGEST_FIRST))
    top_cells = top_n_per_group(
        oriented, ["block", "chooser"], order, metrics["most"] or 1
    )
    blocks = top_cells.filter("position <= m").select(
        "block", *_CELL_COLUMNS, "chooser", "choice"
    )
    return dominant.union(
        blocks.groupBy("block").applyInArrow(_match_block, dominant.schema)
    )


def max_weight_matching(weights: list[dict[int, int]]) -> dict[int, int]:
    """Return the column of each matched row, given each row's weights by zero-based column.

    Rows are added one at a time along the shortest augmenting path (Jonker and Volgenant, 1987).
    Each row r has a zero-weight dummy column, -1 - r, which lets it stay unmatched.
    """
    prices = defaultdict(int)
    row_by_column = {}
    column_by_row = {}
    for new_row in range(len(weights)):
        heap, visited, row, path_cost = [], {}, new_row, 0
        while row is not None:
            row_weights = weights[row] | {-1 - row: 0}
            gains = {
                column: weight - prices[column]
                for column, weight in row_weights.items()
            }
            max_gain = max(gains.values())
            for column, gain in gains.items():
                heapq.heappush(heap, (path_cost + max_gain - gain, column, row))
            while heap[0][1] in visited:
                heapq.heappop(heap)
            path_cost, column, predecessor = heapq.heappop(heap)
            visited[column], row = (path_cost, predecessor), row_by_column.get(column)
        for visited_column, (column_cost, _) in visited.items():
            prices[visited_column] += path_cost - column_cost
        while column is not None:
            row_by_column[column] = predecessor = visited[column][1]
            column_by_row[predecessor], column = column, column_by_row.get(predecessor)
    return {row: column for row, column in column_by_row.items() if column >= 0}


def _find_dominant_cells(cells: DataFrame) -> DataFrame:
    def get_largest_cells(key: str) -> DataFrame:
        top_two = top_n_per_group(cells, [key], list(map(F.expr, _LARGEST_FIRST)), 2)
        largest = F.min_by(F.struct(*_CELL_COLUMNS), "position").alias("leader")
        runner_up = F.expr(f"sum(IF(position = 2, customers, 0)) AS {key}_rival")
        return (
            top_two.groupBy(key)
            .agg(largest, runner_up)
            .select("leader.*", f"{key}_rival")
        )

    mutual_best = get_largest_cells("left_key").join(
        get_largest_cells("right_key"), _CELL_COLUMNS
    )
    return mutual_best.filter("customers >= left_key_rival + right_key_rival").select(
        _CELL_COLUMNS
    )


def _match_block(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([("chooser", "ascending"), ("choice", "ascending")])
    rows, columns = (
        cells[name].combine_chunks().dictionary_encode().indices.to_pylist()
        for name in ("chooser", "choice")
    )
    weights = [{} for _ in range(rows[-1] + 1)]
    for row, column, weight in zip(rows, columns, cells["customers"].to_pylist()):
        weights[row][column] = weight
    matching = max_weight_matching(weights)
    return cells.select(_CELL_COLUMNS).filter(
        [matching.get(row) == column for row, column in zip(rows, columns)]
    )
