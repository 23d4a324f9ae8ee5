"""Blocking for the remaining comparisons in groups where most members are already connected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.workspace import Store


def assign_components(members: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each `set_id`'s connected `component`, given the `root` of every non-root `node`."""
    joined_df = members.join(
        roots_df.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined_df.select(
        *members.columns, F.coalesce("root", "set_id").alias("component")
    )


def open_meetings(
    members: DataFrame, group: str, block_load: int, store: Store
) -> DataFrame:
    """Replicate each member once per block pair it belongs to, keyed by `meeting`.

    `members` must be materialised and have `set_id`, `load` and `component` columns. Each block
    has a load of about `block_load`, and any two members of a group in different components share
    a block pair. Blocks of the group's largest (`main`) component are never paired with each
    other, so a group with one component needs no comparisons, and a few members outside the main
    component need only one pass over it.
    """
    component_loads_df = members.groupBy(group, "component").agg(
        F.sum("load").alias("load")
    )
    group_loads_df = component_loads_df.groupBy(group).agg(
        F.expr("max(struct(load, component)) AS main"), F.expr("sum(load) AS load")
    )
    block_counts_df = group_loads_df.filter("load > main.load").selectExpr(
        group,
        "main.component AS main",
        f"ceil((load - main.load) / {block_load}) AS outside",
        f"ceil(main.load / {block_load}) AS inside",
    )
    block_id_expr = """IF(
        component = main,
        outside + pmod(xxhash64(set_id), inside),
        pmod(xxhash64(set_id), outside))"""
    paired_blocks_expr = (
        "array_remove(sequence(0L, outside + IF(component = main, 0, inside) - 1), own)"
    )
    assigned_df = members.join(store(block_counts_df), group).selectExpr(
        "*", f"{block_id_expr} AS own"
    )
    return assigned_df.selectExpr(
        "*", f"explode({paired_blocks_expr}) AS other"
    ).selectExpr(
        *members.columns,
        "main",
        f"xxhash64({group}, least(own, other), greatest(own, other)) AS meeting",
    )
