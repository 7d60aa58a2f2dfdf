"""Connected components for distributed edge tables and for small in-memory graphs within a task."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import Workspace, join_stored_table


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def relabel(
    df: DataFrame, column: str, root_mappings: Iterable[DataFrame]
) -> DataFrame:
    """Replace the node IDs in `column` with their roots by applying each (`child`, `root`) mapping in order."""
    for mapping_df in root_mappings:
        joined_df = join_stored_table(
            df,
            mapping_df.select(
                F.col("child").alias(column), F.col("root").alias("above")
            ),
            column,
        )
        df = joined_df.withColumn(column, F.coalesce("above", column)).drop("above")
    return df


def _resolve_roots(parents_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each child in a forest to its root using pointer jumping."""
    while True:
        grandparents_df = workspace.store(
            relabel(
                parents_df.withColumn("parent", F.col("root")), "root", [parents_df]
            )
        )
        if grandparents_df.where("root != parent").isEmpty():
            return parents_df
        parents_df = grandparents_df


def find_connected_components(
    edges_df: DataFrame, workspace: Workspace
) -> list[DataFrame]:
    """Return `relabel` mappings from each node in the (`left`, `right`) edges to the lowest ID in its component.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees. Only aggregations
    and joins are used, so neither an adjacency list nor a component has to fit in a single task's memory.
    """
    root_mappings = []
    while True:
        canonical_edges_df = edges_df.selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        )
        edges_df = workspace.store(canonical_edges_df.where("left != right"))
        if edges_df.isEmpty():
            return root_mappings
        parents_df = edges_df.groupBy(F.col("right").alias("child")).agg(
            F.min("left").alias("root")
        )
        root_mappings.append(_resolve_roots(workspace.store(parents_df), workspace))
        edges_df = relabel(
            relabel(edges_df, "left", root_mappings[-1:]), "right", root_mappings[-1:]
        )
