"""Group the spellings of a city that are linked through shared zip prefixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import most_frequent
from marketmill.operators.geography import AREA_KEY, select_coordinate_samples
from marketmill.operators.joins import lookup, with_group_aggregates
from marketmill.runtime import checkpoint


def city_spelling_groups(geolocation: DataFrame) -> DataFrame:
    """Count samples per state and spelling, adding its group's most frequent spelling, spelling count and prefix count.

    Two spellings are in the same group if shared prefixes connect them, directly or transitively, within a state.
    Each spelling is linked only to the minimum spelling of its prefix, giving the same components as linking all pairs.
    """
    sample_counts = checkpoint(
        select_coordinate_samples(geolocation)
        .dropna(subset=[*AREA_KEY, "city"])
        .groupBy(*AREA_KEY, "city")
        .count()
    )
    edges = checkpoint(
        lookup(
            sample_counts,
            sample_counts.groupBy(*AREA_KEY).agg(F.min("city").alias("lower")),
            AREA_KEY,
        )
    )
    roots = connected_components(
        edges.select("state", F.col("city").alias("node"), "lower"), within="state"
    )

    # Count each prefix only under its minimum spelling, so it is counted once per group.
    spellings = edges.groupBy("state", "city").agg(
        *alias_columns(
            sample_count=F.sum("count"),
            prefixes=F.count_if(F.col("city") == F.col("lower")),
        )
    )
    members = checkpoint(
        spellings.join(
            roots.withColumnRenamed("node", "city"), ["state", "city"], "left"
        ).withColumn("root", F.coalesce("root", "city"))
    )
    group_stats = members.groupBy("state", "root").agg(
        *alias_columns(
            group_city=most_frequent("city", "sample_count"),
            group_spellings=F.count("*"),
            group_prefixes=F.sum("prefixes"),
        )
    )
    return with_group_aggregates(
        members, group_stats, ["state", "root"], size="group_spellings"
    ).drop("prefixes", "root")


def connected_components(edges: DataFrame, within: str) -> DataFrame:
    """Map each node to the `root` (minimum node) of its component, given edges (`within`, `node`, `lower`).

    Root nodes are omitted. Uses the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the number of edges never grows, and a path graph
    converges in a logarithmic number of iterations.
    """
    edges = checkpoint(edges.where(F.col("node") != F.col("lower")).distinct())
    while not _is_star_forest(edges, within):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges, within)), within))
    return edges.withColumnRenamed("lower", "root")


def _min_neighbours(edges: DataFrame, within: str) -> DataFrame:
    return edges.groupBy(within, "node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame, within: str) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges, within).withColumnRenamed("node", "lower")
    return lookup(edges, min_neighbours, [within, "lower"]).select(
        within, "node", F.coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame, within: str) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    source_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    edges_with_min = lookup(edges, _min_neighbours(edges, within), [within, "node"])
    return edges_with_min.select(
        within, *alias_columns(node=source_node, lower=F.col("lowest"))
    ).distinct()


def _is_star_forest(edges: DataFrame, within: str) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.unpivot(within, ["node", "lower"], "end", "name")
    not_converged = F.bool_or(F.col("end") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy(within, "name")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
