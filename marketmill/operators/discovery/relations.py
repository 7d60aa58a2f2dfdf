"""Compare column values across tables to discover foreign keys and check referential integrity."""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.operators.ordering import top_n_per_group
from marketmill.operators.profiling.cells import COLUMN_ID, Cells, Tables, list_columns
from marketmill.runtime import literal_table

LINK_ID = "_link"


class ColumnLink(NamedTuple):
    """Two columns to compare. In a declared relation, `a` is the child and `b` the parent."""

    table_a: str
    column_a: str
    table_b: str
    column_b: str

    @property
    def ends(self) -> tuple[tuple[str, str], tuple[str, str]]:
        return (self.table_a, self.column_a), (self.table_b, self.column_b)


def find_links_by_name(tables: Tables, *, same_name: bool = True) -> list[ColumnLink]:
    """Find column pairs in different tables with the same type and name, ignoring case and underscores.

    If `same_name` is false, pairs with identical names are excluded.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    columns = sorted(list_columns(tables), key=lambda column: column.dataset)
    return [
        ColumnLink(a.dataset, a.name, b.dataset, b.name)
        for a, b in combinations(columns, 2)
        if a.dataset != b.dataset
        and a.data_type == b.data_type
        and normalize_name(a.name) == normalize_name(b.name)
        if same_name or a.name != b.name
    ]


def compare_columns(
    tables: Tables, links: Sequence[ColumnLink], sample_size: int
) -> DataFrame:
    """For each link, count the distinct non-null values on each side and those missing from the other side.

    For side `a`, also report the unmatched row count, the null row count and the `sample_size` smallest
    unmatched values.
    """
    linked_columns = {endpoint for link in links for endpoint in link.ends}
    cells = Cells(
        tables, lambda column: (column.dataset, column.name) in linked_columns
    )
    _check_types(cells, links)
    value_counts = _count_rows_per_value(cells, links)

    rows_a = F.col("rows_a")
    is_present = cells.is_present()
    in_a, in_b = rows_a > 0, F.col("rows_b") > 0
    count_exprs = {
        "distinct_a": F.count_if(is_present & in_a),
        "distinct_b": F.count_if(is_present & in_b),
        "only_in_a": F.count_if(is_present & in_a & ~in_b),
        "only_in_b": F.count_if(is_present & in_b & ~in_a),
        "rows_only_in_a": F.sum(F.when(is_present & ~in_b, rows_a)),
        "null_rows_a": F.sum(F.when(~is_present, rows_a)),
    }
    # Rank nulls last instead of filtering them out first, so both uses of `value_counts` share one shuffle.
    sorted_values = F.sort_array(
        F.collect_list(F.struct("position", cells.value("string").alias("text")))
    )["text"]
    unmatched_samples = (
        top_n_per_group(
            value_counts.where(in_a & ~in_b),
            [LINK_ID],
            [is_present.desc(), *cells.slots],
            sample_size,
        )
        .where(is_present)
        .groupBy(LINK_ID)
        .agg(F.array_join(sorted_values, ",").alias("sample_only_in_a"))
    )
    link_metadata = literal_table(
        cells.spark,
        [(index, *link) for index, link in enumerate(links)],
        f"{LINK_ID} int, table_a string, column_a string, table_b string, column_b string",
    )
    return (
        link_metadata.join(
            F.broadcast(
                value_counts.groupBy(LINK_ID).agg(*alias_columns(**count_exprs))
            ),
            LINK_ID,
            "left",
        )
        .join(F.broadcast(unmatched_samples), LINK_ID, "left")
        .fillna(0, list(count_exprs))
        .drop(LINK_ID)
    )


def _count_rows_per_value(cells: Cells, links: Sequence[ColumnLink]) -> DataFrame:
    """Count the rows on each side (`rows_a`, `rows_b`) per link and value, including null.

    Directly or transitively linked columns form a connected component (`family`) whose values are counted together.
    Each column is therefore scanned and shuffled once, however many links it has.
    """
    components = _group_linked_columns(links)
    membership = {
        endpoint: (component_id, member_id)
        for component_id, endpoints in enumerate(components)
        for member_id, endpoint in enumerate(endpoints)
    }
    column_members = literal_table(
        cells.spark,
        [
            (column.id, *membership[column.dataset, column.name])
            for column in cells.columns
        ],
        f"{COLUMN_ID} int, family int, member int",
    )
    link_members = literal_table(
        cells.spark,
        [
            (index, *membership[a], membership[b][1])
            for index, (a, b) in enumerate(link.ends for link in links)
        ],
        f"{LINK_ID} int, family int, member_a int, member_b int",
    )
    count_exprs = (
        f"count_if(member = {member_id})"
        for member_id in range(max(map(len, components), default=1))
    )
    return (
        cells.rows()
        .join(F.broadcast(column_members), COLUMN_ID)
        .groupBy("family", *cells.slots)
        .agg(F.expr(f"array({', '.join(count_exprs)}) AS rows"))
        .join(F.broadcast(link_members), "family")
        .selectExpr(
            LINK_ID,
            *cells.slots,
            "rows[member_a] AS rows_a",
            "rows[member_b] AS rows_b",
        )
    )


def _group_linked_columns(links: Sequence[ColumnLink]) -> list[list[tuple[str, str]]]:
    components: list[set[tuple[str, str]]] = []
    for link in links:
        merged = set(link.ends).union(
            *(
                component
                for component in components
                if not component.isdisjoint(link.ends)
            )
        )
        components = [
            component for component in components if component.isdisjoint(merged)
        ] + [merged]
    return [sorted(component) for component in components]


def _check_types(cells: Cells, links: Sequence[ColumnLink]) -> None:
    types = {
        (column.dataset, column.name): column.wide_type for column in cells.columns
    }
    for link in links:
        type_a, type_b = map(types.get, link.ends)
        if type_a is None or type_a != type_b:
            raise ValueError(
                f"{link} needs two existing columns of one type, not {type_a} and {type_b}"
            )


def find_foreign_key_candidates(
    tables: Tables, sample_size: int = 5, *, same_name: bool = True
) -> DataFrame:
    """Compare the column pairs from `find_links_by_name` and report which side, if any, is a subset of the other."""
    relation = (
        F.when(F.col("only_in_a") == 0, "a_references_b")
        .when(F.col("only_in_b") == 0, "b_references_a")
        .otherwise("none")
    )
    count_columns = ("distinct_a", "distinct_b", "only_in_a", "only_in_b")
    comparison = compare_columns(
        tables, find_links_by_name(tables, same_name=same_name), sample_size
    )
    return comparison.select(
        *ColumnLink._fields,
        *count_columns,
        relation.alias("relation"),
        "sample_only_in_a",
    )


def find_inclusion_dependencies(candidates: DataFrame) -> DataFrame:
    """Return each (child, parent) column pair where the child's values are a non-empty subset of the parent's.

    `candidates` is the output of `find_foreign_key_candidates`. Both directions are checked.
    """
    directions_sql = ", ".join(
        f"struct(table_{child} AS child_table, column_{child} AS child_column,"
        f" table_{parent} AS parent_table, column_{parent} AS parent_column,"
        f" distinct_{child} > 0 AND only_in_{child} = 0 AS contained)"
        for child, parent in ("ab", "ba")
    )
    return (
        candidates.selectExpr(f"inline(array({directions_sql}))")
        .where("contained")
        .drop("contained")
    )


def referential_integrity(
    tables: Tables, relations: Sequence[ColumnLink], sample_size: int = 10
) -> DataFrame:
    """Count the child's orphan values, orphan rows and null rows per relation, and list the smallest orphan values."""
    column_mapping = {
        "table_a": "child_table",
        "column_a": "child_column",
        "table_b": "parent_table",
        "only_in_a": "orphan_values",
        "rows_only_in_a": "orphan_rows",
        "null_rows_a": "null_rows",
        "sample_only_in_a": "sample_values",
    }
    return (
        compare_columns(tables, relations, sample_size)
        .select(*column_mapping)
        .toDF(*column_mapping.values())
    )
