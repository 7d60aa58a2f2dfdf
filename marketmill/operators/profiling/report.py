"""Build a full profile of each table, as one small DataFrame per section or a single long-format DataFrame."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketmill.operators.joins import union_all
from marketmill.operators.ordering import top_n
from marketmill.operators.profiling.association import cramers_v_matrix, phi_k_matrix
from marketmill.operators.profiling.cells import (
    ColumnInfo,
    Tables,
    select_columns,
    list_columns,
)
from marketmill.operators.profiling.columns import column_statistics, frequent_values
from marketmill.operators.profiling.correlation import pearson_matrix, spearman_matrix
from marketmill.operators.profiling.numeric import describe_numeric, histograms
from marketmill.operators.profiling.quality import quality_summary
from marketmill.operators.profiling.redundancy import duplicate_rows
from marketmill.runtime import checkpoint
from marketmill.sources.schemas import CODE_SUFFIXES, FREE_TEXT_SUFFIXES

COLUMN_SUMMARY_FIELDS = (
    "dataset",
    "column_name",
    "data_type",
    "kind",
    "row_count",
    "null_count",
    "distinct_count",
)


def is_categorical(column: ColumnInfo) -> bool:
    """Return whether a column is categorical. Uses only its type and name, so the result is stable as a table grows."""
    name = f"_{column.name.lower()}"
    if column.kind == "text":
        return not name.endswith(("_id", *FREE_TEXT_SUFFIXES))
    return column.kind == "boolean" or (
        column.kind == "integer" and name.endswith(CODE_SUFFIXES)
    )


def sample_rows(tables: Tables, n: int = 10) -> DataFrame:
    """Sample `n` rows from each table as JSON. Rows are selected by hash, so the sample is deterministic."""
    return union_all(
        top_n(df.select(F.struct("*").alias("row")), [F.xxhash64("row")], n).select(
            F.lit(name).alias("dataset"),
            "position",
            F.to_json("row", {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, df in tables.items()
    )


def profile_sections(
    tables: Tables, *, minimal: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each profile section. A `minimal` profile omits correlations."""
    column_stats = checkpoint(column_statistics(tables).select(*COLUMN_SUMMARY_FIELDS))
    sections = {
        "overview": lambda: quality_summary(column_stats, duplicate_rows(tables)),
        "columns": lambda: column_stats,
        "numeric": partial(describe_numeric, tables),
        "frequent_values": lambda: frequent_values(tables).drop(
            "distinct_count", "row_count"
        ),
        "histograms": partial(histograms, tables),
        "samples": partial(sample_rows, tables),
    }
    if not minimal:
        categorical_columns = {
            (column.dataset, column.name)
            for column in list_columns(tables)
            if is_categorical(column)
        }
        numeric_columns = {
            (column.dataset, column.name)
            for column in list_columns(tables)
            if column.is_numeric
        }
        sections |= {
            "pearson": partial(pearson_matrix, tables),
            "spearman": partial(spearman_matrix, tables),
            "cramers_v": partial(
                cramers_v_matrix, select_columns(tables, categorical_columns)
            ),
            "phi_k": partial(
                phi_k_matrix,
                select_columns(tables, categorical_columns | numeric_columns),
            ),
        }
    return sections


def flatten_profile(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Combine all sections into one long-format DataFrame with a row per statistic.

    `column_names` is the column or pair that the statistic describes, and `item` is its bin or position, if any.
    """

    def unpivot_section(section: str, df: DataFrame) -> DataFrame:
        label_columns = [
            name
            for name in df.columns
            if name in ("column_name", "column_a", "column_b")
        ]
        item_columns = [name for name in df.columns if name in ("bin", "position")]
        stats_sql = ", ".join(
            (
                f"struct('{name}', double({name}), string(NULL))"
                if isinstance(df.schema[name].dataType, NumericType)
                else f"struct('{name}', double(NULL), string({name}))"
            )
            for name in df.columns
            if name not in ("dataset", *label_columns, *item_columns)
        )
        return df.selectExpr(
            "dataset",
            f"'{section}' AS section",
            f"nullif(concat_ws(',', {', '.join([*label_columns, 'NULL'])}), '') AS column_names",
            f"int({item_columns[0] if item_columns else 'NULL'}) AS item",
            f"inline(array({stats_sql})) AS (statistic, number_value, text_value)",
        )

    stats = union_all(unpivot_section(section, df) for section, df in sections.items())
    return stats.dropna(how="all", subset=["number_value", "text_value"])
