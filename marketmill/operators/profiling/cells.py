"""Unpivot any set of named tables so that all their columns can be aggregated together.

Per-column expressions are built as SQL strings, which are sent to Spark in one call instead of many.
Results with one row per column or column pair are bounded by the schema size, so they are safe to broadcast.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, count, groupby
from operator import attrgetter
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from marketmill.functions.columns import quoted
from marketmill.operators.distributions import measurements
from marketmill.operators.joins import union_all
from marketmill.runtime import literal_table

Tables = Mapping[str, DataFrame]
Item = TypeVar("Item")

COLUMN_ID = "_column"
PAIR_ID = "_pair"

KINDS = {
    "text": (StringType,),
    "integer": (IntegralType,),
    "decimal": (DecimalType,),
    "float": (FloatType, DoubleType),
    "timestamp": (TimestampNTZType, TimestampType, DateType),
    "boolean": (BooleanType,),
    "other": (DataType,),
}
NUMERIC_KINDS = ("integer", "decimal", "float")


@dataclass(frozen=True)
class ColumnInfo:
    id: int
    dataset: str
    name: str
    position: int
    data_type: DataType

    @property
    def kind(self) -> str:
        return next(
            kind for kind, types in KINDS.items() if isinstance(self.data_type, types)
        )

    @property
    def is_numeric(self) -> bool:
        return self.kind in NUMERIC_KINDS

    @property
    def wide_type(self) -> str:
        """The widest type the column can be losslessly cast to."""
        return {"integer": "bigint", "float": "double"}.get(
            self.kind, self.data_type.simpleString()
        )

    @property
    def sql(self) -> str:
        """The SQL expression for the column, with NaN converted to null."""
        name = quoted(self.name)
        return f"if(isnan({name}), NULL, {name})" if self.kind == "float" else name

    def is_named(self, *keywords: str) -> bool:
        """Return whether the lowercased name contains any keyword as a substring: "id" also matches "width"."""
        return any(keyword in self.name.lower() for keyword in keywords)


def get_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def list_columns(tables: Tables) -> list[ColumnInfo]:
    ids = count()
    return [
        ColumnInfo(next(ids), dataset, field.name, position, field.dataType)
        for dataset, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]


def select_columns(tables: Tables, columns: Collection[tuple[str, str]]) -> Tables:
    """Select the given (dataset, name) columns from each table."""
    return {
        dataset: df.selectExpr(
            *(quoted(name) for name in df.columns if (dataset, name) in columns)
        )
        for dataset, df in tables.items()
    }


def group_by_dataset(items: Iterable[Item]) -> dict[str, list[Item]]:
    """Group columns, or sets of columns, by table name."""
    return {
        dataset: list(group) for dataset, group in groupby(items, attrgetter("dataset"))
    }


def choose_sql(selector: str, choices: Mapping[int, str], data_type: str) -> str:
    """Build a SQL CASE expression over an integer selector. It evaluates to null if no choice matches."""
    cases = " ".join(
        f"WHEN {key} THEN cast({value} AS {data_type})"
        for key, value in choices.items()
    )
    return f"CASE {selector} {cases} END" if choices else f"cast(NULL AS {data_type})"


def repeat_rows(df: DataFrame, selector: str, ids: Iterable[int]) -> DataFrame:
    """Explode each row into one row per id, storing the id in the `selector` column."""
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(str, ids))})) AS {selector}"
    )


def union_or_empty(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union the per-table results, or return an empty DataFrame with `schema` if there are none."""
    dfs = list(dfs)
    return union_all(dfs) if dfs else literal_table(spark, [], schema)


class Cells:
    """Selected columns of several tables, unpivoted to long format with one row per value.

    Each data type has its own value column, or slot. A row populates the slot for its type and leaves the others
    null. This preserves exact equality and sort order, which casting to string would not.
    """

    def __init__(
        self, tables: Tables, predicate: Callable[[ColumnInfo], bool] | None = None
    ):
        self.tables = tables
        self.spark = get_session(tables)
        self.columns = list(filter(predicate, list_columns(tables)))
        self._kinds = {column.wide_type: column.kind for column in self.columns} or {
            "string": "text"
        }
        self._slot_types = {
            f"_slot_{index}": data_type for index, data_type in enumerate(self._kinds)
        }
        self.slots = list(self._slot_types)

    def rows_of(self, columns: Sequence[ColumnInfo], *extra_exprs: str) -> DataFrame:
        """Unpivot the given columns of one table, adding any SQL expressions evaluated on the source row."""
        slot_exprs = (
            f"{choose_sql(COLUMN_ID, {c.id: c.sql for c in columns if c.wide_type == data_type}, data_type)} AS {slot}"
            for slot, data_type in self._slot_types.items()
        )
        exploded_df = repeat_rows(
            self.tables[columns[0].dataset],
            COLUMN_ID,
            (column.id for column in columns),
        )
        return exploded_df.selectExpr(COLUMN_ID, *slot_exprs, *extra_exprs)

    def rows(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {COLUMN_ID: "int", **self._slot_types}.items()
        )
        return union_or_empty(
            self.spark,
            map(self.rows_of, group_by_dataset(self.columns).values()),
            schema,
        )

    def frequencies(self) -> DataFrame:
        """Compute the `frequency` of each distinct value in each column, including null."""
        return (
            self.rows()
            .groupBy(COLUMN_ID, *self.slots)
            .agg(F.count("*").alias("frequency"))
        )

    def unused_slots(self, columns: Sequence[ColumnInfo]) -> dict[str, Column]:
        """Return a typed null literal for each slot that none of the given columns populates."""
        used_types = {column.wide_type for column in columns}
        return {
            slot: F.lit(None).cast(dtype)
            for slot, dtype in self._slot_types.items()
            if dtype not in used_types
        }

    def is_present(self) -> Column:
        return F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in self.slots))

    def value(self, target_type: str, kinds: Iterable[str] = tuple(KINDS)) -> Column:
        """Return the cell's value cast to `target_type`, or null if its column's kind is not in `kinds`."""
        slots = [
            slot
            for slot, data_type in self._slot_types.items()
            if self._kinds[data_type] in kinds
        ]
        return F.expr(
            f"coalesce({', '.join(f'cast({slot} AS {target_type})' for slot in [*slots, 'NULL'])})"
        )

    def aggregate(self, **templates: str) -> DataFrame:
        """Return metadata and SQL aggregates per column, without unpivoting. `{0}` is the column placeholder."""

        def aggregate_table(columns: Sequence[ColumnInfo]) -> DataFrame:
            agg_template = ", ".join(
                f"{template} AS {name}" for name, template in templates.items()
            )
            structs = ", ".join(
                f"struct({c.id} AS {COLUMN_ID}, {agg_template.format(c.sql)})"
                for c in columns
            )
            return self.tables[columns[0].dataset].selectExpr(
                f"inline(array({structs}))"
            )

        return self.labelled(
            union_all(map(aggregate_table, group_by_dataset(self.columns).values()))
        )

    def catalog(self) -> DataFrame:
        return literal_table(
            self.spark,
            [
                (
                    c.id,
                    c.dataset,
                    c.name,
                    c.position,
                    c.data_type.simpleString(),
                    c.kind,
                )
                for c in self.columns
            ],
            f"{COLUMN_ID} int, dataset string, column_name string, column_position int, data_type string, kind string",
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Join column metadata (dataset, name, position, type and kind) to each row."""
        return df.join(F.broadcast(self.catalog()), COLUMN_ID)

    def per_column(self, metrics: DataFrame, count_columns: Sequence[str]) -> DataFrame:
        """Left-join metadata to `metrics` (at most one row per column), filling nulls in `count_columns` with 0."""
        return (
            self.catalog()
            .join(F.broadcast(metrics), COLUMN_ID, "left")
            .fillna(0, count_columns)
        )

    def measurements(self) -> DataFrame:
        """Return the non-null values in the format that `distributions` expects. All columns must be numeric."""

        def unpivot_table(columns: Sequence[ColumnInfo]) -> DataFrame:
            values = measurements(
                self.tables[columns[0].dataset], [column.name for column in columns]
            )
            ids = ", ".join(str(column.id) for column in columns)
            return values.selectExpr(
                f"array({ids})[column_index] AS {COLUMN_ID}", "value", "units"
            )

        dfs = map(unpivot_table, group_by_dataset(self.columns).values())
        return union_or_empty(
            self.spark, dfs, f"{COLUMN_ID} int, value double, units double"
        )


@dataclass(frozen=True)
class ColumnPair:
    id: int
    a: ColumnInfo
    b: ColumnInfo

    @property
    def dataset(self) -> str:
        return self.a.dataset


class ColumnPairs:
    """Selected column pairs within each table, with each pair's columns in schema order."""

    def __init__(
        self,
        tables: Tables,
        predicate: Callable[[ColumnInfo, ColumnInfo], bool] = lambda a, b: True,
    ):
        self.tables = tables
        self.spark = get_session(tables)
        ids = count()
        self.pairs = [
            ColumnPair(next(ids), a, b)
            for columns in group_by_dataset(list_columns(tables)).values()
            for a, b in combinations(columns, 2)
            if predicate(a, b)
        ]

    def values(self, target_type: str) -> DataFrame:
        """Return each pair's values as `x` and `y`, for the rows where both are non-null."""

        def unpivot_table(pairs: Sequence[ColumnPair]) -> DataFrame:
            columns = dict.fromkeys(
                column for pair in pairs for column in (pair.a, pair.b)
            )
            casts = (
                f"cast({column.sql} AS {target_type}) AS _{column.id}"
                for column in columns
            )
            cast_df = self.tables[pairs[0].dataset].selectExpr(*casts)
            x = choose_sql(
                PAIR_ID, {pair.id: f"_{pair.a.id}" for pair in pairs}, target_type
            )
            y = choose_sql(
                PAIR_ID, {pair.id: f"_{pair.b.id}" for pair in pairs}, target_type
            )
            exploded_df = repeat_rows(cast_df, PAIR_ID, (pair.id for pair in pairs))
            return exploded_df.selectExpr(PAIR_ID, f"{x} AS x", f"{y} AS y")

        dfs = map(unpivot_table, group_by_dataset(self.pairs).values())
        return union_or_empty(
            self.spark, dfs, f"{PAIR_ID} int, x {target_type}, y {target_type}"
        ).dropna()

    def per_pair(self, metrics: DataFrame, count_columns: Sequence[str]) -> DataFrame:
        """Left-join metadata to `metrics` (at most one row per pair), filling nulls in `count_columns` with 0."""
        catalog = literal_table(
            self.spark,
            [(pair.id, pair.dataset, pair.a.name, pair.b.name) for pair in self.pairs],
            f"{PAIR_ID} int, dataset string, column_a string, column_b string",
        )
        return (
            catalog.join(F.broadcast(metrics), PAIR_ID, "left")
            .fillna(0, count_columns)
            .drop(PAIR_ID)
        )
