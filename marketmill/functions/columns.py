"""Helpers for quoting, aliasing and combining columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return F.col(quoted(column)) if isinstance(column, str) else column


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def flag(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def count_true(conditions: Iterable[ColumnOrName]) -> Column:
    """Count the conditions that are true for each row. Conditions must be non-null."""
    return sum((as_column(condition).cast("int") for condition in conditions), F.lit(0))


def first_row(column_names: Sequence[str]) -> Column:
    """Return a struct of the given columns from the group's first row, ordered by them ascending with nulls last."""
    fields = (
        f"{column} IS NULL AS _null_{index}, {column}"
        for index, column in enumerate(map(quoted, column_names))
    )
    return F.expr(f"min(struct({', '.join(fields)}))")
