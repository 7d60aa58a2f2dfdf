"""Discover candidate keys and functional dependencies within a table."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.operators.profiling.cells import (
    COLUMN_ID,
    PAIR_ID,
    Cells,
    ColumnInfo,
    ColumnPairs,
    Tables,
    group_by_dataset,
    choose_sql,
    list_columns,
    repeat_rows,
    get_session,
    union_or_empty,
)
from marketmill.runtime import literal_table, run_concurrently

FACT_TABLE_WORDS = ("order", "item", "payment")

CANDIDATE_ID = "_candidate"

# SQL template that hashes the string {0} with the salt {1}. Each salt gives an independent hash.
TEXT_HASH = "xxhash64({1}, {0})"


@dataclass(frozen=True)
class CandidateKey:
    """Columns of one table that may form a composite key."""

    kind: str
    columns: tuple[ColumnInfo, ...]

    @property
    def dataset(self) -> str:
        return self.columns[0].dataset

    @property
    def names(self) -> str:
        return ",".join(column.name for column in self.columns)

    @property
    def has_null_sql(self) -> str:
        return " OR ".join(f"{column.sql} IS NULL" for column in self.columns)

    @property
    def slots(self) -> dict[tuple[str, int], str]:
        """Each column's SQL expression, keyed by its type and its index among the candidate's columns of that type."""
        type_counters = defaultdict(count)
        return {
            (column.wide_type, next(type_counters[column.wide_type])): column.sql
            for column in self.columns
        }


def list_candidates(tables: Tables) -> Iterator[CandidateKey]:
    """Yield every pair of ID columns and, for fact tables, the first two ID or key columns with the first date."""
    for dataset, columns in group_by_dataset(list_columns(tables)).items():
        id_columns = [column for column in columns if column.is_named("id")]
        key_columns = [column for column in columns if column.is_named("id", "key")][:2]
        date_columns = [column for column in columns if column.is_named("date")][:1]
        yield from (CandidateKey("pair", pair) for pair in combinations(id_columns, 2))
        if (
            key_columns
            and date_columns
            and any(word in dataset.lower() for word in FACT_TABLE_WORDS)
        ):
            yield CandidateKey(
                "fact",
                tuple(
                    column for column in columns if column in key_columns + date_columns
                ),
            )


def candidate_keys(tables: Tables, statistics: DataFrame) -> DataFrame:
    """Check whether each column in `column_statistics` and each composite from `list_candidates` is a key.

    `surplus_rows` counts the duplicates after the first row with each combination of values, treating nulls as
    equal. A single-column key must also contain no nulls.
    """
    has_nulls = F.col("null_count") > 0
    single_column_keys = statistics.select(
        "dataset",
        *alias_columns(
            kind=F.lit("single"),
            column_names=F.col("column_name"),
            surplus_rows=F.col("row_count")
            - F.col("distinct_count")
            - has_nulls.cast("int"),
            null_rows=F.col("null_count"),
            holds=F.col("is_unique") & ~has_nulls,
        ),
    )
    return single_column_keys.unionByName(_evaluate_composite_keys(tables))


def _evaluate_composite_keys(tables: Tables) -> DataFrame:
    """Check all composite key candidates for uniqueness, sharing one shuffle between them."""
    candidates = dict(enumerate(list_candidates(tables)))
    values = _candidate_values(tables, candidates)
    frequency = F.col("count")
    metrics = (
        values.groupBy(*values.columns)
        .count()
        .groupBy(CANDIDATE_ID)
        .agg(
            *alias_columns(
                surplus_rows=F.sum(frequency - 1),
                null_rows=F.sum(F.when(F.col("has_null"), frequency)),
            )
        )
    )
    candidate_metadata = literal_table(
        get_session(tables),
        [
            (key_id, candidate.dataset, candidate.kind, candidate.names)
            for key_id, candidate in candidates.items()
        ],
        f"{CANDIDATE_ID} int, dataset string, kind string, column_names string",
    )
    return (
        candidate_metadata.join(F.broadcast(metrics), CANDIDATE_ID, "left")
        .drop(CANDIDATE_ID)
        .fillna(0)
        .withColumn("holds", F.col("surplus_rows") == 0)
    )


def _candidate_values(
    tables: Tables, candidates: Mapping[int, CandidateKey]
) -> DataFrame:
    """Return one row per candidate and source row, with values in typed slot columns shared by all candidates."""
    slots = dict.fromkeys(
        slot for candidate in candidates.values() for slot in candidate.slots
    )

    def select_key_values(dataset: str) -> DataFrame:
        table_keys = {
            key_id: candidate
            for key_id, candidate in candidates.items()
            if candidate.dataset == dataset
        }
        has_null = choose_sql(
            CANDIDATE_ID,
            {key_id: key.has_null_sql for key_id, key in table_keys.items()},
            "boolean",
        )
        columns = [CANDIDATE_ID, f"{has_null} AS has_null"]
        for index, slot in enumerate(slots):
            slot_exprs = {
                key_id: key.slots[slot]
                for key_id, key in table_keys.items()
                if slot in key.slots
            }
            columns.append(
                f"{choose_sql(CANDIDATE_ID, slot_exprs, data_type=slot[0])} AS _slot_{index}"
            )
        return repeat_rows(tables[dataset], CANDIDATE_ID, table_keys).selectExpr(
            *columns
        )

    per_table = map(select_key_values, group_by_dataset(candidates.values()))
    return union_or_empty(
        get_session(tables), per_table, f"{CANDIDATE_ID} int, has_null boolean"
    )


def functional_dependencies(
    tables: Tables, summaries: Iterable[Row] | None = None
) -> DataFrame:
    """Check whether each column functionally determines each later column in its table.

    A group of rows sharing a non-null determinant value violates the dependency unless it has exactly one distinct
    non-null dependent value, i.e. its min equals its max. Pass the output of `summarize_determinants` as
    `summaries` to avoid scanning the tables.
    """
    pairs = ColumnPairs(tables)
    summary_by_column = {
        row[COLUMN_ID]: row
        for row in (summarize_determinants(tables) if summaries is None else summaries)
    }
    counts = [
        (pair.id, row["group_count"], row[f"violations_{pair.b.id}"])
        for pair in pairs.pairs
        if (row := summary_by_column.get(pair.a.id))
    ]
    metrics = literal_table(
        pairs.spark,
        counts,
        f"{PAIR_ID} int, group_count bigint, violating_groups bigint",
    )
    return (
        pairs.per_pair(metrics, ["group_count", "violating_groups"])
        .withColumnsRenamed({"column_a": "determinant", "column_b": "dependent"})
        .withColumn("holds", F.col("violating_groups") == 0)
    )


def summarize_determinants(tables: Tables, extras: Sequence[Column] = ()) -> list[Row]:
    """Collect the group and violation counts for `functional_dependencies`, with at most one row per column.

    Each table is shuffled once, by determinant value, for all its column pairs. This also produces its
    `Cells.frequencies`, so aggregates over those can be passed as `extras` without another scan or shuffle.

    Dependent strings are hashed before the shuffle. The counts are still exact: the same pass checks each hashed
    column for collisions and is retried with one more hash per string if it finds any.
    """
    cells = Cells(tables)
    actions = {
        name: partial(_test_determinants, cells, columns, extras)
        for name, columns in group_by_dataset(cells.columns).items()
        if extras or len(columns) > 1
    }
    return [
        row for rows in run_concurrently(cells.spark, actions).values() for row in rows
    ]


def _test_determinants(
    cells: Cells,
    columns: Sequence[ColumnInfo],
    extras: Sequence[Column],
    hashes: int = 1,
) -> list[Row]:
    """Collect `group_count` and `violations_<id>` for each determinant column of one table.

    `violations_<id>` counts the groups that violate the dependency for the later column with that ID.
    """
    dependents = columns[1:]
    hashed_ids = {column.id for column in dependents if column.kind == "text"}

    def build_hash_exprs(text_sql: str) -> list[str]:
        return [
            f"if({text_sql} IS NULL, NULL, {TEXT_HASH.format(text_sql, salt)})"
            for salt in range(hashes)
        ]

    dependent_exprs = {
        c.id: build_hash_exprs(c.sql) if c.id in hashed_ids else [c.sql]
        for c in dependents
    }
    projections = (
        f"if({COLUMN_ID} < {column_id}, {expr}, NULL) AS _{column_id}_{n}"
        for column_id, exprs in dependent_exprs.items()
        for n, expr in enumerate(exprs)
    )

    def build_violation_flag(column_id: int) -> Column:
        is_constant = " AND ".join(
            f"min(_{column_id}_{n}) = max(_{column_id}_{n})"
            for n in range(len(dependent_exprs[column_id]))
        )
        return F.expr(f"({is_constant}) IS NOT TRUE AS violates_{column_id}")

    # The last column is never a determinant, but is still needed for `extras` and the hash collision check.
    rows = cells.rows_of(
        columns if extras or columns[-1].id in hashed_ids else columns[:-1],
        *projections,
    )
    # Exclude slots used only by other tables to keep the grouping key narrow.
    is_present = cells.is_present()
    unused_slots = cells.unused_slots(columns)
    groups = (
        rows.groupBy(
            COLUMN_ID, *(slot for slot in cells.slots if slot not in unused_slots)
        )
        .agg(
            F.count("*").alias("frequency"), *map(build_violation_flag, dependent_exprs)
        )
        .withColumns(unused_slots)
    )
    value_hashes = (
        F.when(F.col(COLUMN_ID).isin(hashed_ids), F.expr(expr))
        for expr in build_hash_exprs("_text")
    )
    summaries = (
        groups.withColumn("_text", cells.value("string", ["text"]))
        .groupBy(COLUMN_ID)
        .agg(
            *alias_columns(
                group_count=F.count_if(is_present),
                distinct_hashes=F.count_distinct(*value_hashes),
            ),
            *(
                F.count_if(is_present & F.col(f"violates_{column_id}")).alias(
                    f"violations_{column_id}"
                )
                for column_id in dependent_exprs
            ),
            *extras,
        )
        .collect()
    )
    if any(
        row["distinct_hashes"] < row["group_count"]
        for row in summaries
        if row[COLUMN_ID] in hashed_ids
    ):
        return _test_determinants(cells, columns, extras, hashes + 1)
    return summaries
