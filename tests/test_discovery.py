import pytest

from marketmill.operators.discovery import advice, keys, relations
from marketmill.operators.discovery.relations import ColumnLink
from marketmill.operators.profiling.columns import column_statistics, repetitive_columns
from marketmill.plans.structure import jobs
from marketmill.sources.store import Store
from tests.comparison import assert_same_rows, executed_plan


@pytest.fixture
def library(table):
    """Return book-lending tables that are unrelated to the marketplace schema."""
    return {
        "books": table(
            [(1, "a"), (2, "b"), (10, "b"), (9, "c")], "book_id int, title string"
        ),
        "loans": table(
            [(1, 7), (1, 8), (2, 7), (None, 9)], "BookID int, reader_id bigint"
        ),
        "readers": table([(7,), (8,), (9,), (10,)], "reader_id bigint"),
    }


@pytest.mark.parametrize(
    ("rows", "violating"),
    [
        ([(1, "x"), (1, None)], 0),
        ([(1, "x"), (2, None)], 1),
        ([(1, "x"), (1, "X")], 1),
        ([(None, "x"), (None, "y")], 0),
    ],
)
def test_determinant_requires_exactly_one_dependent_value(table, rows, violating):
    result = keys.functional_dependencies({"t": table(rows, "a int, b string")})
    assert_same_rows(
        result.drop("group_count"), [("t", "a", "b", violating, violating == 0)]
    )


def test_functional_dependencies_are_exact_despite_hash_collisions(table, monkeypatch):
    monkeypatch.setattr(keys, "TEXT_HASH", "ascii(substring({0}, {1} + 1))")
    rows = [(1, "aax"), (1, "aay"), (2, "aax"), (2, "aax"), (3, "ab")]
    result = keys.functional_dependencies({"t": table(rows, "a int, b string")})
    assert_same_rows(result, [("t", "a", "b", 3, 1, False)])


def test_null_string_does_not_mask_hash_collision(table, monkeypatch):
    monkeypatch.setattr(keys, "TEXT_HASH", "xxhash64(substring({0}, {1} + 1, 1))")
    result = keys.functional_dependencies(
        {"t": table([(1, "ax"), (1, "ay"), (1, None)], "a int, b string")}
    )
    assert_same_rows(result, [("t", "a", "b", 1, 1, False)])


def test_dependent_string_columns_avoid_sort_aggregate(table, monkeypatch):
    input_df = table([(1, "x", "long text")], "a int, b string, c string")
    plans = []
    original_collect = type(input_df).collect
    monkeypatch.setattr(
        type(input_df),
        "collect",
        lambda df: plans.append(executed_plan(df)) or original_collect(df),
    )
    keys.functional_dependencies({"t": input_df})
    assert len(plans) == 1 and "SortAggregate" not in plans[0]


def test_finds_composite_key_when_no_single_column_is_unique(library):
    tables = {"loans": library["loans"]}
    result = keys.candidate_keys(tables, column_statistics(tables)).drop("dataset")
    single_column_candidates = [
        ("single", "BookID", 1, 1, False),
        ("single", "reader_id", 1, 0, False),
    ]
    assert_same_rows(
        result, [*single_column_candidates, ("pair", "BookID,reader_id", 0, 1, True)]
    )


def test_foreign_key_name_matching_ignores_case_and_underscores(library):
    result = relations.find_foreign_key_candidates(library).select(
        "column_a", "column_b", "relation", "sample_only_in_a"
    )
    assert_same_rows(
        result,
        [
            ("book_id", "BookID", "b_references_a", "9,10"),
            ("reader_id", "reader_id", "a_references_b", None),
        ],
    )
    assert relations.find_links_by_name(library, same_name=False) == [
        ColumnLink("books", "book_id", "loans", "BookID")
    ]


def test_referential_integrity_accepts_integer_keys_of_different_widths(library):
    result = relations.referential_integrity(
        library, [ColumnLink("books", "book_id", "readers", "reader_id")]
    )
    assert_same_rows(result, [("books", "book_id", "readers", 2, 2, 0, "1,2")])


@pytest.mark.parametrize("column", ["title", "absent"])
def test_referential_integrity_rejects_incompatible_or_missing_columns(library, column):
    with pytest.raises(ValueError, match="one type"):
        relations.referential_integrity(
            library, [ColumnLink("books", column, "readers", "reader_id")]
        )


def test_suggests_narrowest_type_at_range_boundaries(table):
    ranges = {
        "uint8": (0, 255),
        "uint16": (0, 256),
        "uint32": (0, 2**32 - 1),
        "uint64": (0, 2**32),
        "int8": (-128, 127),
        "int16": (-1, 128),
        "int32": (-(2**31), 0),
        "int64": (-(2**31) - 1, 0),
    }
    tables = {
        "integers": table(
            zip(*ranges.values(), strict=True),
            ", ".join(f"{name} bigint" for name in ranges),
        ),
        "others": table(
            [(0.5, 0.1, None), (2.0, 1e300, None)],
            "float32 double, precise double, void bigint",
        ),
    }
    result = advice.type_advice(column_statistics(tables)).select(
        "column_name", "narrow_type"
    )
    assert_same_rows(
        result,
        [
            *((name, name) for name in (*ranges, "float32")),
            ("precise", None),
            ("void", None),
        ],
    )


def test_reports_accept_arbitrary_tables(spark, library, output):
    store = Store(spark, output)
    assert jobs.write_schema_optimization(library, store).count() == 5
    indexes = jobs.write_index_advice(library, store).where("advice = 'primary_key'")
    assert_same_rows(
        indexes.select("dataset", "column_names"),
        [("books", "book_id"), ("readers", "reader_id")],
    )
    parent_tables = (
        jobs.write_relational_schema(library, store)
        .select("dataset", "parent_tables")
        .dropna()
    )
    assert_same_rows(parent_tables, [("loans", "readers")])
    stored_df = store.read("relational_schema/one_to_many_relations").select(
        "child_column", "parent_table"
    )
    assert_same_rows(stored_df, [("BookID", "books"), ("reader_id", "readers")])


def test_schema_optimization_rescans_only_tables_with_low_cardinality_columns(
    spark, output, row_counter
):
    unique_df, unique_reads = row_counter(
        spark.range(100).selectExpr("id", "string(id) AS name")
    )
    low_cardinality_df, low_cardinality_reads = row_counter(
        spark.range(100).selectExpr("id", "id % 2 AS parity")
    )
    jobs.write_schema_optimization(
        {"varied": unique_df, "repetitive": low_cardinality_df}, Store(spark, output)
    )
    assert (unique_reads.value, low_cardinality_reads.value) == (100, 200)


@pytest.mark.parametrize(
    "text_hash", [keys.TEXT_HASH, "ascii(substring({0}, {1} + 1))"]
)
def test_schema_optimization_matches_standalone_operators(
    spark, table, output, monkeypatch, text_hash
):
    monkeypatch.setattr(keys, "TEXT_HASH", text_hash)
    rows = [
        (1, "a b", None, 0.0),
        (1, "ab", None, -0.0),
        (None, "", None, 0.1),
        (-2, None, None, float("nan")),
    ]
    tables = {
        "odd": table(
            [*rows * 10, (None,) * 4], "id int, text string, void string, value double"
        ),
        "empty": table([], "id int, text string"),
        "single": table([("x y",)] * 20 + [(None,)], "text string"),
    }
    store = Store(spark, output)
    jobs.write_schema_optimization(tables, store)
    standalone_results = {
        "type_advice": advice.type_advice(column_statistics(tables)),
        "repetitive_columns": repetitive_columns(tables),
        "functional_dependencies": keys.functional_dependencies(tables),
    }
    for name, expected_df in standalone_results.items():
        stored_df = store.read(f"schema_optimization/{name}")
        assert stored_df.dtypes == expected_df.dtypes
        assert_same_rows(stored_df, expected_df)


def test_infers_relational_schema_from_arbitrary_csv_files(spark, tmp_path):
    (tmp_path / "teams.csv").write_text("team_id,name\n1,a\n2,a\n")
    (tmp_path / "players.csv").write_text("team_id\n1\n1\nNA\n")
    columns = jobs.relational_schema(spark, str(tmp_path), any_csv=True).where(
        "column_name = 'team_id'"
    )
    assert_same_rows(
        columns.select(
            "dataset", "data_type", "is_nullable", "is_primary_key", "parent_tables"
        ),
        [
            ("teams", "bigint", False, True, None),
            ("players", "bigint", True, False, "teams"),
        ],
    )
