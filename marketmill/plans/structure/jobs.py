"""Jobs that profile the structure of the raw tables and the relationships between them.

The three persisted reports accept any set of named tables, either through their `write_*` functions or with
`any_csv`, which reads all CSV files in `source`. Their recommendations on zip prefixes and declared relationships
apply only to the marketplace tables present in the input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators import geography
from marketmill.operators.discovery import advice, keys, relations
from marketmill.operators.discovery.relations import ColumnLink
from marketmill.operators.joins import union_all
from marketmill.operators.profiling import columns
from marketmill.operators.profiling.cells import Cells, Tables
from marketmill.runtime import checkpoint, literal_table
from marketmill.sources.csv_catalog import read_catalog
from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store

ZIP_REFERENCE = "zip_code_reference"
ZIP_COLUMNS = {
    "shop_customers": "customer_zip_code_prefix",
    "sellers": "seller_zip_code_prefix",
}
DENORMALIZED_ZIP_COLUMNS = ("canonical_city_name", "avg_latitude", "avg_longitude")

KEY_RELATIONS = (
    ColumnLink("order_items", "order_id", "shop_orders", "order_id"),
    ColumnLink("order_payments", "order_id", "shop_orders", "order_id"),
    ColumnLink("order_reviews", "order_id", "shop_orders", "order_id"),
    ColumnLink("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ColumnLink("order_items", "product_id", "products", "product_id"),
    ColumnLink("order_items", "seller_id", "sellers", "seller_id"),
    ColumnLink(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
)


def schema_optimization_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    any_csv: bool = False
) -> DataFrame:
    """Advise on narrower types, column splits, dimension tables and denormalisation, under schema_optimization/."""
    return write_schema_optimization(
        _tables(spark, source, any_csv), Store(spark, output)
    )


def write_schema_optimization(tables: Tables, store: Store) -> DataFrame:
    """Write the schema optimisation report and return the type suggestions.

    Functional dependencies and column statistics both group each column by value, so they share that aggregation.
    """
    summaries = keys.summarize_determinants(
        tables, columns.statistics_aggregates(Cells(tables))
    )
    statistics = columns.column_statistics(tables, summaries)
    sections = {
        "type_advice": lambda: advice.type_advice(statistics),
        "repetitive_columns": lambda: columns.repetitive_columns(
            tables, statistics=statistics
        ),
        "functional_dependencies": lambda: keys.functional_dependencies(
            tables, summaries
        ),
    }
    if _zip_relations(tables, ZIP_REFERENCE):
        sections["denormalization_candidates"] = lambda: _build_denormalization_advice(
            tables
        )
    return store.section("schema_optimization").write_all(sections)["type_advice"]


def index_constraint_advice(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    any_csv: bool = False
) -> DataFrame:
    """Suggest index, sort and partition columns, and write them with keys and constraints to index_advice/."""
    return write_index_advice(_tables(spark, source, any_csv), Store(spark, output))


def write_index_advice(tables: Tables, store: Store) -> DataFrame:
    statistics = checkpoint(
        columns.column_statistics(tables).drop("word_total", "has_separator")
    )
    sections = {
        "indexes": lambda: advice.suggest_layout(tables, statistics),
        "candidate_keys": lambda: keys.candidate_keys(tables, statistics),
        "foreign_key_discovery": lambda: relations.find_foreign_key_candidates(tables),
        "referential_integrity": lambda: _check_referential_integrity(tables),
        "suggest_constraints": lambda: advice.suggest_constraints(statistics),
    }
    return store.section("index_advice").write_all(sections)["indexes"]


def relational_schema(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    any_csv: bool = False
) -> DataFrame:
    """Infer column roles and table relationships, and write them to relational_schema/."""
    return write_relational_schema(
        _tables(spark, source, any_csv), Store(spark, output)
    )


def write_relational_schema(tables: Tables, store: Store) -> DataFrame:
    discovered = checkpoint(
        relations.find_inclusion_dependencies(
            relations.find_foreign_key_candidates(tables)
        )
    )
    declared = literal_table(
        store.spark, _zip_relations(tables, ZIP_REFERENCE), discovered.schema.toDDL()
    )
    origins = {"discovered": discovered, "declared": declared}
    sections = {
        "columns": advice.infer_table_structure(
            columns.column_statistics(tables), discovered
        ),
        "one_to_many_relations": union_all(
            df.withColumn("origin", F.lit(name)) for name, df in origins.items()
        ),
    }
    return store.section("relational_schema").write_all(sections)["columns"]


def repetitive_columns(spark: SparkSession, source: str) -> DataFrame:
    """Find low-cardinality columns (dimension table candidates) and their five most frequent values."""
    return columns.repetitive_columns(RawTables(spark, source))


def functional_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Test for functional dependencies between the columns of each table to guide normalisation."""
    return keys.functional_dependencies(RawTables(spark, source))


def candidate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Test single columns, pairs of id columns and likely fact table keys for uniqueness."""
    raw = RawTables(spark, source)
    return keys.candidate_keys(raw, columns.column_statistics(raw))


def foreign_key_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key candidates by matching column names, and measure value containment in both directions."""
    return relations.find_foreign_key_candidates(RawTables(spark, source))


def referential_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Count the orphans in each declared relationship, with sample values to investigate."""
    return _check_referential_integrity(RawTables(spark, source))


def suggest_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the not-null, unique and non-negative constraints that the data already satisfies."""
    return advice.suggest_constraints(
        columns.column_statistics(
            advice.select_constraint_columns(RawTables(spark, source))
        )
    )


def denormalization_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Suggest denormalising city and coordinates into customers or sellers if their top zip prefixes have that data."""
    return _build_denormalization_advice(
        RawTables(spark, source).only("geolocation", *ZIP_COLUMNS)
    )


def _tables(spark: SparkSession, source: str, any_csv: bool) -> Tables:
    return read_catalog(spark, source) if any_csv else dict(RawTables(spark, source))


def _zip_relations(tables: Tables, parent: str) -> list[ColumnLink]:
    children = [
        name for name in ZIP_COLUMNS if name in tables and "geolocation" in tables
    ]
    return [
        ColumnLink(child, ZIP_COLUMNS[child], parent, "zip_code_prefix")
        for child in children
    ]


def _with_known_zip_prefixes(tables: Tables, name: str) -> Tables:
    """Return `tables` with the valid geolocation samples under `name`, if geolocation is present.

    A prefix appears in the zip reference if and only if it has a valid sample.
    """
    return (
        {**tables, name: geography.select_located_samples(tables["geolocation"])}
        if "geolocation" in tables
        else tables
    )


def _check_referential_integrity(tables: Tables) -> DataFrame:
    available_columns = {
        (name, column) for name, df in tables.items() for column in df.columns
    }
    declared = [
        link for link in KEY_RELATIONS if available_columns.issuperset(link.ends)
    ]
    declared += _zip_relations(tables, "geolocation")
    return relations.referential_integrity(
        _with_known_zip_prefixes(tables, "geolocation"), declared
    )


def _build_denormalization_advice(tables: Tables) -> DataFrame:
    tables_with_reference = _with_known_zip_prefixes(tables, ZIP_REFERENCE)
    return union_all(
        advice.suggest_denormalization(
            tables_with_reference, link, DENORMALIZED_ZIP_COLUMNS
        )
        for link in _zip_relations(tables, ZIP_REFERENCE)
    )
