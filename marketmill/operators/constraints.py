"""Validate the warehouse's primary key, string length and score range constraints, which Parquet does not enforce.

As in SQL, a null passes a length or range check but violates a primary key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import any_of
from marketmill.operators.duplicates import find_duplicate_keys
from marketmill.operators.joins import is_broadcastable, lookup
from marketmill.runtime import checkpoint
from marketmill.sources.schemas import (
    WarehouseTable,
    conform_to_schema,
    max_text_lengths,
)

PRIMARY_KEY = "primary_key"


def build_row_rules(df: DataFrame, table: WarehouseTable) -> dict[tuple[str, str], str]:
    """Map each (rule, column name) to the SQL predicate that is true when a row violates the rule."""
    rules = {
        ("max_length", name): f"length({name}) > {limit}"
        for name, limit in max_text_lengths(df.schema).items()
    }
    for name, (low, high) in table.score_ranges.items():
        rules["score_range", name] = f"{name} NOT BETWEEN {low} AND {high}"
    return rules


def count_constraint_violations(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Count checked and violating rows per rule in one scan. Every row with a duplicate key is a violation."""
    rules = build_row_rules(df, table)
    counts_by_key = df.groupBy(*table.primary_key).agg(
        F.count("*").alias("copies"),
        *(
            F.expr(f"count_if({predicate}) AS broken_{index}")
            for index, predicate in enumerate(rules.values())
        ),
    )
    violations = {rule: f"broken_{index}" for index, rule in enumerate(rules)}
    if table.primary_key:
        invalid_key_sql = " OR ".join(
            ["copies > 1", *(f"{name} IS NULL" for name in table.primary_key)]
        )
        violations[PRIMARY_KEY, ",".join(table.primary_key)] = (
            f"if({invalid_key_sql}, copies, 0)"
        )
    results_sql = ", ".join(
        f"struct('{rule}', '{columns}', zeroifnull(sum(copies)), zeroifnull(sum({count_sql})))"
        for (rule, columns), count_sql in violations.items()
    )
    return counts_by_key.selectExpr(
        f"inline(array({results_sql})) AS (rule_name, column_names, checked_rows, violations)"
    )


def validate(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Conform rows to the table's schema and add a rejection `reason`, which is empty for valid rows.

    Only the keys are shuffled. `df` is read once for the keys and again for the result, so checkpoint it if it is
    expensive to compute.
    """
    conformed = conform_to_schema(df, table.schema)
    violations: dict[str, Column] = {
        f"{rule}({column})": F.expr(predicate)
        for (rule, column), predicate in build_row_rules(conformed, table).items()
    }
    if key := table.primary_key:
        duplicate_keys = checkpoint(find_duplicate_keys(conformed, key))
        conformed = lookup(
            conformed, duplicate_keys, key, broadcast=is_broadcastable(duplicate_keys)
        )
        violations[f"{PRIMARY_KEY}({','.join(key)})"] = F.isnotnull("copies") | any_of(
            map(F.isnull, key)
        )
    reason = F.concat_ws(
        "; ", *(F.when(predicate, name) for name, predicate in violations.items())
    )
    return conformed.select(*table.schema.names, reason.alias("reason"))
