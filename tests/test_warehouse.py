import logging
from decimal import Decimal

import pytest
from marketmill.plans.customers.jobs import spend_pareto
from marketmill.plans.sales.jobs import kpi_marts_refresh, rfm_scores
from marketmill.sources.schemas import WAREHOUSE_TABLES, conform_to_schema
from marketmill.sources.store import Store
from marketmill.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.tables import order

SCORES_SCHEMA = "review_id string, review_score int"


def test_conform_to_schema_rounds_half_away_from_zero_and_nulls_invalid_casts(table):
    weights = table(
        [(2.5,), (-2.5,), (2.4,), (3e9,), (float("nan"),), (float("inf"),)],
        "product_weight_g double",
    )
    conformed = conform_to_schema(weights, WAREHOUSE_TABLES["products"].schema).select(
        "product_weight_g", "product_id"
    )
    assert_same_rows(conformed, [(3, None), (-3, None), (2, None), *[(None, None)] * 3])


def test_rejected_rows_list_all_violated_constraints(spark, table, output):
    rows = [("good", None), ("twice", 1), ("twice", 6), ("x" * 51, 5), (None, 3)]
    warehouse = Warehouse(Store(spark, output))
    load_summary = warehouse.load({"reviews": table(rows, SCORES_SCHEMA)})
    assert_same_rows(load_summary, [("reviews", 1, 4, Decimal(0))])
    assert_same_rows(spark.sql("SELECT review_id FROM reviews"), [("good",)])
    assert_same_rows(
        warehouse.rejected("reviews").select("review_score", "reason"),
        [
            (1, "primary_key(review_id)"),
            (3, "primary_key(review_id)"),
            (5, "max_length(review_id)"),
            (6, "score_range(review_score); primary_key(review_id)"),
        ],
    )
