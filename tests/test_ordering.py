"""Range-partitioned window operators match native window functions regardless of partition boundaries."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmill.operators import ordering
from tests.comparison import assert_same_rows


@pytest.fixture(params=[1, 3, 16], ids="{}_slices".format)
def rows(request, table, configure):
    """Return rows with a skewed group spanning most partitions, a null group, and many tied and null scores."""
    configure({"spark.sql.shuffle.partitions": str(request.param)})
    rng = random.Random(5)
    groups = ["hot"] * 8 + [None, None, "a", "z"] + [f"g{n}" for n in range(4)]
    data = [
        (
            f"k{n:03}",
            rng.choice(groups),
            rng.choice([None, 1, 1, 1, -2, n]),
            Decimal(rng.randrange(-99, 999)) / 100,
        )
        for n in range(203)
    ]
    return table(data, "id string, team string, score int, amount decimal(10,2)")


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_sums_and_row_numbers_match_native_window(rows, groups):
    order_by = [ordering.descending("score"), "id"]
    window = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("score"), "id")
    assert_same_rows(
        ordering.with_running_sums(
            rows, {"position": F.lit(1), "so_far": "amount"}, order_by, groups
        ),
        rows.select("*", F.row_number().over(window), F.sum("amount").over(window)),
    )


def test_lag_does_not_skip_nulls(rows):
    assert_same_rows(
        ordering.with_lag(rows, "score", "before", ["id"], ["team"]),
        rows.select("*", F.lag("score").over(Window.partitionBy("team").orderBy("id"))),
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_rank_matches_native_window(rows, groups):
    window = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("score"))
    assert_same_rows(
        ordering.with_rank(rows, "score", "rank", groups),
        rows.select("*", F.rank().over(window)),
    )


@pytest.mark.parametrize("last_id", ["", "k000", "k002", "k004", "k202"])
def test_ntiles_match_native_window(rows, last_id):
    rows = rows.where(F.col("id") <= last_id)
    scores = {"a": -F.col("score"), "b": F.col("amount")}
    native_ntiles = (
        F.ntile(5).over(Window.orderBy(score, "id")) for score in scores.values()
    )
    assert_same_rows(
        ordering.with_ntiles(rows, scores, "id", 5), rows.select("*", *native_ntiles)
    )


def test_top_flags_break_ties_by_key(table):
    df = table([("c", 5), ("b", 5), ("a", None), ("d", 9)], "id string, score int")
    flagged = ordering.with_top_flags(df, {"best": F.desc_nulls_last("score")}, "id", 2)
    assert_same_rows(flagged.where("best").select("id"), [("b",), ("d",)])
