"""Completeness and sequence checks for order lifecycle timestamps."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import all_of, any_of, alias_columns
from marketmill.functions.dates import elapsed_whole_days
from marketmill.functions.numbers import percent_half_even
from marketmill.operators.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    has_status,
    is_late,
)

STAGE_TIMESTAMP_COLUMNS = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)


def date_consistency(orders: DataFrame, long_transit_days: int = 30) -> DataFrame:
    """Return a single row of date consistency metrics.

    The first two cover orders with all STAGE_TIMESTAMP_COLUMNS populated. The rest cover delivered orders.
    """
    out_of_sequence = {
        later: F.col(later) < F.col(earlier)
        for earlier, later in pairwise(STAGE_TIMESTAMP_COLUMNS)
    }
    has_all_timestamps = all_of(map(F.isnotnull, STAGE_TIMESTAMP_COLUMNS))
    is_delivered = has_status("delivered")
    transit_days = elapsed_whole_days(PURCHASED_AT, DELIVERED_AT)
    metrics = orders.agg(
        *alias_columns(
            date_order_violations=F.count_if(
                has_all_timestamps & any_of(out_of_sequence.values())
            ),
            carrier_after_delivery=F.count_if(
                has_all_timestamps & out_of_sequence[DELIVERED_AT]
            ),
            total_delivered_orders=F.count_if(is_delivered),
            delivered_without_date=F.count_if(is_delivered & F.isnull(DELIVERED_AT)),
            late_deliveries=F.count_if(is_delivered & is_late()),
            long_transit_times=F.count_if(
                is_delivered & (transit_days > long_transit_days)
            ),
            timestamp_logic_errors=F.count_if(
                is_delivered & out_of_sequence[SHIPPED_AT]
            ),
            delivery_sequence_issues=F.count_if(
                is_delivered & out_of_sequence[DELIVERED_AT]
            ),
            missing_critical_data=F.count_if(
                is_delivered & (~has_all_timestamps | F.isnull(ESTIMATED_DELIVERY_AT))
            ),
            longest_transit_time=F.zeroifnull(
                F.max(F.when(is_delivered, transit_days))
            ).cast("bigint"),
        )
    )
    pct_columns = {
        "late_pct": "late_deliveries",
        "long_transit_pct": "long_transit_times",
        "logic_error_pct": "timestamp_logic_errors",
    }
    return metrics.withColumns(
        {
            name: percent_half_even(count_column, "total_delivered_orders")
            for name, count_column in pct_columns.items()
        }
    )


def missing_by_group(
    df: DataFrame,
    columns: Sequence[str],
    group_column: str,
    size_column: str = "group_rows",
) -> DataFrame:
    """Count nulls per column and non-null `group_column` value, along with the group size. Zero counts are omitted."""
    null_count_exprs = (F.count_if(F.isnull(name)).alias(name) for name in columns)
    return (
        df.where(F.isnotnull(group_column))
        .groupBy(group_column)
        .agg(F.count("*").alias(size_column), *null_count_exprs)
        .unpivot(
            [group_column, size_column], list(columns), "column_name", "missing_count"
        )
        .where(F.col("missing_count") > 0)
        .select(group_column, "column_name", "missing_count", size_column)
    )
