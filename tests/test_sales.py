from datetime import date
from decimal import Decimal

from marketmill.operators import segments
from marketmill.operators.orders import filter_valid_sales, with_revenue
from marketmill.plans.sales import jobs
from marketmill.sources.raw import RawTables
from tests.comparison import assert_same_rows
from tests.tables import make_items, order, make_customers


def test_missing_month_shifts_only_row_based_yoy_comparison(spark, source):
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(14) if n != 5]
    source_dir = source(
        shop_orders=[order(str(month), month) for month in months],
        order_items=[
            item
            for n, month in enumerate(months)
            for item in make_items(str(month), 800 + n)
        ],
    )
    latest_year = jobs.revenue_yoy(spark, source_dir).where("year = 2021")
    assert_same_rows(
        latest_year.select(
            "month",
            "prev_year_revenue",
            "calendar_prev_revenue",
            "calendar_growth_percent",
        ),
        [(1, None, 800, Decimal("1.38")), (2, 800, 801, Decimal("1.37"))],
    )


def test_daily_revenue_series_returns_earliest_or_latest_days(spark, source):
    days = [date(2023, 1, day) for day in (1, 5, 9)]
    source_dir = source(
        shop_orders=[order(str(day), day) for day in (*days, None)],
        order_items=[item for day in (*days, None) for item in make_items(str(day), 1)],
    )
    assert [
        row.purchase_date for row in jobs.revenue_days(spark, source_dir, n=2).collect()
    ] == days[:2]
    assert [
        row.purchase_date
        for row in jobs.revenue_days(spark, source_dir, n=2, latest=True).collect()
    ] == days[:0:-1]


def test_rfm_frequency_counts_items_unless_count_orders_is_set(spark, source):
    raw = RawTables(
        spark,
        source(
            shop_orders=[order("o", "2024-12-31 23:59")],
            order_items=make_items("o", 1, 2, None),
        ),
    )
    sales = filter_valid_sales(with_revenue(raw.orders, raw.order_items))
    assert_same_rows(segments.rfm_measures(sales, date(2025, 1, 1)), [("a", 1, 3, 3)])
    assert_same_rows(
        segments.rfm_measures(sales, date(2025, 1, 1), count_orders=True),
        [("a", 1, 1, 3)],
    )


def test_retention_can_exceed_100_percent_and_is_null_for_inactive_months(
    spark, source
):
    orders = [
        order("1", "2023-01-10", "a", "canceled"),
        order("2", "2023-03-01", "a"),
        order("3", "2023-01-31", "b"),
        order("4", "2023-03-31", "b"),
        order("5", "2023-03-15", "c"),
    ]
    assert_same_rows(
        jobs.retention_matrix(spark, source(shop_orders=orders)),
        [
            (date(2023, 1, 1), 1, [100.0, None, 200.0]),
            (date(2023, 3, 1), 1, [100.0, None, None]),
        ],
    )


def test_monthly_churn_includes_months_without_orders(spark, source):
    orders = [order(str(month), date(2023, month, 10)) for month in (1, 2, 5)] + [
        order("once", "2023-01-01", "b")
    ]
    churn = jobs.monthly_churn(
        spark, source(shop_orders=orders, shop_customers=make_customers("a", "b"))
    )
    assert [row[1:] for row in churn.orderBy("month").collect()] == [
        (2, 2, 0, 0, 0, None),
        (1, 0, 1, 0, 1, 50.0),
        (0, 0, 0, 0, 1, 100.0),
        (0, 0, 0, 0, 0, None),
        (1, 0, 0, 1, 0, None),
    ]
