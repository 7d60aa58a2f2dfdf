import csv
from pathlib import Path

import pytest

from marketmill.plans.customers import jobs
from marketmill.sources.store import Store
from tests.comparison import assert_same_rows
from tests.tables import order, make_payments, make_customers


@pytest.fixture
def spenders(source):
    """Return a factory that writes raw tables with one order per customer, paid with the given amount."""

    def write_source(**amounts):
        return source(
            shop_customers=make_customers(*amounts),
            shop_orders=[order(name, customer=name) for name in amounts],
            order_payments=[
                payment
                for name, amount in amounts.items()
                for payment in make_payments(name, amount)
            ],
        )

    return write_source


def read_exported_records(output, name):
    """Read the records of a CSV export, with part files sorted by name."""
    part_files = sorted(Path(output, f"{name}.csv").glob("*.csv"))
    return [
        record
        for path in part_files
        for record in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def test_payment_rank_skips_ranks_after_ties_and_exports_in_order(
    spark, spenders, output
):
    jobs.customer_payment_rank(spark, spenders(z=1), output)
    jobs.customer_payment_rank(
        spark, spenders(a=10, b=50, c=None, d=50, e=None), output
    )
    assert [
        tuple(record.values())
        for record in read_exported_records(output, "customer_payment_rank")
    ] == [
        ("b", "50.00", "1"),
        ("d", "50.00", "1"),
        ("a", "10.00", "3"),
        ("c", "", "4"),
        ("e", "", "4"),
    ]
    assert_same_rows(
        Store(spark, output).read("customer_payment_rank_report"), [(5, 110, 110 / 3)]
    )


def test_order_details_have_one_row_per_payment_type(spark, source, output):
    payments = make_payments("o", 50, 30, payment_type="credit_card") + make_payments(
        "o", 20, payment_type="voucher"
    )
    folder = source(
        shop_customers=make_customers("a"),
        shop_orders=[order("o")],
        order_payments=payments,
    )
    details = jobs.order_payment_details(spark, folder, output)
    assert_same_rows(
        details, [("a", "o", "credit_card", 80, 50.0), ("a", "o", "voucher", 20, 50.0)]
    )
    assert [
        row["payment_type"]
        for row in read_exported_records(output, "order_payment_details")
    ] == ["credit_card", "voucher"]
    assert_same_rows(
        Store(spark, output).read("order_payment_details_report"), [(2, 100, 50.0)]
    )


def test_order_intervals_count_full_24_hour_periods_per_unique_customer(
    spark, source, output
):
    # Daylight saving time starts on 12 March in the session time zone.
    timestamps = {
        "4": "2023-03-10 23:00",
        "3": "2023-03-11 12:00",
        "2": "2023-03-12 12:00",
        "1": None,
    }
    folder = source(
        shop_customers=[
            dict(customer_id=key, customer_unique_id="a") for key in timestamps
        ],
        shop_orders=[
            order(key, timestamp, customer=key) for key, timestamp in timestamps.items()
        ],
    )
    jobs.customer_order_intervals(spark, folder, output)
    intervals = [
        (row["order_id"], row["days_between_orders"])
        for row in read_exported_records(output, "customer_order_intervals")
    ]
    assert intervals == [("4", ""), ("3", "0"), ("2", "1"), ("1", "")]
    report = Store(spark, output).read("customer_order_intervals_report")
    assert_same_rows(report, [(4, 1, 1, 0.5, 0.5, 50.0, "a", 4)])
    bands = jobs.interval_bands(spark, folder, output)
    assert_same_rows(
        bands, [("same_day", 1, 1), ("very_short", 2, 1), ("very_long", 0, 0)]
    )
    assert_same_rows(
        Store(spark, output).read("zero_gap_orders").select("order_id"), [("3",)]
    )


@pytest.mark.parametrize(
    ("amounts", "within"),
    [
        (dict(a=50, b=30, c=20), ["a", "b"]),
        (dict(a=90, b=10), []),
        (dict(a=5, b=-5), []),
        (dict(a=-1, b=-9), ["a"]),
    ],
)
def test_pareto_excludes_customer_crossing_80_percent_threshold(
    spark, spenders, output, amounts, within
):
    pareto_df = jobs.spend_pareto(spark, spenders(**amounts), output)
    assert (
        sorted(row.customer_unique_id for row in pareto_df.collect() if row.within_80)
        == within
    )
    assert Store(spark, output).read(
        "spend_pareto_report"
    ).first().customers_within == len(within)


def test_tied_customers_share_a_decile(spark, spenders):
    deciles = jobs.rank_decile_stats(spark, spenders(a=9, b=5, c=5, d=5, e=5, f=1))
    assert_same_rows(
        deciles.select("rank_decile", "customer_count", "median"),
        [(0, 1, 9.0), (1, 4, 5.0), (9, 1, 1.0)],
    )


def test_zero_payers_are_listed(spark, spenders, output):
    assert (
        jobs.payment_overview(spark, spenders(a=0, b=None, c=3), output)
        .first()
        .zero_payers
        == 1
    )
    assert_same_rows(Store(spark, output).read("zero_payers"), [("a", 0)])
