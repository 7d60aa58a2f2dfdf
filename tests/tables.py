"""Build small raw tables for tests. All data is synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from marketmill.sources.schemas import AMOUNT, CSV_RECORDS_SCHEMA, RAW_SCHEMAS, TIME

SCHEMAS = {**RAW_SCHEMAS, "csv_records": CSV_RECORDS_SCHEMA}

# Synthetic test values, including intentionally malformed text.
CITIES = (
    *(
        "alfa",
        "Alfa",
        "álfa",
        "álfa",
        "beta",
        "gama",
        "delta",
        "\U0001f3d9",
        "ａ",
        "",
        None,
        "x" * 101,
    ),
    *(
        "12345",
        " 123\t",
        "١٢٣",
        "\xa0ab ",
        "alfa / aa",
        "alfa, b/c",
        "alfa\\aa",
        " beta , BRASIL",
        "a  b",
    ),
)
COMMENTS = (
    *(
        None,
        None,
        None,
        "",
        " ",
        "no comment",
        "N/A",
        "good",
        "a, b",
        'said "no"',
        '"',
        "#1",
        "back\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "ends\r",
        "\n\n",
        " padded ",
        "\U0001f600 \xa0ok",
        "word " * 3000,
    ),
)
STATUSES = (
    *["delivered"] * 8,
    "shipped",
    "shipped",
    "approved",
    "canceled",
    "created",
    "Delivered",
    "s" * 21,
    None,
)
PAYMENT_TYPES = (
    *["credit_card"] * 4,
    "boleto",
    "voucher",
    "not_defined",
    "Credit_Card",
    "",
    "t" * 21,
    None,
)
CATEGORIES = (
    "bebes",
    "BEBES",
    " bebes",
    "audio",
    "casa",
    "jardim",
    "unknown",
    "c" * 101,
    None,
)
STATES = ("AA", "AA", "AA", "BB", "aa", "AA ", "CC", "DD", "EE", None)
PRICES = (
    None,
    "0.00",
    "0.01",
    "10.00",
    "10.00",
    "10.01",
    "33.33",
    "100.10",
    "300.30",
    "-5.00",
    "99999999.99",
)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted columns are null; amounts and timestamps may be strings."""
    parsers = {
        AMOUNT: lambda value: Decimal(str(value)),
        TIME: lambda value: datetime.fromisoformat(str(value)),
    }
    schema = SCHEMAS[name]

    def cast_value(column: str, value: object) -> object:
        parser = parsers.get(schema[column].dataType)
        return parser(value) if parser and value is not None else value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def order(
    order_id: str,
    purchased_at: object = None,
    customer: str = "a",
    status: str = "delivered",
) -> dict:
    return dict(
        order_id=order_id,
        order_purchase_timestamp=purchased_at,
        customer_id=customer,
        order_status=status,
    )


def make_items(order_id: str, *prices: object) -> list[dict]:
    return [
        dict(order_id=order_id, order_item_id=n, price=price, freight_value=0)
        for n, price in enumerate(prices, 1)
    ]


def make_payments(order_id: str, *values: object, **columns: object) -> list[dict]:
    return [
        dict(order_id=order_id, payment_sequential=n, payment_value=v, **columns)
        for n, v in enumerate(values, 1)
    ]


def make_customers(*customer_ids: str) -> list[dict]:
    """Build one customer record per ID, using it as both `customer_id` and `customer_unique_id`."""
    return [
        dict(customer_id=customer_id, customer_unique_id=customer_id)
        for customer_id in customer_ids
    ]
