"""Schema definitions for the raw and warehouse tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketmill.functions.columns import quoted

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(10, 2)


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ORDER_COLUMNS = dict(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIME,
    order_approved_at=TIME,
    order_delivered_carrier_date=TIME,
    order_delivered_customer_date=TIME,
    order_estimated_delivery_date=TIME,
)
_ITEM_COLUMNS = dict(
    order_id=TEXT,
    order_item_id=INT,
    product_id=TEXT,
    seller_id=TEXT,
    shipping_limit_date=TIME,
    price=AMOUNT,
    freight_value=AMOUNT,
)
_PAYMENT_COLUMNS = dict(
    order_id=TEXT,
    payment_sequential=INT,
    payment_type=TEXT,
    payment_installments=INT,
    payment_value=AMOUNT,
)
_REVIEW_COLUMNS = dict(
    review_id=TEXT,
    order_id=TEXT,
    review_score=INT,
    review_comment_title=TEXT,
    review_comment_message=TEXT,
    review_creation_date=TIME,
    review_answer_timestamp=TIME,
)
_AREA_COLUMNS = dict(
    avg_latitude=DecimalType(9, 6),
    avg_longitude=DecimalType(9, 6),
    geo_coordinate_samples=BIGINT,
    geo_data_quality=TEXT,
    lat_spread_km=DecimalType(9, 2),
    lon_spread_km=DecimalType(9, 2),
)

RAW_SCHEMAS = {
    "shop_orders": _schema(**_ORDER_COLUMNS),
    "order_items": _schema(**_ITEM_COLUMNS),
    "order_payments": _schema(**_PAYMENT_COLUMNS),
    "order_reviews": _schema(**_REVIEW_COLUMNS),
    "shop_customers": _schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=BIGINT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "sellers": _schema(
        seller_id=TEXT,
        seller_zip_code_prefix=BIGINT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    # The "lenght" misspelling matches the source exports.
    "products": _schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=DOUBLE,
        product_description_lenght=DOUBLE,
        product_photos_qty=DOUBLE,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=BIGINT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "category_translation": _schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

# Incremental file deliveries, one unparsed CSV record per row. A higher record_id means a later delivery.
CSV_RECORDS_SCHEMA = _schema(
    record_id=BIGINT, file_path=TEXT, record_no=INT, record_text=TEXT
)

# Accepted aliases for raw columns, in order of preference.
COLUMN_ALIASES = {
    "geolocation_zip_code_prefix": ("zip_code_prefix", "customer_zip_code_prefix"),
    "geolocation_lat": ("lat", "latitude"),
    "geolocation_lng": ("lng", "longitude", "geolocation_long"),
    "geolocation_city": ("city", "customer_city"),
    "geolocation_state": ("state", "customer_state"),
    "product_name_lenght": ("product_name_length",),
    "product_description_lenght": ("product_description_length",),
}

# Maximum length in characters of warehouse string columns, keyed by column name suffix.
MAX_TEXT_LENGTHS = {
    "_id": 50,
    "_city": 100,
    "_city_name": 100,
    "_category_name": 100,
    "_category_name_english": 100,
    "_data_quality": 50,
    "order_status": 20,
    "payment_type": 20,
    "_state": 2,
}

SCORE_RANGE = (1, 5)

# Column name suffixes for free text, and for integers that are categorical or ordinal rather than measures.
FREE_TEXT_SUFFIXES = ("_title", "_message", "_comment", "_description")
CODE_SUFFIXES = ("_zip_code_prefix", "_score", "_sequential", "_installments")


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table definition: its raw source table, schema and constraints."""

    raw_name: str
    schema: StructType
    primary_key: tuple[str, ...]
    score_ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)


WAREHOUSE_TABLES = {
    "customers": WarehouseTable(
        "shop_customers",
        _schema(
            customer_id=TEXT,
            customer_unique_id=TEXT,
            customer_zip_code_prefix=BIGINT,
            original_city_name=TEXT,
            standardized_city_name=TEXT,
            customer_state=TEXT,
            city_name_standardized=BOOLEAN,
            **_AREA_COLUMNS,
        ),
        primary_key=("customer_id",),
    ),
    "sellers": WarehouseTable(
        "sellers",
        _schema(
            seller_id=TEXT,
            seller_zip_code_prefix=BIGINT,
            original_city_name=TEXT,
            standardized_city_name=TEXT,
            seller_state=TEXT,
            was_standardized=BOOLEAN,
            anomaly_numeric_city=BOOLEAN,
            anomaly_contains_slashes=BOOLEAN,
            anomaly_contains_commas=BOOLEAN,
            anomaly_contains_brasil=BOOLEAN,
            anomaly_too_short=BOOLEAN,
            **_AREA_COLUMNS,
        ),
        primary_key=("seller_id",),
    ),
    "products": WarehouseTable(
        "products",
        _schema(
            product_id=TEXT,
            product_category_name=TEXT,
            product_category_name_english=TEXT,
            product_name_length=INT,
            product_description_length=INT,
            product_photos_qty=INT,
            product_weight_g=INT,
            product_length_cm=INT,
            product_height_cm=INT,
            product_width_cm=INT,
        ),
        primary_key=("product_id",),
    ),
    "orders": WarehouseTable(
        "shop_orders",
        _schema(
            **_ORDER_COLUMNS,
            is_gift_order=BOOLEAN,
            gift_reason=TEXT,
            has_fragmented_vouchers=BOOLEAN,
        ),
        primary_key=("order_id",),
    ),
    "order_items": WarehouseTable(
        "order_items",
        _schema(**_ITEM_COLUMNS, icms_value=AMOUNT, is_gift_item=BOOLEAN),
        primary_key=("order_id", "order_item_id"),
    ),
    "payments": WarehouseTable(
        "order_payments",
        _schema(
            **_PAYMENT_COLUMNS,
            is_free_voucher=BOOLEAN,
            anomaly_zero_amount=BOOLEAN,
            anomaly_zero_installments=BOOLEAN,
        ),
        primary_key=(),
    ),
    "reviews": WarehouseTable(
        "order_reviews",
        _schema(**_REVIEW_COLUMNS),
        primary_key=("review_id",),
        score_ranges={"review_score": SCORE_RANGE},
    ),
}


class MissingColumnsError(ValueError):
    """Raised when required columns are not found by name or alias."""


def max_text_lengths(schema: StructType) -> dict[str, int]:
    """Return the maximum length of each string column that has a limit."""
    return {
        column.name: limit
        for column in schema
        for suffix, limit in MAX_TEXT_LENGTHS.items()
        if column.dataType == TEXT and column.name.endswith(suffix)
    }


def resolve_columns(
    df: DataFrame,
    required: Iterable[str],
    aliases: Mapping[str, Sequence[str]] = COLUMN_ALIASES,
) -> DataFrame:
    """Rename aliased columns to their canonical names, raising if a required column is missing."""
    source_columns = set(df.columns)
    resolved_aliases = {
        name: next(
            (alias for alias in aliases.get(name, ()) if alias in source_columns), None
        )
        for name in required
        if name not in source_columns
    }
    if missing_columns := [
        name for name, alias in resolved_aliases.items() if alias is None
    ]:
        raise MissingColumnsError(
            f"missing columns {missing_columns}; the table has {df.columns}"
        )
    return (
        df.withColumnsRenamed({alias: name for name, alias in resolved_aliases.items()})
        if resolved_aliases
        else df
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a schema by name and cast them.

    Fractional values cast to integers are rounded half away from zero. Missing columns and values that cannot
    be cast become null.
    """
    source_types = {column.name: column.dataType for column in df.schema}
    if list(source_types.items()) == [
        (column.name, column.dataType) for column in schema
    ]:
        return df

    def build_cast_expr(column: StructField) -> str:
        expr = quoted(column.name) if column.name in source_types else "NULL"
        if isinstance(source_types.get(column.name), FractionalType) and isinstance(
            column.dataType, IntegralType
        ):
            expr = f"round({expr})"
        return f"try_cast({expr} AS {column.dataType.simpleString()}) AS {quoted(column.name)}"

    return df.selectExpr(*map(build_cast_expr, schema))
