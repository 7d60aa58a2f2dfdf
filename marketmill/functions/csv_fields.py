"""Split CSV records into fields and cast them to their target types.

`from_csv` pads or truncates a record to fit the schema, so it cannot report the actual field count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from marketmill.functions.columns import ColumnOrName, as_column

# Strings that represent null in exported files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Additional formats written by spreadsheets and DataFrame libraries.
WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
INFINITY_PATTERN = r"\A(?i)[+-]?inf(?:inity)?\z"
ISO_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?)?\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'\G("{_QUOTED_TEXT}"|[^,]*+),'
_UNCLOSED_QUOTE_AT_END = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_TEXT_AFTER_CLOSING_QUOTE = rf'\A{_QUOTED_TEXT}"(?!,|\r?\z)'


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields. A quote that is not closed before a comma is treated as literal text."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)),
        unquote,
    )
    return F.when(as_column(record).contains('"'), fields).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return as_column(line).contains('"') & as_column(line).rlike(_UNCLOSED_QUOTE_AT_END)


def closes_quote_mid_field(line: ColumnOrName) -> Column:
    """Check whether a line that starts inside quotes closes them mid-field, e.g. after a stray opening quote."""
    return as_column(line).contains('"') & as_column(line).rlike(
        _TEXT_AFTER_CLOSING_QUOTE
    )


def is_missing(field: Column) -> Column:
    return F.array_contains(F.expr(f"array{MISSING_TOKENS}"), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type` without trimming it. Missing or malformed values become null."""
    match data_type:
        case StringType():
            return F.when(~is_missing(field), field)
        case IntegralType():
            is_valid = field.rlike(INTEGER_PATTERN)
        case DecimalType():
            is_valid = field.rlike(
                rf"\A[+-]?[0-9]++(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}})?\z"
            )
        case NumericType():
            is_valid = field.rlike(NUMBER_PATTERN)
        case TimestampNTZType():
            is_valid = field.rlike(TIME_PATTERN)
        case _:
            is_valid = ~is_missing(field)
    return F.when(is_valid, field.try_cast(data_type))


def parse_exported_field(field: Column, data_type: DataType) -> Column:
    """Parse like `parse_field`, but also accept padded values, integers such as 4.0, dates and ISO timestamps."""
    trimmed = F.trim(field)
    match data_type:
        case IntegralType():
            return F.when(
                trimmed.rlike(WHOLE_NUMBER_PATTERN),
                F.substring_index(trimmed, ".", 1).try_cast(data_type),
            )
        case NumericType():
            is_valid = trimmed.rlike(NUMBER_PATTERN) | trimmed.rlike(INFINITY_PATTERN)
        case TimestampNTZType():
            is_valid = trimmed.rlike(ISO_TIME_PATTERN)
        case _:
            return parse_field(field, data_type)
    return F.when(is_valid, trimmed.try_cast(data_type))


def parse_fields(fields: ColumnOrName, schema: StructType) -> list[Column]:
    """Parse an array of fields into typed columns, matching them to the schema by position."""
    return [
        parse_field(F.get(fields, index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
