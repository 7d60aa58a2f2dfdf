"""Read external CSV tables, and write and read back CSV exports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketmill.functions.columns import as_column, alias_columns
from marketmill.functions.csv_fields import is_missing, parse_exported_field
from marketmill.sources.csv_records import EMPTY, LOADED, read_files, parse_with_header
from marketmill.sources.schemas import resolve_columns

# UTF-8 with a header; quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Spark's CSV reader cannot split a multiline file across tasks, so keep exported files small.
ROWS_PER_FILE = 1_000_000

# Struct column holding the raw text of each value in the row that failed type conversion.
UNPARSABLE = "_unparsable"

# Control totals measure timestamps in seconds since this epoch, which keeps fractional seconds within double precision.
CONTROL_EPOCH = "2022-01-01"


def read_csv_table(
    spark: SparkSession, sizes: Mapping[str, int], schema: StructType
) -> DataFrame:
    """Read one table from the files in `sizes` (path to byte count), matching `schema` columns by header name.

    Tokens such as NA become null. Values that fail type conversion also become null, with their raw text kept in
    UNPARSABLE. A corrupt file or a record with the wrong field count fails the job; use `csv_records.read_folder`
    and `parse_records` to skip or quarantine such input instead.
    """
    records, outcomes, headers = read_files(spark, sizes)
    if invalid_file := outcomes.where(~F.col("outcome").isin(LOADED, EMPTY)).first():
        raise ValueError(
            f"malformed file {invalid_file.file_path}: {invalid_file.outcome}"
        )
    raw_df = resolve_columns(parse_with_header(records, headers), schema.names)
    parsed_values = {
        field.name: parse_exported_field(as_column(field.name), field.dataType)
        for field in schema
    }
    typed_df = raw_df.select(
        *alias_columns(**parsed_values),
        F.struct(*map(as_column, parsed_values)).alias(UNPARSABLE),
    )
    raw_values = {name: F.col(UNPARSABLE)[name] for name in parsed_values}
    unparsable_values = {
        name: F.when(as_column(name).isNull() & ~is_missing(field), field)
        for name, field in raw_values.items()
    }
    return typed_df.withColumn(
        UNPARSABLE, F.struct(*alias_columns(**unparsable_values))
    )


def parsing_report(table: DataFrame) -> DataFrame:
    """Return parsed, missing and unparsable counts and a control total for each column of a `read_csv_table` result.

    The control total sums numeric values, string lengths, or timestamps as seconds since CONTROL_EPOCH.
    """

    def build_column_metrics(field: StructField) -> Column:
        value = measure = as_column(field.name)
        if isinstance(field.dataType, StringType):
            measure = F.length(value)
        elif isinstance(field.dataType, TimestampNTZType):
            # `timestamp_diff` would use the session time zone and shift timestamps that fall in a DST gap.
            measure = (value - F.lit(CONTROL_EPOCH).cast(field.dataType)).cast(
                "decimal(20,6)"
            )
        unparsable_count = F.count(F.col(UNPARSABLE)[field.name])
        return F.struct(
            *alias_columns(
                column_name=F.lit(field.name),
                value_count=F.count(value),
                missing_count=F.count("*") - F.count(value) - unparsable_count,
                unparsable_count=unparsable_count,
                control_total=F.zeroifnull(F.sum(measure.cast("double"))),
            )
        )

    metrics = F.array(*map(build_column_metrics, table.drop(UNPARSABLE).schema))
    return table.agg(metrics.alias("columns")).select(F.inline("columns"))


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files, each with a header.

    Nulls and empty strings are both written as empty fields. Arrays, maps and structs are serialised as JSON.
    """
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    flat_df = df.withColumns(
        {name: F.to_json(as_column(name)) for name in nested_columns}
    )
    flat_df.write.options(
        **CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, mode=mode)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_csv_table`. Only empty fields become null; other text is preserved exactly."""
    # An explicit line separator stops the reader from normalising carriage returns inside fields.
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST")
        .csv(path)
    )
