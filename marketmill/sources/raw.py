"""Readers for the raw marketplace tables that every job takes as input."""

import hashlib
import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.functions.columns import alias_columns
from marketmill.runtime import checkpoint, literal_table, run_concurrently
from marketmill.sources import files
from marketmill.sources.csv_files import UNPARSABLE, parsing_report, read_csv_table
from marketmill.sources.csv_records import FILES_SCHEMA, CsvFiles, read_folder
from marketmill.sources.schemas import (
    CSV_RECORDS_SCHEMA,
    RAW_SCHEMAS,
    conform_to_schema,
    resolve_columns,
)
from marketmill.sources.store import Store

logger = logging.getLogger(__name__)

# File name patterns of a marketplace's bulk CSV export, used as a fallback when no file is named after the table.
EXPORT_FILE_PATTERNS = {
    "shop_orders": "*orders_dataset.csv",
    "order_items": "*order_items_dataset.csv",
    "order_payments": "*order_payments_dataset.csv",
    "order_reviews": "*order_reviews_dataset.csv",
    "shop_customers": "*customers_dataset.csv",
    "sellers": "*sellers_dataset.csv",
    "products": "*products_dataset.csv",
    "geolocation": "*geolocation_dataset.csv",
    "category_translation": "*category_name_translation.csv",
}

SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


class ShopTables(Mapping[str, DataFrame]):
    """Marketplace tables keyed by raw table name, independent of the data source."""

    def only(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}

    def columns(
        self, columns_by_table: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Select the given columns from each requested table."""
        return {
            name: self[name].select(*columns)
            for name, columns in columns_by_table.items()
        }

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self["shop_customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def geolocation(self) -> DataFrame:
        return self["geolocation"]

    @property
    def translation(self) -> DataFrame:
        return self["category_translation"]


class RawTables(ShopTables):
    """The nine raw tables keyed by name, each loaded lazily and conformed to its declared schema.

    A table is `<name>.parquet` or `<name>` in Parquet, or `<name>.csv` with a header; each may be a file or a
    folder of files. CSV is parsed once and staged as Parquet, because most jobs scan a table several times.
    Unparsable values are logged and counted in `parsing_reports`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.parsing_reports: list[DataFrame] = []
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = RAW_SCHEMAS[name]
            path = self._parquet_path(name)
            self._tables[name] = (
                self._read_parquet(path, schema) if path else self._read_csv(name)
            )
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_SCHEMAS)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables concurrently."""
        return run_concurrently(
            self.spark, {name: partial(self.__getitem__, name) for name in self}
        )

    def fingerprint(self, *names: str) -> str | None:
        """Return a short hash of the file metadata of the given tables (default: all), or None if none exist."""
        signatures = []
        for name in names or self:
            paths = (
                [path]
                if (path := self._parquet_path(name))
                else sorted(self._csv_sizes(name))
            )
            signatures += [files.path_fingerprint(self.spark, path) for path in paths]
        return (
            hashlib.sha256("\n".join(signatures).encode()).hexdigest()[:16]
            if signatures
            else None
        )

    def deliveries(self, csv_folder: str | None = None) -> CsvFiles:
        """Read unparsed CSV records from `csv_folder` if given, otherwise from the `csv_records` table.

        A higher `arrival` means a later delivery. Files are ordered by name, and table records by ID.
        """
        if csv_folder:
            records_df, file_status_df = read_folder(self.spark, csv_folder)
        elif path := self._parquet_path("csv_records"):
            records_df = self._read_parquet(path, CSV_RECORDS_SCHEMA)
            file_status_df = literal_table(self.spark, [], FILES_SCHEMA)
        else:
            raise FileNotFoundError(
                f"no table csv_records in {self.folder}, and no folder of CSV files given"
            )
        delivery = F.col("file_path") if csv_folder else F.lit("")
        return CsvFiles(
            records_df.withColumn(
                "arrival", F.struct(*alias_columns(delivery=delivery), "record_id")
            ),
            file_status_df,
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving Parquet files as a stream."""
        if (path := self._parquet_path(name)) is None:
            raise FileNotFoundError(f"no Parquet table {name} in {self.folder}")
        reader = self.spark.readStream.schema(
            self._stored_schema(path, RAW_SCHEMAS[name])
        )
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only as a glob pattern.
        pattern = files.join(
            files.escape_glob(self.folder), "{" + path.rpartition("/")[2] + "}"
        )
        return _apply_declared_schema(reader.parquet(pattern), RAW_SCHEMAS[name])

    def _parquet_path(self, name: str) -> str | None:
        paths = (files.join(self.folder, entry) for entry in (f"{name}.parquet", name))
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _stored_schema(self, path: str, declared_schema: StructType) -> StructType:
        """Prefer the footer schema, since the declared one would silently read missing or renamed columns as null."""
        try:
            return _footer_schema(self.spark, path, files.modified_at(self.spark, path))
        except AnalysisException as error:
            if error.getCondition() == SCHEMA_INFERENCE_ERROR:
                return declared_schema
            raise

    def _read_parquet(self, path: str, schema: StructType) -> DataFrame:
        return _apply_declared_schema(
            self.spark.read.schema(self._stored_schema(path, schema)).parquet(path),
            schema,
        )

    def _csv_sizes(self, name: str) -> dict[str, int]:
        for pattern in (f"{name}.csv", EXPORT_FILE_PATTERNS[name]):
            if file_sizes := files.sizes(
                self.spark, self.folder, pattern, f"{pattern}/[^._]*"
            ):
                return file_sizes
        return {}

    def _read_csv(self, name: str) -> DataFrame:
        if not (file_sizes := self._csv_sizes(name)):
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        staged_df = Store(self.spark).write(
            name, read_csv_table(self.spark, file_sizes, RAW_SCHEMAS[name])
        )
        report_df = checkpoint(
            parsing_report(staged_df).select(F.lit(name).alias("dataset"), "*")
        )
        for row in report_df.where("unparsable_count > 0").collect():
            logger.warning(
                "%s.%s: %d values are unparsable, so null",
                name,
                row.column_name,
                row.unparsable_count,
            )
        self.parsing_reports.append(report_df)
        return staged_df.drop(UNPARSABLE)


def _apply_declared_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return conform_to_schema(resolve_columns(df, schema.names), schema)


@lru_cache(maxsize=256)
def _footer_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Read the Parquet footer schema. This triggers a Spark job, so the result is cached until `modified` changes."""
    return spark.read.parquet(path).schema
