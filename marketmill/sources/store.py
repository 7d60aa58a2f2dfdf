"""Read and write named tables in a job's output folder."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmill.runtime import run_concurrently, create_scratch_dir
from marketmill.sources import files
from marketmill.sources.csv_files import write_csv_table

logger = logging.getLogger(__name__)

# Snappy, Spark's default, only compresses repeated sequences, so it does not shrink columns of random IDs.
COMPRESSION = "zstd"


class Store:
    """Table storage with one subfolder per table. Writing a table overwrites only that table.

    If no folder is given, tables are written to a scratch directory that lasts for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else create_scratch_dir(spark)

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def section(self, name: str) -> "Store":
        """Return a store rooted at the given subfolder."""
        return Store(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(
            self._target(name, df),
            mode="overwrite",
            partitionBy=partition_by,
            compression=COMPRESSION,
        )
        return self.read(name, df.schema)

    def add(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Idempotently append rows whose key is not yet in the table, and return the full table."""
        table_exists = files.exists(self.spark, self.path(name))
        new_df = (
            df.join(self.read(name, df.schema), key, "left_anti").select(*df.columns)
            if table_exists
            else df
        )
        new_df.write.parquet(self.path(name), mode="append", compression=COMPRESSION)
        return self.read(name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames backed by the written files.

        Tables passed as callables are also built concurrently, which helps when building them
        triggers Spark jobs.
        """

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def write_with_report(
        self,
        name: str,
        df: DataFrame,
        build_report: Callable[[DataFrame], DataFrame],
        export: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write a table, its single-row `<name>_report` and, optionally, a CSV of `export` applied to the table."""
        stored_df = self.write(name, df)
        tasks = {
            "report": lambda: self.write(f"{name}_report", build_report(stored_df))
        }
        if export:
            tasks["export"] = lambda: self.export(name, export(stored_df))
        report_df = run_concurrently(self.spark, tasks)["report"]
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%s: %s",
                name,
                ", ".join(
                    f"{key}={value}"
                    for key, value in report_df.first().asDict().items()
                ),
            )
        return stored_df

    def export(self, name: str, df: DataFrame) -> str:
        """Export to the folder `<name>.csv` and return its path. Sort order is preserved across files."""
        path = self._target(f"{name}.csv", df)
        write_csv_table(df, path, mode="overwrite")
        return path

    def _target(self, name: str, df: DataFrame) -> str:
        """Return the output path, raising if `df` reads from it, since Spark clears it before computing new rows."""
        path = self.path(name)
        if files.exists(self.spark, path):
            target = urlsplit(files.as_uri(self.spark, path))
            for source in map(urlsplit, df.inputFiles()):
                if source.netloc == target.netloc and f"{source.path}/".startswith(
                    f"{target.path}/"
                ):
                    raise ValueError(
                        f"{path} is an input of this job; choose another output folder"
                    )
        return path
