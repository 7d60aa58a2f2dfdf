"""Shared DataFrame helpers for corpus operators: materializing intermediate tables and avoiding column collisions."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators.joins import MAX_BROADCAST_ROWS, lookup
from marketmill.runtime import create_scratch_dir
from marketmill.sources import files

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups bound a writer's memory and let readers split the files.
ROW_GROUP_BYTES = 16 << 20

# Maximum Bloom filter size in 64-bit words. With 40 million keys it still rejects most non-matching rows.
FILTER_WORDS = 1 << 20


def _write_and_read(df: DataFrame, scratch_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = files.join(scratch_dir, "table")
    # The upstream shuffle files are no longer needed once the table is written.
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared scratch storage. It survives executor loss and is kept until the application ends."""
    return _write_and_read(df, create_scratch_dir(df.sparkSession))


class Workspace:
    """Context manager that materializes tables like `store` and deletes their scratch directories on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            file_system, path = files.resolve_hadoop_path(self._spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

    def store(self, df: DataFrame) -> DataFrame:
        self._folders.append(create_scratch_dir(self._spark))
        return _write_and_read(df, self._folders[-1])


def join_stored_table(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a materialized table of a few fixed-width columns, counting its rows to decide whether to broadcast."""
    return lookup(df, table, on, how, broadcast=table.count() <= MAX_BROADCAST_ROWS)


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` value appears in `keys_df`, plus some false positives, without shuffling `df`.

    Each key sets one bit in a fixed-size Bloom filter. Only the filter's non-zero words are broadcast.
    """
    key_hash = F.xxhash64(column)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    filter_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    is_set = (word_index == F.col("filter_word")) & (
        bit_mask.bitwiseAND(F.col("filter_bits")) != 0
    )
    return df.join(F.broadcast(filter_df), is_set, "left_semi")


def doc_id(column: str = "doc_id") -> Column:
    return F.col(column).cast("long").alias("doc_id")


def text_digest(column: str = "text") -> Column:
    """Return the 16-byte MD5 digest of a text column, treating null as an empty string."""
    return F.unhex(F.md5(F.coalesce(column, F.lit("")))).alias("digest")


def pack_row(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest all existing columns in a `row` struct so that `columns` can be added without name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_row(packed_df: DataFrame, *result_columns: Column | str) -> DataFrame:
    """Restore the columns nested by `pack_row` and append `result_columns`, replacing any of the same name."""
    result_names = {name.lower() for name in packed_df.select(*result_columns).columns}
    retained_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in retained_names), *result_columns
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    return unpack_row(pack_row(df, struct.alias("result")), "result.*")
