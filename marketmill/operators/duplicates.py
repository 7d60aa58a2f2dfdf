"""Detect and remove duplicate rows and duplicate keys.

Everything here uses aggregates rather than windows, so duplicates are combined map-side and a key with
billions of duplicates shuffles only one row per task. When most rows are unique,
`split_candidate_duplicates` keeps those out of the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, DoubleType, FloatType, StringType

from marketmill.functions.columns import as_column, first_row, quoted

# With a billion distinct keys, about one in a thousand has a fingerprint collision at this length.
FINGERPRINT_BITS = 40

# Duplicate fingerprints are broadcast as a bitmap of at most this many 64-bit words, regardless of their number.
BITMAP_WORDS = 2**20


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than any other number."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    if not float_columns:
        return df
    return df.selectExpr(
        *(
            (
                f"if(isnan({column}), NULL, {column}) AS {column}"
                if name in float_columns
                else column
            )
            for name, column in zip(df.columns, map(quoted, df.columns))
        )
    )


def split_candidate_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and candidates, which include all rows with a duplicate key.

    Only key fingerprints are shuffled. A hash collision just adds a false positive to the candidates, which the
    caller compares in full. `df` is read for the fingerprints and for each output, so checkpoint it if it is
    expensive or nondeterministic.
    """
    hash_columns = [
        as_column(name) for name in key if _is_hash_consistent(df.schema[name].dataType)
    ]
    fingerprint = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), *hash_columns), 64 - FINGERPRINT_BITS
    )
    rows = _normalize_negative_zeros(df, key).withColumn("_fingerprint", fingerprint)
    word_index = F.expr(f"shiftright(_fingerprint, 6) % {BITMAP_WORDS}")
    bit_mask = F.expr("shiftleft(1L, int(_fingerprint % 64))")
    duplicate_fingerprints = (
        rows.groupBy("_fingerprint").count().where(F.col("count") > 1)
    )
    bitmap = duplicate_fingerprints.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    rows = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_unique = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    columns = list(map(quoted, df.columns))
    return rows.where(is_unique).select(*columns), rows.where(~is_unique).select(
        *columns
    )


def _is_hash_consistent(data_type: DataType) -> bool:
    """Return whether equal values always hash equally. Collated strings may not, including inside nested types."""
    return (
        data_type == StringType()
        if isinstance(data_type, StringType)
        else isinstance(data_type, AtomicType)
    )


def _normalize_negative_zeros(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Normalize -0.0 keys to 0.0 by adding zero, so rows that bypass grouping are consistent with grouped rows."""
    float_fields = (
        df.schema[name]
        for name in key
        if isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    )
    return df.withColumns(
        {
            field.name: as_column(field.name) + F.lit(0).cast(field.dataType)
            for field in float_fields
        }
    )


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count. Nulls and NaNs compare as equal."""
    unique_rows, candidates = split_candidate_duplicates(nan_to_null(df), df.columns)
    candidate_counts = candidates.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias(name)
    )
    return unique_rows.select("*", F.lit(1).cast("bigint").alias(name)).union(
        candidate_counts
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    unique_rows, candidates = split_candidate_duplicates(nan_to_null(df), df.columns)
    return unique_rows.union(candidates.distinct())


def get_top_duplicates(df: DataFrame, n: int = 6) -> DataFrame:
    """Return the `n` most duplicated rows with their `copies` count, for manual inspection."""
    return (
        count_copies(df)
        .where(F.col("copies") > 1)
        .orderBy(F.desc("copies"), *map(quoted, df.columns))
        .limit(n)
    )


def keep_first_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` and then the other columns, ascending with nulls last."""
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    unique_rows, candidates = split_candidate_duplicates(df, key)
    first_rows = candidates.groupBy(*key).agg(
        first_row([*order_by, *tiebreakers]).alias("_row")
    )
    return unique_rows.union(
        first_rows.select(*key, "_row.*").select(*map(quoted, df.columns))
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their `copies` count."""
    _, candidates = split_candidate_duplicates(df.select(*key), key)
    return (
        candidates.groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def drop_key_collisions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop every row with a duplicate key, since the correct one is unknown: keys a, a, b leave only b."""
    values = (
        F.first(as_column(name)).alias(name) for name in df.columns if name not in key
    )
    unique_rows = (
        df.groupBy(*key)
        .agg(F.count("*").alias("_copies"), *values)
        .where(F.col("_copies") == 1)
    )
    return unique_rows.select(*map(quoted, df.columns))


def select_rows_to_upsert(
    updates: DataFrame, target: DataFrame, key: str, sequence_by: str
) -> DataFrame:
    """Return the latest update per key by `sequence_by`, unless the target row is at least as recent."""
    row = F.struct(*(name for name in target.columns if name != key))
    latest = (
        updates.groupBy(key)
        .agg(F.max_by(row, sequence_by).alias("_row"))
        .select(key, "_row.*")
    )
    joined = latest.join(
        target.select(key, F.col(sequence_by).alias("_stored")).dropna(), key, "left"
    )
    return joined.where(
        F.isnull("_stored") | (F.col(sequence_by) > F.col("_stored"))
    ).select(*target.columns)
