"""Read potentially malformed CSV files, with file-level validation followed by record-level parsing.

A records DataFrame has the columns `record_id`, `file_path`, `record_no` (0 is the header) and `record_text`.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.functions.columns import alias_columns
from marketmill.functions.csv_fields import (
    closes_quote_mid_field,
    ends_inside_quotes,
    parse_field,
    parse_fields,
    split_fields,
)
from marketmill.operators.joins import is_broadcastable, lookup
from marketmill.runtime import checkpoint, literal_table, shuffle_partitions
from marketmill.sources import files

# File outcomes, in order of precedence. Only loaded files produce records.
NOT_CSV = "not_csv"
EMPTY = "empty"
UNREADABLE = "unreadable"
UNCLOSED_QUOTE = "unclosed_quote"
LOADED = "loaded"

FILES_SCHEMA = "file_path string, byte_count bigint, line_count bigint, outcome string"

# The line reader strips the byte order mark, so a valid file's lines may be this many bytes short of its size.
BOM_LENGTH = 3

# A block is at most 2 ** BLOCK_BITS consecutive lines within one input split of a file.
BLOCK_KEY = ["file_key", "block"]
BLOCK_BITS = 15

# A block's position and initial quote state: the only block columns that need to be joined to its lines.
BLOCK_START_COLUMNS = [*BLOCK_KEY, "file_path", "starts_open", "records_before"]

# Target input size per sort task. The block key and state columns make a short line several times its raw size.
TEXT_BYTES_PER_TASK = 16 * 2**20


class CsvFiles(NamedTuple):
    """The records of the loaded files, and one outcome row (FILES_SCHEMA) for every file."""

    records: DataFrame
    outcomes: DataFrame


def read_folder(
    spark: SparkSession, folder: str, *, keep_blank: bool = False
) -> CsvFiles:
    """Read the files in `folder` and its immediate subdirectories, loading or rejecting each file as a whole.

    Files are identified by `<parent directory>/<file name>`. Record ids are derived only from that identifier and the
    record number, so they are stable across locations, runs and batches.
    """
    sizes = files.sizes(spark, folder, "*", "*/*")
    csv_sizes = {path: size for path, size in sizes.items() if path.endswith(".csv")}
    records, outcomes, _ = read_files(
        spark, csv_sizes, skip_unreadable=True, keep_blank=keep_blank
    )
    non_csv_outcomes = [
        (path, size, None, NOT_CSV)
        for path, size in sizes.items()
        if path not in csv_sizes
    ]
    short_path = F.substring_index("file_path", "/", -2)
    record_no = F.col("record_no")
    record_id = F.shiftrightunsigned(F.xxhash64(short_path), 2) + record_no
    return CsvFiles(
        records.select(
            *alias_columns(
                record_id=record_id,
                file_path=short_path,
                record_no=record_no.cast("int"),
            ),
            "record_text",
        ),
        outcomes.unionByName(
            literal_table(spark, non_csv_outcomes, FILES_SCHEMA)
        ).withColumn("file_path", short_path),
    )


def read_files(
    spark: SparkSession,
    sizes: Mapping[str, int],
    *,
    skip_unreadable: bool = False,
    keep_blank: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate the files in `sizes` and split them into records. Blank lines are records only with `keep_blank`.

    Returns the two DataFrames of `CsvFiles` and the headers' `record_text`, which needs no extra scan of the lines.
    A null header, such as a multiline one, must be looked up in the records instead.

    Files are read as plain lines so that even a single large file is split across tasks. Multiline records are
    assembled only after file validation, so an unclosed quote never collects the rest of a file into one row. A read
    error fails the job unless `skip_unreadable` is set.
    """
    paths = [files.escape_glob(path) for path, size in sizes.items() if size]
    text_df = spark.read.options(lineSep="\n", ignoreCorruptFiles=skip_unreadable).text(
        paths
    )
    columns = alias_columns(
        file_path=_normalize_path(
            F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        ),
        split=F.col("_metadata.file_block_start"),
        line_id=F.monotonically_increasing_id(),
        line=F.col("value"),
    )
    block = F.struct("split", F.shiftright("line_id", BLOCK_BITS).alias("run"))
    lines = text_df.select(*columns).withColumn("block", block).drop("split")
    num_partitions = _task_count(lines, sum(sizes.values()))
    lines = checkpoint(
        _scan_block_quotes(
            _with_file_key(lines)
            .drop("file_path")
            .repartition(num_partitions, *BLOCK_KEY),
            keep_blank,
        )
    )
    listing = literal_table(spark, sizes.items(), "file_path string, byte_count bigint")
    listing = _with_file_key(
        listing.withColumn("file_path", _normalize_path(F.col("file_path")))
    )
    blocks = checkpoint(
        _validate_files(listing, _resolve_block_states(lines), skip_unreadable)
    )
    outcomes = blocks.where("is_first").select(
        "file_path", "byte_count", "line_count", "outcome"
    )

    loaded_blocks = blocks.where(F.col("outcome") == LOADED)
    headers = loaded_blocks.where(F.col("records_before") == 0).select(
        _record_text("first_record")
    )
    return (
        _assemble_records(lines, loaded_blocks, keep_blank, num_partitions),
        outcomes,
        headers,
    )


def _task_count(lines: DataFrame, byte_count: int) -> int:
    """Return a partition count that scales with the input size.

    Spark's own count is capped at the session's shuffle partitions and based on compressed bytes, so task size
    would grow with the input.
    """
    min_partitions = min(
        shuffle_partitions(lines), lines.sparkSession.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(byte_count / TEXT_BYTES_PER_TASK))


def _normalize_path(path: Column) -> Column:
    return F.replace(path, F.lit(":///"), F.lit(":/"))


def _with_file_key(df: DataFrame) -> DataFrame:
    """Add `file_key`, a hash to sort and store in place of the path, which is often longer than the line itself."""
    return df.withColumn("file_key", F.unhex(F.md5("file_path")))


def _record_text(column: str) -> Column:
    return F.regexp_replace(column, r"\r\z", "").alias("record_text")


def _is_blank() -> Column:
    return F.col("line").isin("", "\r")


def _select_by_start_state(name: str) -> Column:
    """Select `<name>_if_inside` or `<name>_if_outside` according to the block's initial quote state."""
    return F.when(F.col("starts_open"), F.col(f"{name}_if_inside")).otherwise(
        F.col(f"{name}_if_outside")
    )


def _scan_block_quotes(lines: DataFrame, keep_blank: bool) -> DataFrame:
    """Track the quote state through each block for both possible initial states: outside and inside quotes.

    For each state, add columns for whether a line `continues` a record, whether it leaves a quote `open`, and the
    running count of records `ended` in the block.
    """
    opens = ends_inside_quotes("line")
    stays_open = ~F.col("line").contains('"') | ends_inside_quotes(
        F.concat(F.lit('"'), "line")
    )
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line_id")
    lines = _accumulate_quote_state(
        lines.withColumns({"opens": opens, "settles": opens == stays_open}),
        block_window,
    )
    state_columns = {}
    for start_state, is_open in (
        ("outside", F.col("opens")),
        ("inside", F.col("opens") == F.col("settles")),
    ):
        state_columns |= {
            f"open_if_{start_state}": is_open,
            f"continues_if_{start_state}": F.lag(
                is_open, 1, start_state == "inside"
            ).over(block_window),
            f"ended_if_{start_state}": F.count_if(
                ~is_open & (F.lit(keep_blank) | ~_is_blank())
            ).over(block_window),
        }
    return lines.withColumns(state_columns).drop("opens", "settles")


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per block and resolve each block's actual initial quote state.

    Like a single line, a block is a quote state transition, so the same prefix scan applies. A block may contain
    fragments of multiline records. `first_record` is set only if that record is a single non-blank line.
    """
    is_single_line_record = (
        ~F.col("open_if_outside") & ~F.col("continues_if_outside") & ~_is_blank()
    )
    aggregates = {
        "opens": F.max_by("open_if_outside", "line_id"),
        "settles": F.bool_or(F.col("open_if_outside") == F.col("open_if_inside")),
        "has_parts": F.bool_or("open_if_outside"),
        # At most one line matches. Selecting it with `max` would make Spark sort all lines.
        "first_record": F.get(
            F.collect_list(
                F.when(
                    (F.col("ended_if_outside") == 1) & is_single_line_record,
                    F.col("line"),
                )
            ),
            0,
        ),
        "line_count": F.count("*"),
        "bytes_read": F.sum(F.octet_length("line") + 1),
        "is_utf8": F.bool_and(F.is_valid_utf8("line")),
    }
    for start_state in ("outside", "inside"):
        aggregates[f"ended_if_{start_state}"] = F.max(f"ended_if_{start_state}")
        aggregates[f"stray_quote_if_{start_state}"] = F.bool_or(
            F.col(f"continues_if_{start_state}") & closes_quote_mid_field("line")
        )
    file_window = Window.partitionBy("file_key").orderBy("block")
    blocks = _accumulate_quote_state(
        lines.groupBy(*BLOCK_KEY).agg(*alias_columns(**aggregates)), file_window
    )
    return blocks.withColumn(
        "starts_open", F.lag("opens", 1, False).over(file_window)
    ).withColumns(
        {
            "is_first": F.row_number().over(file_window) == 1,
            "records_before": F.sum(_select_by_start_state("ended")).over(file_window)
            - _select_by_start_state("ended"),
            "has_parts": F.col("starts_open") | F.col("has_parts"),
            "first_record": F.when(~F.col("starts_open"), F.col("first_record")),
        }
    )


def _validate_files(
    listing: DataFrame, blocks: DataFrame, check_truncation: bool
) -> DataFrame:
    """Add file-level `byte_count`, `line_count` and `outcome` to each block. A file without blocks gets one row.

    Left join from the listing, since a file may produce no lines. Reading too few bytes indicates a truncated read.
    """
    file_window = Window.partitionBy("file_key")
    blocks_with_stats = blocks.withColumns(
        {
            "line_count": F.sum("line_count").over(file_window),
            "bytes_read": F.sum("bytes_read").over(file_window),
            "is_utf8": F.bool_and("is_utf8").over(file_window),
            "unclosed": F.max_by("opens", "block").over(file_window)
            | F.bool_or(_select_by_start_state("stray_quote")).over(file_window),
        }
    )
    is_truncated = F.lit(check_truncation) & (
        F.zeroifnull("bytes_read") < F.col("byte_count") - BOM_LENGTH
    )
    outcome = (
        F.when(F.col("byte_count") == 0, EMPTY)
        .when(is_truncated | ~F.col("is_utf8"), UNREADABLE)
        .when(F.col("unclosed"), UNCLOSED_QUOTE)
        .otherwise(LOADED)
    )
    validated = (
        listing.join(blocks_with_stats, "file_key", "left")
        .fillna({"is_first": True})
        .withColumn("outcome", outcome)
    )
    return validated.select(
        *BLOCK_START_COLUMNS,
        "is_first",
        "has_parts",
        "first_record",
        "byte_count",
        "line_count",
        "outcome",
    )


def _assemble_records(
    lines: DataFrame, blocks: DataFrame, keep_blank: bool, num_partitions: int
) -> DataFrame:
    """Assemble and number the records in `blocks`. Only multiline records are shuffled.

    If there are none, adaptive query execution detects the empty join and skips its scan of the lines.
    """
    broadcast = is_broadcastable(blocks.select(*BLOCK_START_COLUMNS))
    is_open = _select_by_start_state("open")
    record_no = (
        F.col("records_before")
        + _select_by_start_state("ended")
        - (~is_open).cast("int")
    )

    def get_numbered_lines(selected_blocks: DataFrame) -> DataFrame:
        block_lines = lookup(
            lines,
            selected_blocks.select(*BLOCK_START_COLUMNS),
            BLOCK_KEY,
            "inner",
            broadcast=broadcast,
        )
        return block_lines.where(F.lit(keep_blank) | is_open | ~_is_blank()).withColumn(
            "record_no", record_no
        )

    is_fragment = is_open | _select_by_start_state("continues")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_id", "line")))[
        "line"
    ]
    fragments = (
        get_numbered_lines(blocks.where("has_parts"))
        .where(is_fragment)
        .repartition(num_partitions, "file_path", "record_no")
    )
    multiline_records = fragments.groupBy("file_path", "record_no").agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    records = (
        get_numbered_lines(blocks)
        .where(~is_fragment)
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
    return records.select("file_path", "record_no", _record_text("line"))


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative ones with a prefix scan over `window`.

    `opens` is true if a transition that starts outside quotes ends inside them. `settles` is true if starting inside
    quotes gives the same end state; otherwise it gives the opposite state.
    """
    current_flip = F.col("opens").cast("int")
    return (
        transitions.withColumn("flips", F.sum(current_flip).over(window))
        .withColumn(
            "overruled",
            F.max(F.when(F.col("settles"), F.col("flips") - current_flip)).over(window),
        )
        .withColumns(
            {
                "opens": (F.col("flips") - F.zeroifnull("overruled")) % 2 == 1,
                "settles": F.isnotnull("overruled"),
            }
        )
        .drop("flips", "overruled")
    )


def parse_with_header(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse one table's records into string columns named by its header. A field count mismatch fails the job.

    Takes the records and headers returned by `read_files`.
    """

    def take_distinct_headers(header_df: DataFrame) -> list[list[str] | None]:
        return [
            row.fields
            for row in header_df.select(split_fields("record_text").alias("fields"))
            .distinct()
            .take(2)
        ]

    is_header = F.col("record_no") == 0
    if None in (distinct_headers := take_distinct_headers(headers)):
        distinct_headers = take_distinct_headers(records.where(is_header))
    if len(distinct_headers) != 1:
        raise ValueError(
            f"the files of a table need one common header, not {distinct_headers}"
        )
    column_names = distinct_headers[0]
    records = records.select(
        "file_path", "record_no", split_fields("record_text").alias("fields")
    )
    malformed_error = F.raise_error(
        F.format_string("malformed record %d in %s", "record_no", "file_path")
    )
    fields = F.when(F.size("fields") == len(column_names), F.col("fields")).otherwise(
        malformed_error
    )
    return records.where(~is_header).select(
        *(fields[index].alias(name) for index, name in enumerate(column_names))
    )


def parse_records(
    records: DataFrame, file_name: str, schema: StructType, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse the records of files named `file_name` and return the typed rows and the quarantined records.

    In the typed rows, the schema's columns replace `record_text`. A record with an unclosed quote, the wrong field
    count or a missing required value is quarantined unchanged, with a `reason`. Headers are excluded from both.
    """
    field_count = F.size("fields")
    reason = F.when(ends_inside_quotes("record_text"), "unclosed quote").when(
        field_count != len(schema),
        F.format_string(f"expected {len(schema)} fields, found %d", field_count),
    )
    for name in required:
        value = parse_field(
            F.get("fields", schema.names.index(name)), schema[name].dataType
        )
        reason = reason.when(value.isNull(), f"missing {name}")
    validated = checkpoint(
        records.where(
            F.col("file_path").endswith(f"/{file_name}") & (F.col("record_no") != 0)
        )
        .withColumn("fields", split_fields("record_text"))
        .withColumn("reason", reason)
        .withColumn("record_text", F.when(F.isnotnull("reason"), F.col("record_text")))
    )
    metadata_columns = records.drop("record_text").columns
    valid = validated.where(F.isnull("reason")).select(
        *metadata_columns, *parse_fields("fields", schema)
    )
    malformed = validated.where(F.isnotnull("reason"))
    return valid, malformed.select(
        "record_id", "file_path", "record_no", "record_text", "reason"
    )
