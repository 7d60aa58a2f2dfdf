import csv
import io
import logging
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketmill.operators import joins
from marketmill.operators.duplicates import nan_to_null
from marketmill.sources import csv_records, files
from marketmill.sources.csv_records import read_folder
from marketmill.sources.raw import RawTables
from marketmill.sources.schemas import RAW_SCHEMAS
from tests.comparison import assert_same_rows

REVIEW_HEADER = ",".join(RAW_SCHEMAS["order_reviews"].names)
SELLER_HEADER = ",".join(RAW_SCHEMAS["sellers"].names)


def generate_csv_edge_cases(count):
    """Generate synthetic strings from characters that commonly break CSV parsing."""
    rng = random.Random(8)
    return [
        "".join(rng.choices('a é,,""\n\n\r\\\t#\U0001f600', k=rng.randrange(1, 12)))
        for _ in range(count)
    ]


def as_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_files(folder, contents):
    for name, text in contents.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_across_file_split_boundaries(
    spark, configure, tmp_path, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = generate_csv_edge_cases(300)
    records = [as_record(pair) for pair in zip(texts[::2], texts[1::2], strict=True)]
    records[20:20] = [
        'a 5" disk,stray quote',
        as_record(["long\n\n" * 60, '""\n' * 60]),
    ]
    folder = write_files(
        tmp_path,
        {"a+b c/x.csv": line_end.join(records) + line_end * 2, "y.csv": "h\n\n1"},
    )
    result = (
        read_folder(spark, folder).records.orderBy("file_path", "record_id").collect()
    )
    assert [(row.record_no, row.record_text) for row in result] == [
        *enumerate(records),
        (0, "h"),
        (1, "1"),
    ]
    assert result[0].file_path == "a+b c/x.csv"


@pytest.mark.parametrize("text", ["one line", "on\nthree\nlines"])
def test_large_split_is_distributed_across_tasks_regardless_of_shuffle_partitions(
    spark, configure, tmp_path, monkeypatch, text
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(csv_records, "BLOCK_BITS", 5, raising=False)
    monkeypatch.setattr(csv_records, "TEXT_BYTES_PER_TASK", 4000, raising=False)
    records = [as_record([i, text]) for i in range(4000)]
    result = read_folder(
        spark, write_files(tmp_path, {"x.csv": "\n".join(records)})
    ).records
    assert_same_rows(result.select("record_no", "record_text"), enumerate(records))
    assert (
        result.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4000 / 4
    )


def test_tracks_quote_state_across_blocks_and_splits(
    spark, configure, tmp_path, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(csv_records, "BLOCK_BITS", 1)
    records = [
        as_record([i, text]) for i, text in enumerate(generate_csv_edge_cases(300))
    ]
    result = read_folder(
        spark, write_files(tmp_path, {"x.csv": "\n\n".join(records)})
    ).records
    assert_same_rows(result.select("record_no", "record_text"), enumerate(records))


def test_reads_records_when_block_count_exceeds_broadcast_limit(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(csv_records, "BLOCK_BITS", 2)
    records = [
        as_record([i, text]) for i, text in enumerate(generate_csv_edge_cases(100))
    ]
    result = read_folder(
        spark, write_files(tmp_path, {"x.csv": "\n".join(records)})
    ).records
    assert_same_rows(result.select("record_no", "record_text"), enumerate(records))


def test_control_totals_include_timestamps_in_dst_gap(spark, tmp_path):
    contents = {
        "order_reviews.csv": f"{REVIEW_HEADER}\nr,o,4,,,2022-03-13 02:30:00.750,"
    }
    raw = RawTables(spark, write_files(tmp_path, contents))
    assert raw.reviews.count() == 1
    report_row = (
        raw.parsing_reports[0].where("column_name = 'review_creation_date'").first()
    )
    assert (
        report_row.control_total
        == (
            datetime(2022, 3, 13, 2, 30, 0, 750_000) - datetime(2022, 1, 1)
        ).total_seconds()
    )


def test_raw_csv_maps_columns_by_header_and_rejects_invalid_input(spark, tmp_path):
    contents = {
        "shop_sellers_dataset.csv": 'seller_state,seller_id,seller_city,seller_zip_code_prefix\nNA,s1,"a, b",01037\n',
        "category_translation.csv": "product_category_name,product_category_name_english\na,b,c\n",
    }
    raw = RawTables(spark, write_files(tmp_path, contents))
    assert_same_rows(raw.sellers, [("s1", 1037, "a, b", None)])
    with pytest.raises(Exception, match="malformed record 1"):
        raw.translation.collect()
    with pytest.raises(FileNotFoundError, match="products"):
        raw.products.collect()


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\n", "1000"), ("\r\n", "1000"), ("\r\n", "128m")]
)
def test_preserves_raw_text_regardless_of_split_size(
    spark, configure, tmp_path, line_end, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    texts = [*generate_csv_edge_cases(200), "a\r\nb"]
    rows = [
        (f"r{i}", "o", 4, None, text, datetime(2023, 1, 1), None)
        for i, text in enumerate(texts)
    ]
    text = line_end.join(["\N{BYTE ORDER MARK}" + REVIEW_HEADER, *map(as_record, rows)])
    assert_same_rows(
        RawTables(spark, write_files(tmp_path, {"order_reviews.csv": text})).reviews,
        rows,
    )


@pytest.mark.parametrize(("city", "passes"), [("one, line", 2), ("two\nlines", 3)])
def test_checkpointed_lines_are_scanned_only_to_build_blocks_and_records(
    spark, tmp_path, monkeypatch, row_counter, city, passes
):
    tracked_checkpoints = []
    original_checkpoint = csv_records.checkpoint

    def checkpoint_spy(df):
        if "line" not in df.columns:
            return original_checkpoint(df)
        tracked_checkpoints.append(row_counter(original_checkpoint(df)))
        return tracked_checkpoints[-1][0]

    monkeypatch.setattr(csv_records, "checkpoint", checkpoint_spy)
    rows = [(f"s{i}", i, city, "SP") for i in range(50)]
    text = "\n".join([SELLER_HEADER, *map(as_record, rows)])
    assert_same_rows(
        RawTables(spark, write_files(tmp_path, {"sellers.csv": text})).sellers, rows
    )
    [(lines_df, rows_read)] = tracked_checkpoints
    assert rows_read.value == passes * len(text.split("\n"))
    assert "file_path" not in lines_df.columns


@pytest.mark.parametrize(
    ("blank_lines", "last_name"),
    [(0, "note"), (1, "note"), (9, "note"), (0, '"a\nb"'), (0, '"a\nb\nc\nd\ne\nf"')],
)
def test_detects_header_at_any_offset_and_keeps_duplicate_and_null_rows(
    spark, tmp_path, monkeypatch, blank_lines, last_name
):
    monkeypatch.setattr(csv_records, "BLOCK_BITS", 2)
    header = "\r\n" * blank_lines + f"{SELLER_HEADER},{last_name}\r\n"
    parts = [
        f'{header}s,1,"x\n\ny",SP,\n\ns,1,"x\n\ny",SP,\n',
        f"{header}\n,,,,\n",
        header,
        "\n\n",
        "",
    ]
    folder = write_files(
        tmp_path, {f"sellers.csv/{i}.csv": text for i, text in enumerate(parts)}
    )
    assert_same_rows(
        RawTables(spark, folder).sellers, [*[("s", 1, "x\n\ny", "SP")] * 2, (None,) * 4]
    )


@pytest.mark.parametrize(
    "parts", [(SELLER_HEADER, "other"), (SELLER_HEADER, '"two\nlines"'), ("\n", "")]
)
def test_rejects_part_files_without_a_common_header(spark, tmp_path, parts):
    folder = write_files(
        tmp_path, {f"sellers.csv/{i}.csv": text for i, text in enumerate(parts)}
    )
    with pytest.raises(ValueError, match="one common header"):
        RawTables(spark, folder).sellers.collect()


@pytest.mark.parametrize("last_record", ["too,few", 'r,o,4,"never closed,,,'])
def test_malformed_raw_file_fails_the_job(spark, tmp_path, last_record):
    folder = write_files(
        tmp_path, {"order_reviews.csv": f"{REVIEW_HEADER}\nr,o,4,,,,\n{last_record}"}
    )
    with pytest.raises(Exception, match="malformed"):
        RawTables(spark, folder).reviews.collect()
