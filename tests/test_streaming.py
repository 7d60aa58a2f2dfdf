"""Streaming jobs match the batch results regardless of micro-batch boundaries, arrival order or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketmill.sources import keyed_table
from marketmill.sources.keyed_table import TOMBSTONE, KeyedTable
from marketmill.sources.store import Store
from marketmill.streaming import jobs
from tests.comparison import assert_same_rows
from tests.tables import arrow_table, make_items, order, make_payments

STREAMED_TABLES = {
    "stream_daily_revenue": "order_items",
    "stream_zip_reference": "geolocation",
    "stream_review_upsert": "order_reviews",
    "stream_payment_reconciliation": "order_payments",
}


def append_raw_file(source_dir, table_name, rows):
    """Append a Parquet file to a raw table, writing to a hidden file and renaming it so that it appears atomically."""
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), table_dir / ".arriving")
    return (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def test_payment_mismatch_can_resolve_and_reappear(spark, tmp_path, output):
    source_dir = str(tmp_path / "raw")
    append_raw_file(source_dir, "shop_orders", [order("o")])
    append_raw_file(source_dir, "order_items", make_items("o", 100))
    for amount, expected in ((40, [(1, -60)]), (60, []), (5, [(3, 5)])):
        append_raw_file(source_dir, "order_payments", make_payments("o", amount))
        mismatches = jobs.stream_payment_reconciliation(spark, source_dir, output)
        assert_same_rows(mismatches.select("payment_count", "balance"), expected)


def test_stream_starts_on_empty_source_and_quarantines_invalid_scores(
    spark, tmp_path, output
):
    source_dir = tmp_path / "raw"
    (source_dir / "order_reviews.parquet").mkdir(parents=True)
    assert jobs.stream_review_upsert(spark, str(source_dir), output).isEmpty()
    append_raw_file(
        source_dir,
        "order_reviews",
        [dict(review_id="r", review_score=score) for score in (0, None, 6)],
    )
    reviews = jobs.stream_review_upsert(spark, str(source_dir), output)
    assert_same_rows(reviews.select("review_score", "times_seen"), [(None, 1)])
    quarantine = Store(spark, output).read("stream_review_upsert/quarantine")
    assert_same_rows(quarantine.select("review_score"), [(0,), (6,)])


def test_stream_processes_files_regardless_of_age(spark, tmp_path, output):
    append_raw_file(tmp_path, "order_reviews", [dict(review_id="recent")])
    jobs.stream_review_upsert(spark, str(tmp_path), output)
    os.utime(
        append_raw_file(tmp_path, "order_reviews", [dict(review_id="ancient")]), (1, 1)
    )
    assert jobs.stream_review_upsert(spark, str(tmp_path), output).count() == 2


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    append_raw_file(tmp_path, "order_reviews", [dict(review_id="r")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_review_upsert, spark, str(tmp_path), output, every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            append_raw_file(tmp_path, "order_reviews", [dict(review_id="r")])
            query.processAllAvailable()
            query.stop()
    assert_same_rows(future.result().select("times_seen"), [(2,)])


def test_keyed_table_matches_dict_after_upserts_and_deletes(spark, table, output):
    rng, expected = random.Random(6), {}
    for version in range(9):
        changes = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *"abcdef"], 3)
        ]
        target = KeyedTable(Store(spark, output), ["key"])
        target.commit(
            version, table(changes, f"key string, value int, {TOMBSTONE} boolean")
        )
        if version:
            assert_same_rows(target.read(before=version), expected.items())
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert_same_rows(target.read(), expected.items())


def rows_in(paths):
    return sum(
        pq.read_metadata(file).num_rows
        for path in paths
        for file in Path(path).rglob("*.parquet")
    )


def test_compaction_scales_with_change_volume(spark, output):
    target = KeyedTable(Store(spark, output), ["id"])
    for version, (start, stop) in enumerate(
        [(0, 4000), *((n, n + 1) for n in range(17)), (0, 3000)]
    ):
        target.commit(
            version, spark.range(start, stop).selectExpr("id", f"{version} AS value")
        )
    rows_written = [
        rows_in([version_dir]) for version_dir in sorted(Path(output).iterdir())
    ]
    assert sum(rows_written[1:-1]) < 60 and rows_written[-1] == 4000
    assert_same_rows(target.read().groupBy("value").count(), [(0, 1000), (18, 3000)])


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_single_row_batch_scans_small_fraction_of_stored_rows(
    spark, tmp_path, output, monkeypatch, name, streamed
):
    monkeypatch.setattr(keyed_table, "MIN_BUCKETS", 32)
    keys = [str(n) for n in range(3000)]
    source_dir = str(tmp_path / "raw")
    location = dict(geolocation_state="AA", geolocation_lat=1, geolocation_lng=2)
    tables = {
        "shop_orders": [order(key, "2023-01-01") for key in keys],
        "order_items": [item for key in keys for item in make_items(key, 10)],
        "order_payments": [
            payment for key in keys for payment in make_payments(key, 5)
        ],
        "order_reviews": [dict(review_id=key) for key in keys],
        "geolocation": [
            dict(location, geolocation_zip_code_prefix=int(key)) for key in keys
        ],
    }
    for table_name, rows in tables.items():
        append_raw_file(source_dir, table_name, rows)
    getattr(jobs, name)(spark, source_dir, output)

    scanned_files = set()
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: scanned_files.update(df.inputFiles()) or checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: scanned_files.update(df.inputFiles()) or write(df)),
    )
    append_raw_file(source_dir, streamed, tables[streamed][:1])
    getattr(jobs, name)(spark, source_dir, output)
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in scanned_files)
        < len(keys) / 10
    )
