"""Test that every job with a SQL definition matches its rows, columns and types exactly."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from marketmill.plans.catalog import JOBS
from marketmill.plans.definitions import definition_files
from tests.comparison import assert_matches_definition, executed_plan

DEFINED_JOBS = sorted(JOBS.keys() & definition_files().keys())

COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"

FORBIDDEN_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|Python|Pandas|MapInArrow"


def assert_no_forbidden_operators(df):
    assert not re.search(FORBIDDEN_PLAN_PATTERN, executed_plan(df))


def check_stored_plans(spark, monkeypatch):
    """Patch writes and checkpoints to check their plans too, since a job's result often only scans their output."""

    def patch_with_plan_check(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            assert_no_forbidden_operators(get_df(self))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_with_plan_check(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("parquet", "csv"):
        patch_with_plan_check(DataFrameWriter, method_name, lambda writer: writer._df)


def check(spark, name, folder):
    result = JOBS[name](spark, folder)
    assert_matches_definition(result, name, folder)
    assert_no_forbidden_operators(result)


@pytest.fixture(scope="module", params=["odd_source", "sample_source", "empty_source"])
def checks(spark, request):
    """Yield futures that check the selected jobs on one dataset. Small jobs mostly wait, so they run concurrently."""
    folder = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    # Disable AQE coalescing only for the edge-case tables, so they keep multiple partitions as large tables would.
    original_conf = spark.conf.get(COALESCE_PARTITIONS_CONF)
    spark.conf.set(COALESCE_PARTITIONS_CONF, request.param != "odd_source")
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as monkeypatch:
        if request.param == "odd_source":
            check_stored_plans(spark, monkeypatch)
        yield {
            name: pool.submit(check, spark, name, folder)
            for name in sorted(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)
    spark.conf.set(COALESCE_PARTITIONS_CONF, original_conf)


def test_plan_check_detects_cross_join_on_write(spark, monkeypatch, output):
    check_stored_plans(spark, monkeypatch)
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(output)
