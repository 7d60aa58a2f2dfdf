"""Check that results depend only on tables in shared storage and can be recomputed after executor loss."""

import pytest

from marketmill.llm import jobs
from marketmill.plans.catalog import discover_jobs
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("name", discover_jobs(jobs))
def test_recomputes_same_rows_after_executor_loss(spark, sample_source, name):
    result = discover_jobs(jobs)[name](spark, sample_source)
    rows = result.collect()
    simulate_executor_loss(spark)
    assert rows
    assert_same_rows(result.collect(), rows)
