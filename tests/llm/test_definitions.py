"""Check that reports with a SQL definition match its rows, columns and types."""

import pytest

from marketmill.llm import jobs
from tests.comparison import assert_matches_definition


@pytest.mark.parametrize(
    "report", [jobs.substring_dedup, jobs.near_dedup, jobs.suffix_array_dedup]
)
def test_report_matches_sql_definition(spark, corpus, report):
    assert_matches_definition(report(spark, corpus), report.__name__, corpus)
