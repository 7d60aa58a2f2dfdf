"""Tests for helpers shared by the corpus operators: grouped maps, bounded slices, broadcasts and temporary tables."""

import pickle
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import numpy as np

from marketmill import cli, runtime
from marketmill.llm import frames, jobs
from marketmill.llm.frames import Workspace, bloom_filter_rows, store
from marketmill.llm.hmm import HiddenMarkovModel
from marketmill.llm.kernels import iter_bounded_slices, map_groups, broadcast_model
from marketmill.plans.catalog import discover_jobs
from tests.comparison import assert_same_rows


def test_only_single_row_slices_exceed_size_limit():
    slices = iter_bounded_slices(np.array([3, 3, 0, 50, 0, 6, 1]), 6)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS key")
    sizes = map_groups(
        df,
        "key",
        lambda batch: np.unique(batch["key"], return_counts=True),
        "key long, size long",
    )
    assert_same_rows(sizes, [(key, 2 * key + 1) for key in range(30)])


def test_broadcast_model_unpickles_without_package_installed(tmp_path):
    session = Mock(**{"sparkContext.broadcast": pickle.dumps})
    payload = broadcast_model(
        session, HiddenMarkovModel.random(np.ones(3) / 3, 2, seed=0)
    )
    script = "import pickle, sys; sys.modules['marketmill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_workspace_uses_shared_dir_and_deletes_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        temp_df = workspace.store(spark.range(5))
        stored_df = store(temp_df)
        paths = [Path(uri.removeprefix("file:")) for uri in temp_df.inputFiles()]
    assert all(
        path.is_relative_to(runtime.get_shared_dir(spark).removeprefix("file:"))
        for path in paths
    )
    assert not any(path.exists() for path in paths) and stored_df.count() == 5


def test_undersized_bloom_filter_adds_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    def collect_matching_ids() -> set[int]:
        return {
            row.id
            for row in bloom_filter_rows(
                spark.range(5000), spark.range(0, 5000, 50), "id"
            ).collect()
        }

    default_matches = collect_matching_ids()
    monkeypatch.setattr(frames, "FILTER_WORDS", 4)
    undersized_matches = collect_matching_ids()
    assert set(range(0, 5000, 50)) <= default_matches < undersized_matches
    assert len(default_matches) < 105 and len(undersized_matches) < 2500


def test_cli_exposes_all_ten_reports():
    reports = discover_jobs(jobs)
    assert len(reports) == 10
    assert (
        cli.build_parser(reports)
        .parse_args(["byte_shards", "corpus", "--shards", "4"])
        .shards
        == 4
    )
