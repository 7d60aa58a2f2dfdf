"""Check word-level and byte-level substring deduplication against a brute-force comparison of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marketmill.llm import jobs
from marketmill.llm.anchors import WINDOW_BATCH_SIZE, find_anchors
from marketmill.llm.hashing import hash_windows, mix64
from marketmill.llm.ragged import Ragged
from marketmill.llm.suffix_array import remove_repeated_bytes
from marketmill.llm.suffix_trees import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.brute_force import repeated_bytes, sha256, words_without_passages
from tests.llm.corpus import read_rows, split_words


def generate_repetitive_documents(separator: str) -> list[tuple]:
    """Generate texts over a small alphabet with short periodic patterns and repeats just below the length threshold."""
    rng = random.Random(3)
    texts = [rng.choices("ab\0", [5, 4, 1], k=rng.randint(0, 70)) for _ in range(150)]
    texts += [
        rng.choices("abc", k=3)
        + rng.choices("ab", k=rng.randint(1, 5)) * rng.randint(2, 16)
        for _ in range(60)
    ]
    return [(rng.randrange(150), separator.join(text)) for text in texts]


def test_removes_passages_seen_in_earlier_documents(spark, corpus):
    rows = read_rows(corpus)
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(remaining),
            sha256(" ".join(remaining).encode()),
        )
        for (doc_id, text), remaining in zip(
            rows, words_without_passages(rows), strict=True
        )
    ]
    assert_same_rows(jobs.substring_dedup(spark, corpus), expected)


def test_splits_oversized_subtrees_without_missing_duplicates(table):
    rows = generate_repetitive_documents(" ")
    result = remove_repeated_passages(
        table(rows, "doc_id int, text string"), min_words=10, group_size=12
    )
    expected = [
        (row[0], " ".join(remaining))
        for row, remaining in zip(rows, words_without_passages(rows, 10), strict=True)
    ]
    assert_same_rows(
        [(row.doc_id, row.text.strip(" ")) for row in result.collect()], expected
    )


def test_passage_removal_preserves_remaining_whitespace_and_other_columns(table):
    rows = [
        (1, "a b c d", "x", "y"),
        (2, " p\n\nq a  b\tc\nr ", "x", "y"),
        (3, None, "x", "y"),
    ]
    docs = table(rows, "doc_id long, text string, spans string, N_WORDS string")
    result = remove_repeated_passages(docs, min_words=3)
    assert result.columns == [
        "doc_id",
        "spans",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    deduped_row = (2, "x", " p\n\nq r ", 6, 3, [{"start": 2, "stop": 5}])
    assert_same_rows(
        result, [(1, "x", "a b c d", 4, 0, []), deduped_row, (3, "x", None, 0, 0, [])]
    )


def test_removes_all_occurrences_of_repeated_bytes(spark, corpus):
    expected = [
        (*counts, sha256(remaining))
        for *counts, remaining in repeated_bytes(read_rows(corpus))
    ]
    assert_same_rows(jobs.suffix_array_dedup(spark, corpus), expected)


@pytest.mark.parametrize(("min_bytes", "block_bytes"), [(14, 1), (19, 3)])
def test_prefix_doubling_is_exact_at_threshold_and_with_skewed_ranks(
    table, min_bytes, block_bytes
):
    rows = generate_repetitive_documents("")
    docs = table(rows, "doc_id long, text string")
    result = remove_repeated_bytes(
        docs, min_bytes=min_bytes, block_bytes=block_bytes, group_size=4
    )
    actual = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert_same_rows(actual, repeated_bytes(rows, min_bytes))


def test_anchors_are_sparse_and_cover_every_window_once():
    random_bytes = np.random.default_rng(0).bytes(3 * WINDOW_BATCH_SIZE)
    texts = Ragged.of_bytes(
        pa.array([random_bytes, b"short", None, b"tick tock " * 10_000])
    )
    anchors = find_anchors(
        texts, lambda chunk: hash_windows(mix64(chunk), 8), window=60, reach=40
    )
    aperiodic = anchors.where(anchors.rows == 0)
    periodic = anchors.where(anchors.rows > 0)
    assert [*aperiodic.starts, len(random_bytes) - 59] == [0, *(aperiodic.stops - 59)]
    assert len(aperiodic.rows) < len(random_bytes) / 18
    assert len(periodic.rows) <= 3
