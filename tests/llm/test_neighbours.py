import math

import numpy as np
import pytest

from marketmill.llm import jobs
from marketmill.llm.neighbours import find_nearest_neighbours
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_rows, write_corpus


def recall_at_5(result: list, ids: np.ndarray, vectors: np.ndarray) -> float:
    """Return recall@5 against a brute-force search, asserting that all scores are exact cosine similarities."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, hits = np.flatnonzero(ids % 50 == 0), 0
    for query in queries:
        similarities = {
            vec_id: score
            for vec_id, score in zip(
                ids, unit_vectors @ unit_vectors[query], strict=True
            )
            if vec_id != ids[query]
        }
        neighbours = sorted(row for row in result if row.query_id == ids[query])
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        exact_scores = sorted(
            (similarities[row.vec_id] for row in neighbours), reverse=True
        )
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores, abs=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(similarities, key=similarities.get)[-5:])
        )
    return hits / (5 * len(queries))


def test_recall_on_sample_data(spark, sample_source):
    ids, vectors = map(
        np.array,
        zip(
            *read_rows(sample_source, "embeddings", ("vec_id", "embedding")),
            strict=True
        ),
    )
    assert (
        recall_at_5(jobs.vector_search(spark, sample_source).collect(), ids, vectors)
        >= 0.9
    )


def test_recall_on_clustered_vectors_across_segments_and_blocks(table):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=3000)] + 0.4 * rng.normal(
        size=(3000, 24)
    )
    df = table(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    result = find_nearest_neighbours(
        df, df.where("vec_id % 50 = 0"), segment_rows=1000, block_queries=25
    )
    assert recall_at_5(result.collect(), np.arange(3000), vectors) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (100 + 50 * index, vector) for index, vector in enumerate(invalid_vectors)
    ] + [(None, [1.0, 0.0])]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        *((vec_id, [2.0, 0.0]) for vec_id in (9, 8, 7, 6, 5, 4)),
    ]
    rows += [(50, [1.0, 0.0, 0.0]), (1, [-1.0, 0.0, 0.0])]
    expected = [*((0, rank, 3 + rank, 1.0) for rank in range(1, 6)), (50, 1, 1, -1.0)]
    assert_same_rows(
        jobs.vector_search(spark, write_corpus(tmp_path, [], rows)), expected
    )


def test_empty_table_returns_no_neighbours(spark, empty_corpus):
    assert jobs.vector_search(spark, empty_corpus).isEmpty()
