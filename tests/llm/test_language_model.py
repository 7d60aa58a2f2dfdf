import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmill.llm import jobs
from marketmill.llm.hmm import HiddenMarkovModel
from marketmill.llm.language_model import score_documents
from marketmill.llm.ragged import Ragged, lengths_to_offsets
from tests.comparison import assert_same_rows
from tests.llm.corpus import lower, read_rows, split_words


def test_token_counts_and_base_scores_match_reference(spark, corpus):
    rows = [
        (
            doc_id,
            doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0,
            [*split_words(lower(text)), None],
        )
        for doc_id, text in read_rows(corpus)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in rows:
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    result = jobs.lm_scores(spark, corpus).collect()
    assert_same_rows([row[:6] for row in result], expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_likelihoods_and_counts_equal_sums_over_all_state_paths():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[0, 3, 1, 1, 2], [2, 2, 0], [1, 0, 3], [3]]
    log_likelihoods = []
    counts = np.zeros((8, 3))
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = model.initial[paths[:, 0]] * model.emissions[symbols, paths].prod(
            axis=1
        )
        path_probs *= model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum(), strict=True):
            events = [(0, path[0]), *((1 + a, b) for a, b in pairwise(path))]
            for event in events + [
                (4 + symbol, state) for symbol, state in zip(symbols, path, strict=True)
            ]:
                counts[event] += posterior
    batch = Ragged(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert model.log10_likelihoods(batch) == pytest.approx(log_likelihoods)
    assert model.expected_counts(batch) == pytest.approx(counts)


def test_hmm_outperforms_unigram_on_held_out_text_regardless_of_broadcast_size(table):
    rng = random.Random(0)
    # Two synthetic languages with disjoint vocabularies, plus one rare word per document.
    texts = [
        " ".join(f"{'ab'[n % 2]}{rng.randrange(20)}" for _ in range(60))
        + f" rare{n // 2}"
        for n in range(200)
    ]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    broadcast_scores, join_scores = (
        score_documents(docs, F.col("doc_id") % 7 == 0, head_size=size).collect()
        for size in (1000, 45)
    )
    assert_same_rows(broadcast_scores, join_scores)
    assert all(
        row.score > row.base_score + 5 for row in broadcast_scores if row.held_out
    )


def test_scores_are_zero_without_training_data(table):
    (row,) = score_documents(
        table([(1, "a b")], "doc_id long, text string"), F.lit(True), iterations=1
    ).collect()
    assert row == pytest.approx((1, True, 3, 0, 0, 0.0, 0.0), abs=1e-9)
