import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from marketmill.llm import jobs
from marketmill.llm.line_crf import LineModel
from marketmill.llm.quality import evaluate_quality, train_line_model
from tests.comparison import assert_same_rows
from tests.llm.brute_force import coverage_mask, sliding_windows
from tests.llm.corpus import (
    generate_low_quality_text,
    generate_prose,
    read_rows,
    split_words,
)


def base_counts(text: str) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in text.split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeated_words = sum(
        coverage_mask(
            [ngram_counts[ngram] > 1 for ngram in sliding_windows(words, 5)],
            5,
            len(words),
        )
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words,
    )
    return *counts, len(words) < 10 or 100 * repeated_words > 20 * len(words)


def test_base_counts_match_reference(spark, corpus):
    result = jobs.quality_rules(spark, corpus).collect()
    expected = [
        (doc_id, *base_counts(text or "")) for doc_id, text in read_rows(corpus)
    ]
    assert_same_rows([row[:7] for row in result], expected)
    assert all(
        row.kept == (not row.base_failed and row.content_share >= 0.5) for row in result
    )


def test_viterbi_and_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    for _ in range(20):
        model, features = LineModel(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(6, 3))
        labellings = np.array(list(product([0, 1], repeat=6)))
        transition_scores = [
            sum(model.transitions[pair] for pair in pairwise(labels))
            for labels in labellings
        ]
        potentials = np.exp(labellings @ (features @ model.weights) + transition_scores)
        decoded = model.decode(np.vstack([features, features]), np.array([0, 6, 6, 12]))
        assert decoded.tolist() == 2 * labellings[potentials.argmax()].tolist()
        log_partition, content_probs, _ = model.marginals(features[None])
        assert log_partition == pytest.approx(np.log(potentials.sum()))
        assert content_probs[0] == pytest.approx(
            potentials @ labellings / potentials.sum()
        )


def test_predictions_agree_with_held_out_labels(spark, sample_source):
    docs, labels = (
        jobs.read_table(spark, sample_source, name) for name in ("documents", "labels")
    )
    predictions = evaluate_quality(
        docs, train_line_model(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = (
        predictions.where("NOT base_failed")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in held_out if row.quality]) > 0.95
    assert np.mean([row.kept == bool(row.quality) for row in held_out]) > 0.93


def test_content_share_determines_whether_document_is_kept(
    spark, table, odd_corpus, tmp_path
):
    train_docs, labels = (
        jobs.read_table(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    rng = random.Random(0)
    pages = [
        f"{generate_low_quality_text(rng, 20)}\n{generate_prose(rng, 200)}\n{generate_low_quality_text(rng, 20)}",
        f"{generate_low_quality_text(rng, 100)}\n{generate_prose(rng, 60)}",
    ]
    docs = table(list(enumerate(pages)), "doc_id long, text string")
    article, menu = evaluate_quality(
        docs, train_line_model(train_docs, labels)
    ).collect()
    assert (article.kept, article.content_share) == (True, pytest.approx(200 / 276))
    assert (menu.kept, menu.content_share) == (False, pytest.approx(60 / 250))
    for untrained_model in (
        train_line_model(train_docs, labels.where("quality = 0")),
        jobs.fit_line_model_from_labels(docs, tmp_path),
    ):
        assert all(
            row.kept for row in evaluate_quality(docs, untrained_model).collect()
        )
