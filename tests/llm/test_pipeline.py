"""Check each pipeline stage against the expected output for the input it receives."""

from collections import Counter
from itertools import groupby

import corpus_pipeline
from marketmill.llm import jobs
from marketmill.llm.frames import store
from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    reference_token_ids,
    near_duplicates,
    near_duplicate_groups,
    words_without_passages,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, split_words


def test_each_stage_produces_expected_output(spark, odd_corpus):
    dfs = [jobs.read_table(spark, odd_corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(store(stage(spark, dfs[-1], odd_corpus)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    *stage_outputs, chunks = (df.collect() for df in dfs[1:])
    filtered, near_deduped, substring_deduped, mixed = (
        [(row.doc_id, row.text) for row in rows] for rows in stage_outputs
    )
    assert all(
        row[name] == "extra"
        for row in stage_outputs[-1]
        for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(row.n_chars == len(row.text) for rows in stage_outputs for row in rows)

    assert len(filtered) > 95 and not any(
        " | " in text or len(split_words(text)) < 10 for _, text in filtered
    )

    canonical_ids = dict(
        zip(
            near_duplicate_groups(filtered, 5)[1],
            (min_id for _, _, min_id, _ in near_duplicates(filtered, 5)),
            strict=True,
        )
    )
    assert Counter(doc_id for doc_id, _ in near_deduped) == Counter(
        canonical_ids.values()
    )
    assert set(near_deduped) < set(filtered)

    remaining_words = zip(
        near_deduped, words_without_passages(near_deduped), strict=True
    )
    expected = [
        (doc_id, " ".join(words)) for (doc_id, _), words in remaining_words if words
    ]
    assert_same_rows(
        [(doc_id, " ".join(split_words(text))) for doc_id, text in substring_deduped],
        expected,
    )

    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (substring_deduped, mixed)
    )
    assert abs(words_after - words_before) <= 3 and max(Counter(mixed).values()) == 3

    expected_token_ids = reference_token_ids(
        [text for _, text in mixed], jobs.PACKING_TOKENIZER
    )
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.doc_no, chunk.start))
    packed = [
        [token for chunk in doc_chunks for token in chunk.ids]
        for _, doc_chunks in groupby(sorted_chunks, lambda c: c.doc_no)
    ]
    assert sorted(packed) == sorted(
        [*token_ids, jobs.END_ID] for token_ids in expected_token_ids
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
