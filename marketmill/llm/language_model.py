"""Score documents with a hidden Markov language model trained on the corpus itself.

The most frequent words each get their own symbol. The rest share one rare-word symbol, whose probability is split in
proportion to their smoothed counts. This bounds the model size while giving every text a proper probability. Counts
are exact for the whole vocabulary: a bounded head is broadcast, and the long tail is looked up with a join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import Workspace, doc_id, store
from marketmill.llm.hmm import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    baum_welch,
    iter_sequence_slices,
)
from marketmill.llm.kernels import (
    Columns,
    map_partitions,
    map_texts,
    broadcast_model,
    iter_text_slices,
)
from marketmill.llm.ragged import Ragged, run_offsets
from marketmill.llm.words import Words, lower_ascii
from marketmill.operators.joins import lookup

PSEUDO_COUNT = 0.1

END_TOKEN = 0

# Less frequent words have too few observations to estimate their own emission probabilities.
MIN_SYMBOL_COUNT = 5
MAX_SYMBOLS = np.iinfo(SYMBOL_DTYPE).max

TOKEN_COUNT_BATCH_SIZE = 1 << 22


def _tokenize(texts: Ragged) -> Ragged:
    """Convert each text to the hashes of its ASCII-lowercased words, followed by the end token."""
    word_hashes = Words.of(lower_ascii(texts)).hashes()
    tokens = np.insert(
        word_hashes.values.view(np.int64), word_hashes.offsets[1:], END_TOKEN
    )
    return Ragged(tokens, word_hashes.offsets + np.arange(len(word_hashes) + 1))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def flush_counts(chunks: list[np.ndarray]) -> Columns:
        tokens = np.concatenate(chunks)
        chunks.clear()
        tokens.sort()
        offsets = run_offsets(tokens)
        return tokens[offsets[:-1]], np.diff(offsets)

    buffer = []
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            buffer.append(_tokenize(texts).values)
            if sum(map(len, buffer)) >= TOKEN_COUNT_BATCH_SIZE:
                yield flush_counts(buffer)
    if buffer:
        yield flush_counts(buffer)


class Vocabulary:
    """Corpus totals and up to `head_size` of the most frequent tokens, built from a (`token`, `count`) table."""

    def __init__(self, token_counts: DataFrame, head_size: int):
        # Safe to collect: the number of distinct counts is less than sqrt(2 * total tokens).
        histogram = (
            token_counts.groupBy("count")
            .agg(F.count("*").alias("types"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        frequencies, n_types = (column.to_numpy() for column in histogram.columns)
        self.total = int(frequencies @ n_types)
        self.distinct = int(n_types.sum())
        self.smoothed_total = self.total + PSEUDO_COUNT * (self.distinct + 1)

        count_cutoff = int(frequencies[np.cumsum(n_types) > head_size].max(initial=0))
        head = token_counts.where(F.col("count") > count_cutoff).toArrow()
        head = head.sort_by([("count", "descending"), ("token", "ascending")])
        self.head = pd.Index(head["token"].to_numpy())
        self.counts = head["count"].to_numpy()
        self.rare_symbol = min(
            int(np.sum(self.counts >= MIN_SYMBOL_COUNT)), MAX_SYMBOLS
        )

    def symbol_weights(self) -> np.ndarray:
        """Return each symbol's smoothed count. The last symbol covers all rare words and the unknown token."""
        frequent_counts = self.counts[: self.rare_symbol]
        return np.append(
            frequent_counts + PSEUDO_COUNT,
            self.total
            - frequent_counts.sum()
            + PSEUDO_COUNT * (self.distinct - len(frequent_counts) + 1),
        )


def _encode(corpus: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as `symbols`, sum its head tokens' log smoothed counts, and list its other tokens in `tail`."""
    vocab_broadcast = broadcast_model(corpus.sparkSession, vocabulary)

    def encode(texts: Ragged, batch: pa.RecordBatch) -> Columns:
        vocab = vocab_broadcast.value
        tokens = _tokenize(texts)
        indices = vocab.head.get_indexer(tokens.values)
        symbols = np.where(
            indices < 0, vocab.rare_symbol, np.minimum(indices, vocab.rare_symbol)
        ).astype(SYMBOL_DTYPE)
        head_indices = tokens.with_values(indices).where(indices >= 0)
        log_counts = np.log10(vocab.counts[head_indices.values] + PSEUDO_COUNT)
        return [
            *batch.select(["doc_id", "held_out"]).columns,
            tokens.lengths,
            tokens.with_values(symbols == vocab.rare_symbol).sums(),
            head_indices.lengths,
            head_indices.with_values(log_counts).sums(np.float64),
            head_indices.with_values(
                log_counts * (head_indices.values >= vocab.rare_symbol)
            ).sums(np.float64),
            tokens.with_values(symbols).to_binary(),
            tokens.where(indices < 0).to_lists(),
        ]

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_rare long, n_head long, head_logs double, "
        "rare_head_logs double, symbols binary, tail array<long>"
    )
    return map_texts(corpus, encode, schema).withColumn(
        "doc_no", F.monotonically_increasing_id()
    )


def _aggregate_tail_tokens(encoded: DataFrame, token_counts: DataFrame) -> DataFrame:
    """For each document, count the tail tokens seen in training and sum the log smoothed counts of all tail tokens."""
    tail_tokens = lookup(
        encoded.select("doc_no", F.explode("tail").alias("token")),
        token_counts,
        "token",
    )
    log_counts = F.log10(F.coalesce("count", F.lit(0)) + PSEUDO_COUNT)
    return tail_tokens.groupBy("doc_no").agg(
        F.count("count").alias("n_tail_known"), F.sum(log_counts).alias("tail_logs")
    )


def _with_likelihood(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    model_broadcast = broadcast_model(encoded.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            log_likelihoods = np.empty(len(batch))
            for row_indices, sequences in iter_sequence_slices(batch["symbols"]):
                log_likelihoods[row_indices] = model_broadcast.value.log10_likelihoods(
                    sequences
                )
            yield *batch.drop_columns("symbols").columns, log_likelihoods

    return map_partitions(
        encoded, score, f"{encoded.drop('symbols').schema.toDDL()}, likelihood double"
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    states: int = 8,
    iterations: int = 4,
    head_size: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents that are not `held_out` and return every document's log10 probability as `score`.

    Tokens are ASCII-lowercased words followed by one end token. The output also includes `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and `base_score`, the log10 probability under a
    unigram model with additive smoothing of 0.1. At most `head_size` token counts are broadcast.

    Null or empty text yields only the end token. Rows where `held_out` is null are held out. Duplicate rows are
    counted and scored separately. If the training set is empty, every score is 0. Other input columns are dropped,
    and empty input produces empty output.
    """
    corpus = docs.select(
        doc_id(),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col("text").alias("text"),
    )
    train_texts = corpus.where("NOT held_out").select("text")
    partial_counts = map_partitions(
        train_texts, _count_tokens, "token long, count long"
    )
    with Workspace(docs.sparkSession) as workspace:
        token_counts = workspace.store(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        vocabulary = Vocabulary(token_counts, head_size)
        encoded = workspace.store(_encode(corpus, vocabulary))
        weights = vocabulary.symbol_weights()
        model = baum_welch(
            encoded.where("NOT held_out"),
            weights / weights.sum(),
            states,
            iterations,
            seed,
        )

        scored = _with_likelihood(encoded.drop("tail"), model).join(
            _aggregate_tail_tokens(encoded, token_counts), "doc_no", "left"
        )
        unigram_log_prob = (
            F.col("head_logs")
            + F.col("tail_logs")
            - F.col("n_tokens") * F.log10(F.lit(vocabulary.smoothed_total))
        )
        rare_log_prob = (
            F.col("rare_head_logs")
            + F.col("tail_logs")
            - F.col("n_rare") * F.log10(F.lit(weights[-1]))
        )
        return store(
            scored.fillna({"n_tail_known": 0, "tail_logs": 0.0}).select(
                "doc_id",
                "held_out",
                "n_tokens",
                (F.col("n_head") + F.col("n_tail_known")).alias("n_known"),
                F.lit(vocabulary.total).cast("long").alias("train_tokens"),
                unigram_log_prob.alias("base_score"),
                (F.col("likelihood") + rare_log_prob).alias("score"),
            )
        )
