"""Filter documents by quality using heuristic rules and line-level classification.

A conditional random field (CRF) labels each line as content or boilerplate from its surface features and the labels
of adjacent lines. It uses no vocabulary features, so one model works for all languages with space-delimited words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import doc_id, with_struct_fields
from marketmill.llm.hashing import hash_windows, mix64
from marketmill.llm.kernels import Columns, map_texts, make_text_udf
from marketmill.llm.line_crf import LineModel
from marketmill.llm.ragged import Ragged, coverage_mask, concat_ranges
from marketmill.llm.words import Words, build_byte_lookup, in_range

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?"

REPEAT_WINDOW = 5

LINE_FEATURES = (
    "one",
    "log of the characters per word",
    "share of symbols",
    "share of punctuation",
    "share of capitals",
    "share of digits",
    "share of words in repeated windows",
    "share of words that are a bare symbol",
    "equals an earlier line",
)

# Training sequences concatenate short runs of lines so that they contain label transitions, as real pages do.
RUN_LINES = 8
SEQUENCE_LINES = 32


def _repeated_window_mask(words: Ragged) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    counts = np.maximum(words.lengths - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = hash_windows(words.values, REPEAT_WINDOW)[starts] ^ np.repeat(
        mix64(np.arange(len(words))), counts
    )
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order[duplicates]] = is_repeated[order[duplicates + 1]] = True
    return coverage_mask(
        starts[is_repeated], starts[is_repeated] + REPEAT_WINDOW, len(words.values)
    )


class LineStats:
    """Statistics for each non-blank line. The lines of text `t` start at `offsets[t]`."""

    def __init__(self, texts: Ragged):
        data, words = texts.values, Words.of(texts)
        edges = np.union1d(texts.offsets, np.flatnonzero(data == ord("\n")) + 1)
        first_words = np.searchsorted(words.starts, edges)
        non_blank = np.flatnonzero(np.diff(first_words))
        starts = edges[non_blank]
        stops = edges[non_blank + 1] - (data[edges[non_blank + 1] - 1] == ord("\n"))
        byte_offsets = np.append(starts, len(data))
        word_offsets = np.append(first_words[non_blank], len(words.starts))

        def count_bytes(*masks: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(np.any(masks, axis=0)), byte_offsets)
            )

        self.offsets = np.searchsorted(starts, texts.offsets)
        self.words = np.diff(word_offsets)
        continuation_bytes = count_bytes(in_range(data, "\x80", "\xbf"))
        self.characters = (
            Ragged(words.stops - words.starts, word_offsets).sums() - continuation_bytes
        )
        self.symbols = count_bytes(*(data == byte for byte in SYMBOLS.encode()))
        self.punctuation = count_bytes(*(data == byte for byte in PUNCTUATION.encode()))
        self.capitals = count_bytes(in_range(data, "A", "Z"))
        self.digits = count_bytes(in_range(data, "0", "9"))
        self.repeat_words = Ragged(
            _repeated_window_mask(words.hashes()), word_offsets
        ).sums()
        is_separator = (words.stops - words.starts == 1) & build_byte_lookup(SYMBOLS)[
            data[words.starts]
        ]
        self.separators = Ragged(is_separator, word_offsets).sums()

        lines_and_gaps = Ragged(
            data, np.append(np.column_stack([starts, stops]), len(data))
        )
        line_codes = (
            lines_and_gaps.to_binary().dictionary_encode().indices.to_numpy()[::2]
        )
        self.is_duplicate = np.ones(len(starts), bool)
        self.is_duplicate[
            np.unique(texts.row_of(starts) << 32 | line_codes, return_index=True)[1]
        ] = False

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        return Ragged(counts, self.offsets).sums()

    def features(self) -> np.ndarray:
        """Return `LINE_FEATURES` per line, scaled by sqrt(word count) because longer lines are stronger evidence."""
        characters = np.maximum(self.characters, 1)
        ratios = [
            count / characters
            for count in (self.symbols, self.punctuation, self.capitals, self.digits)
        ]
        ratios += [self.repeat_words / self.words, self.separators / self.words]
        unscaled = np.column_stack(
            [
                np.ones(len(characters)),
                np.log(characters / self.words),
                *ratios,
                self.is_duplicate,
            ]
        )
        return unscaled * np.sqrt(self.words)[:, None]


def _sample_line_runs(texts: Ragged, batch: pa.RecordBatch) -> Columns:
    """Return the features of one run of consecutive lines per text, using `draw` to pick the starting line."""
    stats = LineStats(texts)
    lengths = np.minimum(np.diff(stats.offsets), RUN_LINES)
    starts = stats.offsets[:-1] + batch["draw"].to_numpy() % (
        np.diff(stats.offsets) - lengths + 1
    )
    features = Ragged(stats.features().ravel(), stats.offsets * len(LINE_FEATURES))
    runs = features.cut(
        starts * len(LINE_FEATURES), (starts + lengths) * len(LINE_FEATURES)
    )
    return batch["draw"], batch["is_good"], runs.to_lists()


def train_line_model(
    docs: DataFrame, labels: DataFrame, *, max_documents: int = 4000, seed: int = 0
) -> LineModel:
    """Fit the line model on a random sample of at most `max_documents` labelled documents.

    `labels` has columns `doc_id` and `quality` (1 for content, 0 for boilerplate). Null and conflicting labels are
    ignored. Unless the sample contains both classes, the returned model classifies every line as content.
    """
    valid_labels = labels.select(
        doc_id(), F.col("quality").cast("boolean").alias("is_good")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.every("is_good").alias("is_good"), F.some("is_good").alias("any_good")
    )
    sampled_labels = (
        doc_labels.where("is_good = any_good")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_documents)
    )
    examples = docs.select(doc_id(), F.col("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hashed_examples = examples.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    runs = map_texts(
        hashed_examples,
        _sample_line_runs,
        "draw long, is_good boolean, features array<double>",
    )
    sample = runs.orderBy("draw").limit(max_documents).toArrow()

    features = Ragged.of_lists(sample["features"].combine_chunks())
    is_content = np.repeat(
        sample["is_good"].to_numpy(), features.lengths // len(LINE_FEATURES)
    )
    if is_content.all() or not is_content.any():
        return LineModel.neutral(len(LINE_FEATURES))
    shape = -(-len(is_content) // SEQUENCE_LINES), SEQUENCE_LINES
    return LineModel.fit(
        np.resize(features.values, (*shape, len(LINE_FEATURES))),
        np.resize(is_content, shape),
    )


def evaluate_quality(
    docs: DataFrame,
    model: LineModel,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics and a `kept` flag in a single scan, without a shuffle.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in five-word windows that repeat within the text).
    `base_failed` flags documents with too few words or too many repeated words. The rest are kept if their
    `content_share`, the fraction of words in content lines, is at least `min_content_share`.

    Null and empty texts get zero counts and fail. Rows are evaluated independently, so ids, duplicates and other
    columns do not affect the result. Empty input produces empty output.
    """

    def score_texts(texts: Ragged) -> Columns:
        stats = LineStats(texts)
        words, characters, symbols, duplicates, repeats = map(
            stats.per_text,
            (
                stats.words,
                stats.characters,
                stats.symbols,
                stats.is_duplicate,
                stats.repeat_words,
            ),
        )
        share = stats.per_text(
            stats.words * model.decode(stats.features(), stats.offsets)
        ) / np.maximum(words, 1)
        failed = (words < min_words) | (100 * repeats > max_repeat_percent * words)
        return (
            words,
            characters,
            symbols,
            duplicates,
            repeats,
            failed,
            ~failed & (share >= min_content_share),
            share,
        )

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double"
    )
    return with_struct_fields(docs, make_text_udf(score_texts, schema)("text"))
