"""Build packed training sequences from raw documents: quality filtering, deduplication, source mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the source directory. All stages except the last
preserve the input columns and recompute `n_chars` when they modify the text. See the individual operators for how
nulls, duplicate rows and very long texts are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.columns import quoted
from marketmill.llm.frames import store
from marketmill.llm.jobs import (
    CONTEXT_TOKENS,
    END_ID,
    PACKING_TOKENIZER,
    cyclic_weights,
    fit_line_model_from_labels,
    read_table,
)
from marketmill.llm.mixing import mix_sources
from marketmill.llm.near_duplicates import find_near_duplicates
from marketmill.llm.packing import pack_documents
from marketmill.llm.quality import evaluate_quality
from marketmill.llm.suffix_trees import remove_repeated_passages

INPUT_COLUMNS = ("doc_id", "text", "source")


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and copy all columns except `text` into a struct so outputs cannot overwrite them."""
    passthrough_cols = (F.col(quoted(name)) for name in docs.columns if name != "text")
    return docs.select(
        *(name for name in INPUT_COLUMNS if name in docs.columns),
        F.struct(*passthrough_cols).alias("others")
    )


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, *, new_text: bool
) -> DataFrame:
    overrides = {"text": F.col("text")}
    if new_text and "n_chars" in docs.columns:
        overrides["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return result_df.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are mostly boilerplate or fail the base quality rules, including null and empty texts."""
    model = fit_line_model_from_labels(docs, sf_dir)
    return _restore_columns(
        evaluate_quality(_pack_passthrough_columns(docs), model).where("kept"),
        docs,
        new_text=False,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (5-word shingles, 0.8 similarity), keeping one row with the lowest ID per cluster."""
    return find_near_duplicates(docs).survivors()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that occur in an earlier document, dropping documents that lose every word."""
    deduplicated_df = remove_repeated_passages(_pack_passthrough_columns(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _restore_columns(deduplicated_df, docs, new_text=True)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, trim or drop documents to match cyclic source weights of 1, 2, 3. Copies keep the original ID."""
    return _restore_columns(
        mix_sources(_pack_passthrough_columns(docs), cyclic_weights).documents(),
        docs,
        new_text=True,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and its position in a packed sequence of up to 2048 tokens.

    `doc_no` distinguishes copies of the same document.
    """
    return pack_documents(
        docs, PACKING_TOKENIZER, end_id=END_ID, capacity=CONTEXT_TOKENS
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
