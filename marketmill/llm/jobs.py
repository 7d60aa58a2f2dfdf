"""Reports that each apply one corpus operator to a full table in a source folder.

They return counts and checksums instead of text, which makes runs easy to compare.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm.bpe import count_tokens
from marketmill.llm.language_model import score_documents
from marketmill.llm.line_crf import LineModel
from marketmill.llm.mixing import Sources, mix_sources
from marketmill.llm.near_duplicates import find_near_duplicates
from marketmill.llm.neighbours import find_nearest_neighbours
from marketmill.llm.packing import pack_documents
from marketmill.llm.quality import LINE_FEATURES, evaluate_quality, train_line_model
from marketmill.llm.sharding import shard_by_bytes
from marketmill.llm.suffix_array import remove_repeated_bytes
from marketmill.llm.suffix_trees import remove_repeated_passages
from marketmill.sources import files

logger = logging.getLogger(__name__)

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(files.join(folder, f"{name}.parquet")))


def cyclic_weights(sources: Sources) -> dict[str | None, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {name: index % 3 + 1 for index, name in enumerate(sources)}


def fit_line_model_from_labels(docs: DataFrame, source: str) -> LineModel:
    """Fit a line model to the `labels` table. If it is missing, return a model that labels every line as content."""
    if files.exists(docs.sparkSession, files.join(source, "labels.parquet")):
        return train_line_model(docs, read_table(docs.sparkSession, source, "labels"))
    logger.warning(
        "no table labels in %s, so only the base rules judge quality", source
    )
    return LineModel.neutral(len(LINE_FEATURES))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of words each document contributes to a corpus-sized mix with cyclic source weights 1, 2, 3."""
    return mix_sources(read_table(spark, source, "documents"), cyclic_weights).usage()


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing passages of 50 or more words that appear in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on two-word shingles."""
    clusters = find_near_duplicates(
        read_table(spark, source, "documents"), shingle_words=2
    ).labelled()
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(
    spark: SparkSession, source: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, source, "documents"), tokenizer)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using a line model fitted to the `labels` table."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return evaluate_quality(docs, fit_line_model_from_labels(docs, source)).drop("text")


def byte_shards(spark: SparkSession, source: str, shards: int = 16) -> DataFrame:
    """Report each document's shard and position after shuffling into shards of roughly equal byte size."""
    return shard_by_bytes(
        read_table(spark, source, "documents").select("doc_id", "text"), shards
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(
    spark: SparkSession, source: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Report each document chunk's position in the packed 2048-token sequences and a checksum of its token IDs."""
    docs = read_table(spark, source, "documents")
    chunks = pack_documents(
        docs, tokenizer, end_id=END_ID, capacity=CONTEXT_TOKENS, with_ids=False
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_no",
    )


def vector_search(spark: SparkSession, source: str, query_every: int = 50) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose ID is divisible by `query_every`."""
    vectors = read_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0)
    )


def lm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a language model trained on a 90% split and with a unigram baseline."""
    return score_documents(
        read_table(spark, source, "documents"),
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0,
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing substrings of 200 or more bytes that repeat anywhere in the corpus."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    summary_columns = F.size("removed_spans").cast("long").alias("n_spans"), F.sha2(
        "kept_bytes", 256
    ).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_columns)
