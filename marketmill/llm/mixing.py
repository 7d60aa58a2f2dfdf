"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are shuffled, concatenated and split into blocks. Every output shard samples its per-source
block counts from a multinomial distribution. A source's n-th draw is mapped to a block through a pseudorandom
permutation, so each epoch uses every block once, and blocks are joined to their slots by index. The plan holds only
metadata; document text is not shuffled until an output that includes it is requested.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.columns import quoted
from marketmill.llm.frames import Workspace, doc_id, store, unpack_row, pack_row
from marketmill.llm.hashing import mix64
from marketmill.llm.kernels import Columns, map_partitions, make_text_udf
from marketmill.llm.ragged import Ragged, concat_ranges
from marketmill.llm.spans import Spans
from marketmill.llm.words import WORD_PATTERN, Words
from marketmill.operators.joins import lookup
from marketmill.runtime import literal_table, shuffle_partitions

Sources = Sequence[str | None]
Weights = Mapping[str | None, float] | Callable[[Sources], Mapping[str | None, float]]

# One row per source is collected to the driver and broadcast, like the weights. Exceeding this limit is an error.
MAX_SOURCES = 100_000

# Shards are sampled in independent sections of this size, each with its exact share of every source.
SHARDS_PER_SECTION = 64

# Duplicate rows are split into runs of at most this many copies, and each run is positioned independently.
RUN_COPIES = 4096

FEISTEL_ROUNDS = 4


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: float
) -> list[Fraction]:
    """Allocate the budget by weight, capping each source at `max_repeats` times its size and redistributing excess."""
    shares = [Fraction(weight) for weight in weights]
    caps = [Fraction(max_repeats) * size for size in sizes]
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(budget)
    remaining_shares = sum(shares)
    for source in sorted(
        (i for i, share in enumerate(shares) if share),
        key=lambda i: caps[i] / shares[i],
    ):
        targets[source] = min(
            caps[source], remaining_budget * shares[source] / remaining_shares
        )
        remaining_budget -= targets[source]
        remaining_shares -= shares[source]
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of [0, size), without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes - 1)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_no) ^ right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


class Schedule:
    """Assignment of blocks to slots. Each shard can be computed independently from the sizes, quotas and seed."""

    def __init__(
        self,
        sizes: Sequence[int],
        quotas: Sequence[int],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = np.array(sizes, np.int64)
        self.block_words = block_words
        self.seed = seed
        self.blocks = -(-self.sizes // block_words)
        self.whole_epochs, self.extra_words = np.divmod(
            np.array(quotas, np.int64), np.maximum(self.sizes, 1)
        )
        self.draws = self.whole_epochs * self.blocks - (
            -self.extra_words // block_words
        )
        self.shards = math.ceil(self.draws.sum() / shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts drawn by all earlier shards and by this shard."""
        start = shard - shard % SHARDS_PER_SECTION
        stop = min(start + SHARDS_PER_SECTION, self.shards)
        drawn = self.draws * start // self.shards
        limit = self.draws * stop // self.shards
        rng = np.random.default_rng([self.seed, 0, start])
        counts = 0
        for current in range(start, shard + 1):
            drawn = drawn + counts
            remaining = limit - drawn
            counts = np.zeros_like(remaining)
            # Sample in proportion to the remaining blocks so that the totals are exact.
            while shortfall := remaining.sum() // (stop - current) - counts.sum():
                available = remaining - counts
                counts += np.minimum(
                    rng.multinomial(shortfall, available / available.sum()), available
                )
        return drawn, counts

    def slots(self, shard: int) -> Columns:
        """Return the shard's slot assignments as (shard, slot, source_no, epoch, block, block_length) columns."""
        drawn, counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, draw_no = np.divmod(concat_ranges(drawn, counts), self.blocks[source])
        # A final partial epoch uses the source's short block only after all full blocks, and stops at the quota.
        is_partial = epoch == self.whole_epochs[source]
        pool_sizes = np.where(
            is_partial, self.sizes[source] // self.block_words, self.blocks[source]
        )
        keys = mix64(
            mix64(mix64(np.full(len(source), self.seed)) ^ source.astype(np.uint64))
            ^ epoch.astype(np.uint64)
        )
        block = draw_no.copy()
        in_pool = draw_no < pool_sizes
        block[in_pool] = permute(draw_no[in_pool], pool_sizes[in_pool], keys[in_pool])
        words_left = np.where(
            is_partial,
            self.extra_words[source] - draw_no * self.block_words,
            self.sizes[source] - block * self.block_words,
        )
        slot = np.random.default_rng([self.seed, 1, shard]).permutation(len(source))
        return (
            np.full(len(source), shard),
            slot,
            source,
            epoch,
            block,
            np.minimum(words_left, self.block_words),
        )


def _row_digest(docs: DataFrame) -> Column:
    """Return a 16-byte MD5 digest over all columns of a row."""
    values = [
        F.md5("text") if name.lower() == "text" else F.col(quoted(name))
        for name in docs.columns
    ]
    fields = (value.alias(str(i)) for i, value in enumerate(values))
    return F.unhex(F.md5(F.to_json(F.struct(*fields), {"timeZone": "UTC"}))).alias(
        "digest"
    )


def _keep_spans(texts: Ragged, spans: pa.Array) -> Columns:
    words = Words.of(texts)
    return [words.only(Spans.merged(spans, words.offsets).mask()).to_strings()]


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. `pieces` has one row per document span assigned to a shard slot."""

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, source size and target, and sampled word count (`taken`) including repeats."""
        sampled_words = self.pieces.groupBy("doc_no").agg(
            F.sum(F.col("stop") - F.col("start")).alias("taken")
        )
        joined = self.layout.join(sampled_words, "doc_no", "left").join(
            F.broadcast(self.sources), "source_no"
        )
        return joined.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and `epoch`, with the text reduced to the sampled words."""
        doc_spans = self.pieces.groupBy("digest", "doc_no", "epoch").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        )
        sampled_text = make_text_udf(_keep_spans, "text string")("row.text", "spans")
        return unpack_row(
            self._with_rows(doc_spans).withColumn("taken", sampled_text),
            "taken.text",
            "epoch",
        )

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with the block's source and its words joined by spaces."""
        piece = F.struct("shard", "slot", "source_no", "offset", "start", "stop")
        by_document = self.pieces.groupBy("digest", "doc_no").agg(
            F.collect_list(piece).alias("pieces")
        )
        words = F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0)
        exploded = (
            self._with_rows(by_document)
            .select(words.alias("words"), "pieces")
            .select("words", F.inline("pieces"))
        )
        phrase = F.array_join(
            F.slice("words", F.col("start") + 1, F.col("stop") - F.col("start")), " "
        )
        phrases = F.array_sort(F.collect_list(F.struct("offset", "phrase")))["phrase"]
        blocks = exploded.withColumn("phrase", phrase).groupBy(
            "shard", "slot", "source_no"
        )
        texts = blocks.agg(F.array_join(phrases, " ").alias("text"))
        return texts.join(F.broadcast(self.sources), "source_no").select(
            "shard", "slot", "source", "text"
        )

    def _with_rows(self, df: DataFrame) -> DataFrame:
        distinct_docs = pack_row(self.docs, _row_digest(self.docs)).dropDuplicates(
            ["digest"]
        )
        # A skew-tolerant join costs an extra shuffle of the text, so use it only if a row is heavily duplicated.
        if self.layout.where("run > 0").isEmpty():
            return distinct_docs.join(df, "digest")
        return lookup(df, distinct_docs, "digest", "inner")


def _count_words_by_source(doc_sizes: DataFrame) -> dict[str | None, int]:
    """Return the word count per source, sorted by source in code point order with null last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _group_duplicate_rows(doc_sizes: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one row per `run`, with the run length in `copies`."""
    counts = doc_sizes.groupBy("doc_id", "digest", "source_no", "size").count()
    runs = counts.withColumn(
        "run", F.explode(F.expr(f"sequence(0, (count - 1) DIV {RUN_COPIES})"))
    )
    return runs.withColumn(
        "copies", F.least(F.col("count") - F.col("run") * RUN_COPIES, F.lit(RUN_COPIES))
    )


def _assign_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word `offset` within its source, using a striped prefix sum to avoid one task per source."""
    rank = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "digest", "run"), 33)
    runs = _group_duplicate_rows(doc_sizes).withColumn(
        "words", F.col("size") * F.col("copies")
    )
    striped = runs.withColumns(
        {"rank": rank, "stripe": F.shiftright(rank * shuffle_partitions(doc_sizes), 31)}
    )

    def sum_preceding_words(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("words").over(window) - F.col("words")

    stripe_keys = ["source_no", "stripe"]
    totals = striped.groupBy(*stripe_keys).agg(F.sum("words").alias("words"))
    stripe_offsets = totals.select(
        *stripe_keys, sum_preceding_words(["source_no"], "stripe").alias("base")
    )
    run_offset = F.col("base") + sum_preceding_words(
        stripe_keys, "rank", "digest", "run"
    )
    with_offsets = striped.join(stripe_offsets, stripe_keys).withColumn(
        "run_offset", run_offset
    )
    copies = with_offsets.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return copies.selectExpr(
        "doc_id",
        "digest",
        "run",
        "source_no",
        "size",
        "run_offset + copy * size AS offset",
    )


def _join_blocks(layout: DataFrame, schedule: Schedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    num_partitions = min(
        schedule.shards // SHARDS_PER_SECTION + 1, shuffle_partitions(layout)
    )
    slots = map_partitions(
        layout.sparkSession.range(schedule.shards, numPartitions=num_partitions),
        generate_slots,
        "shard int, slot int, source_no int, epoch int, block long, block_length long",
    )
    block_words = schedule.block_words
    block_ids = F.expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    pieces = (
        layout.where("size > 0")
        .withColumn("block", F.explode(block_ids))
        .join(slots, ["source_no", "block"])
    )
    block_start = F.col("block") * block_words - F.col("offset")
    start = F.greatest(block_start, F.lit(0))
    stop = F.least(block_start + F.col("block_length"), "size")
    return pieces.withColumns(
        {"start": start.cast("int"), "stop": stop.cast("int")}
    ).where("start < stop")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_repeats: float = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `scale` times the total word count, allocated to each `source` by weight, to the nearest word.

    `weights` maps sources to weights, or is a function that builds the mapping from the sorted sources. Sources
    without a weight are excluded. Each source is capped at `max_repeats` epochs, and the excess is redistributed.

    Null is treated as a separate source. Null or empty texts are never sampled, and long texts span several blocks.
    Duplicate rows are counted individually, and ids may be null. Empty input produces an empty mix. The result is
    deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    size = make_text_udf(lambda texts: [Words.of(texts).counts], "size long")("text")[
        "size"
    ]
    columns = (
        doc_id(),
        _row_digest(docs),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.store(docs.select(*columns))
        totals = _count_words_by_source(doc_sizes)
        names, sizes = list(totals), list(totals.values())
        weights = weights(names) if callable(weights) else weights
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("weights cannot be negative")
        targets = allocate_capped_targets(
            sizes,
            [weights.get(name, 0) for name in names],
            scale * sum(sizes),
            max_repeats,
        )
        sources = literal_table(
            docs.sparkSession,
            zip(names, range(len(names)), sizes, map(float, targets), strict=True),
            "source string, source_no int, source_size long, target double",
        )
        with_source_no = lookup(
            doc_sizes,
            sources,
            "source",
            "inner",
            match_nulls=["source"],
            broadcast=True,
        )
        layout = store(
            _assign_word_offsets(with_source_no, seed).withColumn(
                "doc_no", F.monotonically_increasing_id()
            )
        )
    schedule = Schedule(
        sizes, [round(target) for target in targets], block_words, shard_blocks, seed
    )
    return MixPlan(docs, sources, layout, _join_blocks(layout, schedule))
