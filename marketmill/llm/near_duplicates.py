"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Several independent trees recursively partition the distinct texts: each node picks a MinHash token and routes its
texts to children by that token's value. Similar texts tend to follow the same path. Once a node is small enough,
its texts are compared pairwise, first by their sketches and then by their full shingle sets.

Only the connected components are needed, so texts in the same component are not compared again and the full list of
similar pairs is never materialized. Each text is first verified against its best candidate, which connects even very
large groups at linear cost. An exhaustive pass then covers the remaining unconnected pairs, in tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.components import (
    find_local_components,
    find_connected_components,
    relabel,
)
from marketmill.llm.frames import (
    Workspace,
    doc_id,
    bloom_filter_rows,
    store,
    text_digest,
    unpack_row,
    pack_row,
)
from marketmill.llm.hashing import mix64
from marketmill.llm.kernels import (
    SLICE_BYTES,
    Columns,
    iter_bounded_slices,
    map_groups,
    map_texts,
    iter_text_slices,
)
from marketmill.llm.ragged import Ragged, run_offsets
from marketmill.llm.shingles import (
    compute_minhash_tokens,
    pairwise_intersection_sizes,
    build_shingle_sets,
)
from marketmill.llm.words import WORD_PATTERN
from marketmill.operators.joins import lookup, union_all

NUM_MINHASH_TOKENS = 128

# Depths at which node sizes are checked. Texts that still share a large node at the last depth are nearly all similar.
TREE_DEPTHS = (2, 4, 6)

# Fraction of the false negative budget allotted to the sketch comparison; the remainder goes to the trees.
SKETCH_FALSE_NEGATIVE_RATE = 0.001

MEMBER_SCHEMA = "cluster long, component long, digest binary"


def plan_search(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of trees and the minimum number of matching tokens for a candidate pair.

    These achieve `recall` even for a pair exactly at the threshold whose nodes are split to the maximum depth.
    """
    pmf = [
        math.comb(NUM_MINHASH_TOKENS, n)
        * threshold**n
        * (1 - threshold) ** (NUM_MINHASH_TOKENS - n)
        for n in range(NUM_MINHASH_TOKENS + 1)
    ]
    min_matches = sum(
        cdf <= SKETCH_FALSE_NEGATIVE_RATE * (1 - recall) for cdf in accumulate(pmf)
    )

    def estimate_recall(num_trees: int) -> float:
        return sum(
            pmf[n]
            * (1 - (1 - (n / NUM_MINHASH_TOKENS) ** TREE_DEPTHS[-1]) ** num_trees)
            for n in range(min_matches, NUM_MINHASH_TOKENS + 1)
        )

    return (
        next(
            num_trees for num_trees in count(1) if estimate_recall(num_trees) >= recall
        ),
        min_matches,
    )


@dataclass(frozen=True)
class SimilaritySearch:
    """Similarity join parameters and the kernels that run on the executors."""

    shingle_words: int
    threshold: Fraction
    trees: int
    agreement: int
    node_size: int
    seed: int

    def sketch(self, texts: Ragged, batch: pa.RecordBatch) -> Columns:
        """Compute each text's shingle count, sketch (one byte per token) and node ids per tree at `TREE_DEPTHS`."""
        shingles = build_shingle_sets(texts, self.shingle_words)
        tokens = compute_minhash_tokens(shingles, NUM_MINHASH_TOKENS, self.seed)
        nodes = np.tile(mix64(np.arange(self.trees)), (len(shingles), 1))
        path = []
        for depth in range(1, TREE_DEPTHS[-1] + 1):
            nodes = mix64(
                nodes
                ^ np.take_along_axis(
                    tokens, (nodes % NUM_MINHASH_TOKENS).astype(np.int64), axis=1
                )
            )
            if depth in TREE_DEPTHS:
                path.append(nodes.view(np.int64))
        paths = pa.FixedSizeListArray.from_arrays(
            np.stack(path, axis=2).ravel(), len(TREE_DEPTHS)
        )
        sketches = Ragged(
            tokens.astype(np.uint8).ravel(),
            np.arange(len(shingles) + 1) * NUM_MINHASH_TOKENS,
        )
        paths_by_text = pa.FixedSizeListArray.from_arrays(paths, self.trees)
        return (
            batch["doc_id"],
            batch["digest"],
            shingles.lengths,
            sketches.to_binary(),
            paths_by_text,
        )

    def _candidates(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tile's candidate row pairs from different components, with their matching token counts."""
        tiles, components, sizes = (
            batch[name].to_numpy() for name in ("tile", "component", "n_shingles")
        )
        sketches = Ragged.of_bytes(batch["sketch"]).values.reshape(
            -1, NUM_MINHASH_TOKENS
        )
        rows = np.arange(len(tiles))
        tile_ends = np.searchsorted(tiles, tiles, "right")
        for offset in count(1):
            rows = rows[rows + offset < tile_ends[rows]]
            left = rows[components[rows] != components[rows + offset]]
            pair_sizes = sizes[left], sizes[left + offset]
            left = left[self._similar(np.minimum(*pair_sizes), np.maximum(*pair_sizes))]
            match_counts = (sketches[left] == sketches[left + offset]).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = match_counts >= self.agreement
            yield left[is_candidate], left[is_candidate] + offset, match_counts[
                is_candidate
            ]
            if not len(rows):
                return

    def _similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def best_partners(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's best candidate by sketch similarity, among those with a smaller component id."""
        components = batch["component"].to_numpy()
        best_counts = np.zeros(len(batch), np.int32)
        best_rows = np.full(len(batch), -1)
        for left, right, match_counts in self._candidates(batch):
            for src, dst in ((left, right), (right, left)):
                is_better = (components[dst] < components[src]) & (
                    match_counts >= best_counts[src]
                )
                best_counts[src[is_better]], best_rows[src[is_better]] = (
                    match_counts[is_better],
                    dst[is_better],
                )
        rows = np.flatnonzero(best_rows >= 0)
        members = batch.select(["component", "digest"]).to_struct_array()
        return members.take(rows), members.take(best_rows[rows]), best_counts[rows]

    def clusters(self, batch: pa.RecordBatch) -> Columns:
        """Cluster each tile's texts by candidate pairs. The same set of texts gets the same cluster id in any tree."""
        left, right, _ = map(np.concatenate, zip(*self._candidates(batch), strict=True))
        roots = find_local_components(len(batch), left, right)
        cluster_ids = np.zeros(len(batch), np.uint64)
        np.add.at(cluster_ids, roots, mix64(batch["text_no"].to_numpy()))
        rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
        return [
            cluster_ids[roots[rows]].view(np.int64),
            *batch.select(["component", "digest"]).take(rows).columns,
        ]

    def confirm(self, batch: pa.RecordBatch) -> Columns:
        """Verify exact Jaccard similarity within each cluster and return spanning edges for the similar texts."""
        components = batch["component"].to_numpy()
        clusters = Ragged(
            pc.binary_length(batch["text"]).to_numpy(),
            run_offsets(batch["cluster"].to_numpy()),
        )
        roots = np.arange(len(batch))
        for chunk in iter_bounded_slices(clusters.sums(), SLICE_BYTES):
            offsets = clusters.offsets[chunk.start : chunk.stop + 1]
            slices = iter_text_slices(batch["text"][offsets[0] : offsets[-1]])
            shingles = reduce(
                Ragged.followed_by,
                (build_shingle_sets(texts, self.shingle_words) for _, texts in slices),
            )
            for start, stop in pairwise(offsets):
                cluster = shingles.between(start - offsets[0], stop - offsets[0])
                intersections = pairwise_intersection_sizes(cluster)
                sizes = cluster.lengths
                edges = np.nonzero(
                    self._similar(intersections, sizes + sizes[:, None] - intersections)
                )
                roots[start:stop] = start + find_local_components(stop - start, *edges)
        needs_merge = components != components[roots]
        return components[needs_merge], components[roots[needs_merge]]


def _assign_leaf_nodes(
    texts: DataFrame, node_size: int, workspace: Workspace
) -> DataFrame:
    """Follow each path to its first node within `node_size`, or its last. Drop singletons, which yield no pairs."""
    members = texts.where("n_shingles > 0").select(
        "text_no", F.explode("paths").alias("path")
    )
    leaves = []
    for level in range(len(TREE_DEPTHS)):
        remaining_path = F.slice("path", 2, len(TREE_DEPTHS))
        members = members.select(
            "text_no", F.col("path")[0].alias("node"), remaining_path.alias("path")
        )
        sizes = (
            members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        )
        members = workspace.store(lookup(members, sizes, "node", "inner"))
        is_leaf = (F.col("size") <= node_size) | F.lit(level == len(TREE_DEPTHS) - 1)
        leaves.append(members.where(is_leaf))
        members = members.where(~is_leaf)
        if members.isEmpty():
            break
    return union_all(leaves).select(
        "node", "size", "text_no", F.col("text_no").alias("component")
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep members of nodes with multiple components. `strays` counts those outside the largest component, `main`."""
    members = members.select("node", "text_no", "component")
    node_stats = (
        members.groupBy("node", "component")
        .count()
        .groupBy("node")
        .agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.max(F.struct("count", "component"))["component"].alias("main"),
        )
    )
    return lookup(members, node_stats.where("strays > 0"), "node", "inner")


def _with_sketches(members: DataFrame, texts: DataFrame, tile: Column) -> DataFrame:
    joined = (
        members.join(texts, "text_no")
        .withColumn("tile", tile)
        .withColumn("tile", F.xxhash64("node", "tile"))
    )
    return joined.select(
        "tile", "text_no", "component", "digest", "n_shingles", "sketch"
    )


def _select_candidate_pairs(
    members: DataFrame, texts: DataFrame, search: SimilaritySearch, attempt: int
) -> DataFrame:
    """Pair each text with its best candidate, if any, as a two-row cluster. Large nodes are split into random tiles."""
    block = F.pmod(
        F.xxhash64("text_no", "node", F.lit(attempt)),
        F.ceil(F.col("size") / search.node_size),
    )
    member_type = "struct<component: long, digest: binary>"
    candidates = map_groups(
        _with_sketches(members, texts, block),
        "tile",
        search.best_partners,
        f"own {member_type}, other {member_type}, shared int",
    )
    pairs = candidates.groupBy("own").agg(
        F.max(F.struct("shared", "other"))["other"].alias("other")
    )
    return pairs.select(
        F.xxhash64("own").alias("cluster"), F.inline(F.array("own", "other"))
    )


def _build_remaining_clusters(
    members: DataFrame, texts: DataFrame, search: SimilaritySearch
) -> DataFrame:
    """Cluster all remaining candidate pairs, comparing each block outside a node's main component with all others."""
    salt = F.xxhash64("text_no", "node")
    minor_blocks = F.ceil(F.col("strays") / search.node_size)
    main_blocks = F.ceil((F.col("size") - F.col("strays")) / search.node_size)
    is_minor = F.col("component") != F.col("main")
    block = F.when(is_minor, F.pmod(salt, minor_blocks)).otherwise(
        minor_blocks + F.pmod(salt, main_blocks)
    )
    other_blocks = F.array_remove(
        F.sequence(
            F.lit(0), minor_blocks + F.when(is_minor, main_blocks).otherwise(0) - 1
        ),
        block,
    )
    block_pair_ids = F.transform(
        other_blocks,
        lambda other: F.xxhash64(F.least(block, other), F.greatest(block, other)),
    )
    tiles = F.when(F.col("size") > search.node_size, block_pair_ids).otherwise(
        F.array(F.lit(0))
    )
    return map_groups(
        _with_sketches(members, texts, F.explode(tiles)),
        "tile",
        search.clusters,
        MEMBER_SCHEMA,
    ).distinct()


def _merge_similar_components(
    clusters: DataFrame,
    corpus: DataFrame,
    search: SimilaritySearch,
    workspace: Workspace,
) -> list[DataFrame]:
    """Join the clusters to their texts and merge components connected by a verified match."""
    clusters = workspace.store(clusters)
    if clusters.isEmpty():
        return []
    candidate_texts = bloom_filter_rows(
        corpus.select("digest", "text"), clusters, "digest"
    )
    members = lookup(
        clusters, candidate_texts.dropDuplicates(["digest"]), "digest", "inner"
    )
    return find_connected_components(
        map_groups(
            members.drop("digest"), "cluster", search.confirm, "left long, right long"
        ),
        workspace,
    )


def _assign_components(docs: DataFrame, search: SimilaritySearch) -> DataFrame:
    """Return `n_shingles` and `component_id` per distinct text. `leads` flags each component's representative."""
    corpus = docs.select(doc_id(), text_digest(), F.col("text").alias("text"))
    sketches = map_texts(
        corpus,
        search.sketch,
        "doc_id long, digest binary, n_shingles long, sketch binary, paths array<array<long>>",
    )
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        *(F.first(name).alias(name) for name in ("n_shingles", "sketch", "paths")),
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(
            distinct_texts.withColumn("text_no", F.monotonically_increasing_id())
        )
        members, merges, pending_pairs = (
            _assign_leaf_nodes(texts, search.node_size, workspace),
            [],
            math.inf,
        )
        for attempt in count():
            new_merges = _merge_similar_components(
                _select_candidate_pairs(members, texts, search, attempt),
                corpus,
                search,
                workspace,
            )
            members, merges = (
                workspace.store(
                    _filter_unresolved_members(
                        relabel(members, "component", new_merges)
                    )
                ),
                merges + new_merges,
            )
            # Repeat while each attempt halves the pairs in nodes with more than one block outside the main component.
            oversized = members.where(F.col("strays") > search.node_size)
            previous_pairs, pending_pairs = (
                pending_pairs,
                oversized.agg(F.sum("strays")).first()[0],
            )
            if not pending_pairs or pending_pairs > previous_pairs / 2:
                break
        merges += _merge_similar_components(
            _build_remaining_clusters(members, texts, search), corpus, search, workspace
        )

        labelled = relabel(
            texts.withColumn("component", F.col("text_no")), "component", merges
        )
        representative = F.min(
            F.struct(F.isnull("first_id"), "first_id", "digest")
        ).alias("leader")
        joined = lookup(
            labelled, labelled.groupBy("component").agg(representative), "component"
        )
        output_exprs = (
            "leader.first_id AS component_id",
            "leader.digest = digest AS leads",
        )
        return store(joined.selectExpr("digest", "n_shingles", *output_exprs))


@dataclass(frozen=True)
class NearDuplicates:
    """The result of `find_near_duplicates`."""

    docs: DataFrame
    texts: DataFrame

    def labelled(self) -> DataFrame:
        """Add `n_shingles`, `component_id` (the group's smallest id) and `kept` (whether the document has that id)."""
        joined = lookup(
            pack_row(self.docs, doc_id(), text_digest()), self.texts, "digest"
        )
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        is_representative = component_id.eqNullSafe(F.col("doc_id"))
        return unpack_row(
            joined,
            "n_shingles",
            component_id.alias("component_id"),
            is_representative.alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one row per group, keeping a row with the smallest id even if that row is repeated."""
        fallback_key = F.to_json(F.struct("doc_id", "text")).cast("binary")
        dedup_key = F.when(F.col("text").rlike(WORD_PATTERN), text_digest()).otherwise(
            fallback_key
        )
        min_id_row = F.min_by("row", F.struct(F.isnull("row.doc_id"), "row.doc_id"))
        distinct_docs = (
            pack_row(self.docs, dedup_key.alias("digest"))
            .groupBy("digest")
            .agg(min_id_row.alias("row"))
        )
        return unpack_row(
            distinct_docs.join(self.texts.where("NOT leads"), "digest", "left_anti")
        )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    node_size: int = 256,
    seed: int = 0,
) -> NearDuplicates:
    """Transitively group documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Each matching pair is found with probability at least `recall` and verified on the full shingle sets. Matching is
    case-insensitive for ASCII letters. A text with fewer than `shingle_words` words forms a single shingle.

    Null texts and texts without words never match. Duplicate rows belong to the same group, while rows that share
    only an id are separate documents. Null ids sort last, so a group's id is null only if all its ids are null.
    Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    search = SimilaritySearch(
        shingle_words, exact_threshold, *plan_search(threshold, recall), node_size, seed
    )
    return NearDuplicates(docs, _assign_components(docs, search))
