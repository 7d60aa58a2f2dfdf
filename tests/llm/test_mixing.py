from collections import Counter

import numpy as np
import pytest

from marketmill.llm import jobs, mixing
from marketmill.llm.mixing import (
    Schedule,
    allocate_capped_targets,
    mix_sources,
    permute,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_rows, split_words


def redistribute_capped_shares(sizes: dict, weights: dict) -> dict:
    capped = {}
    while uncapped := [name for name in sizes if name not in capped]:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if rate * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: rate * weights[name] for name in uncapped}
        capped |= newly_capped
    return capped


def test_every_source_meets_its_target(spark, corpus):
    rows = read_rows(corpus, columns=("doc_id", "text", "source"))
    sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_capped_shares(
        sizes, jobs.cyclic_weights(sorted(sizes.keys() - {None}) + [None])
    )
    result = jobs.source_mix(spark, corpus).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        sampled_counts[row.source] += row.taken
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_and_documents_contain_sampled_words_regardless_of_partitioning(
    table, configure
):
    rows = [
        (n, "\n".join(f"{n}:{word}" for word in range(n % 23)), "abbbc"[n % 5])
        for n in range(60)
    ]
    docs = table(rows + rows[:3], "doc_id long, text string, source string")
    mix = mix_sources(docs, {"a": 1, "b": 1}, block_words=8, shard_blocks=5)
    blocks = mix.blocks().collect()
    block_word_counts = Counter(
        word for block in blocks for word in split_words(block.text)
    )
    assert (
        Counter(
            word for row in mix.documents().collect() for word in split_words(row.text)
        )
        == block_word_counts
    )
    assert block_word_counts.total() == sum(row.taken for row in mix.usage().collect())
    assert {block.source for block in blocks} == {"a", "b"}
    assert sum(len(split_words(block.text)) != 8 for block in blocks) <= 4

    configure({"spark.sql.shuffle.partitions": "7"})
    assert_same_rows(
        mix_sources(
            docs.repartition(3), {"a": 1, "b": 1}, block_words=8, shard_blocks=5
        ).blocks(),
        blocks,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_every_index_once(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (5, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first.tolist() != second.tolist()


def test_shards_are_balanced_and_preserve_source_proportions():
    schedule = Schedule(
        [100_003, 9_001, 0],
        [60_000, 20_000, 0],
        block_words=4,
        shard_blocks=100,
        seed=1,
    )
    shards = [schedule.slots(shard) for shard in range(schedule.shards)]
    _, _, source, epoch, block, length = map(np.concatenate, zip(*shards, strict=True))
    assert np.bincount(source, length).tolist() == [60_000, 20_000]
    assert len(set(zip(source, epoch, block, strict=True))) == len(source)
    assert all(
        sorted(slots) == list(range(len(slots))) and 98 <= len(slots) <= 101
        for _, slots, *_ in shards
    )
    proportions = [sources.mean() for _, _, sources, *_ in shards]
    assert np.std(proportions) == pytest.approx((0.25 * 0.75 / 100) ** 0.5, rel=0.25)


def test_excess_from_capped_sources_is_redistributed():
    assert allocate_capped_targets([1, 10, 89, 0, 5], [3, 2, 1, 1, 0], 100, 3) == [
        3,
        30,
        67,
        0,
        0,
    ]


def test_duplicate_rows_are_distributed_across_their_source(table, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_COPIES", 7)
    rows = [(0, "same three words", "web")] * 200 + [
        (n, f"a{n} b{n} c{n}", "web") for n in range(1, 401)
    ]
    mix = mix_sources(
        table(rows, "doc_id long, text string, source string"),
        {"web": 1},
        block_words=16,
    )
    layout = mix.layout.collect()
    assert sorted(row.offset for row in layout) == list(range(0, 1800, 3))
    assert {row.offset // 450 for row in layout if row.doc_id == 0} == {0, 1, 2, 3}
    assert_same_rows(mix.documents().select("doc_id", "text", "source"), rows)
