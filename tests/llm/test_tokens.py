"""Test token counts and packed sequences against the `tokenizers` library."""

import json
import os
import random
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from marketmill.llm import jobs
from marketmill.llm.bpe import BytePairEncoder
from marketmill.llm.packing import first_fit, pack_documents, build_padded_sequences
from marketmill.llm.ragged import Ragged
from tests.comparison import assert_same_rows
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpus import read_rows

FRAGMENTS = [
    *(
        "a",
        "A",
        "aaaa",
        "the",
        "'s",
        "'",
        "1",
        "23",
        ".",
        ",",
        "*",
        "é",
        "é",
        "ß",
        "ÿ",
        "Σ",
        "İ",
        "中",
        "😀",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u180e",
        " ",
        "\u3000",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|"),
]


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_bpe_token_ids_match_reference_tokenizer(name):
    rng = random.Random(1)
    encoder = BytePairEncoder(name)
    for batch_size in (1, 2000, 2000):
        texts = ["".join(rng.choices(FRAGMENTS, k=i % 30)) for i in range(batch_size)]
        ids = encoder.encode(Ragged.of_bytes(pa.array(texts)))
        assert ids.to_lists().to_pylist() == reference_token_ids(texts, name)


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase, "中文的一是不了人我在有他这为之大来以个"],
    ids=["latin", "han"],
)
def test_long_text_without_whitespace_is_merged_in_small_chunks(name, alphabet):
    text = "".join(random.Random(3).choices(alphabet, k=50_000))
    encoder = BytePairEncoder(name)
    with patch.object(encoder, "merge", wraps=encoder.merge) as merge_spy:
        ids = encoder.encode(Ragged.of_bytes(pa.array([text])))
    assert ids.to_lists().to_pylist() == reference_token_ids([text], name)
    assert merge_spy.call_args.args[0].lengths.max() < 1000


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], jobs.PACKING_TOKENIZER).read_text(
            encoding="utf-8"
        )
    )
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        BytePairEncoder(tmp_path / "other.json")


def test_token_counts(spark, corpus):
    rows = read_rows(corpus)
    counts = map(
        len, reference_token_ids([text for _, text in rows], jobs.COUNTING_TOKENIZER)
    )
    expected = [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for (doc_id, text), n in zip(rows, counts, strict=True)
    ]
    assert_same_rows(jobs.token_counts(spark, corpus), expected)


def test_first_fit_matches_linear_scan():
    lengths = sorted(random.Random(2).choices(range(1, 101), k=300), reverse=True)
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 100), strict=True)) == expected


def test_packs_each_token_once_with_low_padding_overhead(spark, corpus):
    rows = read_rows(corpus)
    chunks = jobs.sequence_packing(spark, corpus).collect()
    expected = []
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids([text for _, text in rows], jobs.PACKING_TOKENIZER),
        strict=True,
    ):
        for start in range(0, len(ids) + 1, 2048):
            tokens = [*ids, 1][start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(tokens),
                    zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
                    len(ids) + 1,
                )
            )
    assert_same_rows([chunk[:5] for chunk in chunks], expected)

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets and total <= 2048
    assert len(sequences) <= 1.01 * sum(chunk.length for chunk in chunks) / 2048 + 1


def test_multi_group_packing_preserves_tokens_and_pads_sequences(table):
    texts = [f"Document {i} says" + " more" * (i % 40) for i in range(120)]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    chunks = pack_documents(
        docs, jobs.PACKING_TOKENIZER, end_id=1, capacity=24, group_size=20
    )
    sequences = build_padded_sequences(chunks, pad_id=-1, capacity=24).collect()
    expected = Counter(
        token
        for ids in reference_token_ids(texts, jobs.PACKING_TOKENIZER)
        for token in [*ids, 1]
    )
    assert (
        Counter(token for row in sequences for token in row.input_ids[: row.n_tokens])
        == expected
    )
    assert all(
        len(row.input_ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 24)
        for row in sequences
    )
