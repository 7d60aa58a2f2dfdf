"""Brute-force reference implementations of the corpus operators, over rows of (doc_id, text)."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

from tokenizers import Tokenizer

from tests.llm.corpus import lower, split_words


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sliding_windows(sequence: tuple | bytes, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def coverage_mask(hits: list[bool], width: int, length: int) -> bytearray:
    mask = bytearray(length)
    for start, hit in enumerate(hits):
        if hit:
            mask[start : start + width] = b"\1" * width
    return mask


def words_without_passages(rows: list[tuple], width: int = 50) -> list[list[str]]:
    doc_words = [tuple(split_words(text)) for _, text in rows]
    min_doc_ids = {}
    for (doc_id, _), words in zip(rows, doc_words, strict=True):
        for window in sliding_windows(words, width) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    result = []
    for (doc_id, _), words in zip(rows, doc_words, strict=True):
        hits = [
            doc_id is not None and min_doc_ids[window] < doc_id
            for window in sliding_windows(words, width)
        ]
        result.append(
            [
                word
                for word, masked in zip(
                    words, coverage_mask(hits, width, len(words)), strict=True
                )
                if not masked
            ]
        )
    return result


def repeated_bytes(rows: list[tuple], width: int = 200) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, width)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = coverage_mask(
            [counts[hash(window)] > 1 for window in sliding_windows(text, width)],
            width,
            len(text),
        )
        remaining = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(mask),
                sum(masked for masked, _ in groupby(mask)),
                remaining,
            )
        )
    return result


def near_duplicate_groups(rows: list[tuple], width: int) -> tuple[list[int], list[int]]:
    """Return the distinct shingle count and the connected component label of each row."""
    doc_words = [tuple(split_words(lower(text))) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(words, width) or [words]) - {()} for words in doc_words
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    groups = list(range(len(rows)))
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if (
            100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] != groups[b]
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    return list(map(len, shingle_sets)), groups


def near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    shingle_counts, groups = near_duplicate_groups(rows, width)
    min_doc_ids = {}
    for (doc_id, _), group in zip(rows, groups, strict=True):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return [
        (
            doc_id,
            shingle_count,
            min_doc_ids.get(group),
            doc_id == min_doc_ids.get(group),
        )
        for (doc_id, _), shingle_count, group in zip(
            rows, shingle_counts, groups, strict=True
        )
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
