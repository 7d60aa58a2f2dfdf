"""A small synthetic test corpus that covers edge cases."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Names that collide with the operators' output or intermediate columns, plus two that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "result",
    "SIZE",
    "key",
    "spans",
    "kept",
    "n_tokens",
    "epoch",
    "_key_0",
    "a.b",
    "c`d",
)

SYLLABLES = ["ka", "lo", "mi", "ne", "tu", "ré", "sch", "ña", "vo", "pe", "di", "gu"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, word_count: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_prose(rng: random.Random, word_count: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=word_count)
    return "".join(
        word + sep
        for word, sep in zip(generate_words(rng, word_count), separators, strict=True)
    ).strip()


def generate_low_quality_text(rng: random.Random, word_count: int) -> str:
    return "\n".join(
        " | ".join(generate_words(rng, 10)) for _ in range(word_count // 10)
    )


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    words = text.split(" ")
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return edge-case documents as (doc_id, text, source) rows."""
    rng = random.Random(7)
    passage = generate_prose(rng, 70)
    original = generate_prose(rng, 300)
    long_text = generate_prose(rng, 90_000)
    texts = [generate_prose(rng, rng.randint(5, 400)) for _ in range(60)]
    texts += [generate_low_quality_text(rng, rng.randint(20, 200)) for _ in range(20)]
    texts += [
        f"{generate_prose(rng, rng.randint(0, 90))} {passage} {generate_prose(rng, rng.randint(0, 90))}"
        for _ in range(25)
    ]
    texts += [
        apply_random_edits(rng, original, edit_count)
        for edit_count in (0, 0, 1, 2, 3, 5, 8, 12, 16, 17, 18, 25, 60)
    ]
    texts += [
        original.upper(),
        original.replace(" ", " \t"),
        long_text,
        long_text[300_000:303_000],
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "One",
        "one two",
        "one\xa0two",
        "x" * 3000,
        "x" * 199,
        "ab" * 101,
    ]
    texts += [
        "echo " * 400,
        "Start " + "echo " * 60 + "end",
        "same line\nother\nsame line\n\n \n \nsame line\r\nother",
    ]
    texts += [
        "é İstanbul ΣΑΣ it's 😀\u3000 中文 \x00\x1c <|endoftext|>x<|startoftext|> 123"
    ]
    texts += [f"{passage}\n{passage}"]
    rng.shuffle(texts)
    sources = rng.choices(
        ["web", "books", "Zines", "ünicode", None], [10, 4, 1, 2, 2], k=len(texts)
    )
    rows = [
        (3 * index - 20, text, source)
        for index, (text, source) in enumerate(zip(texts, sources, strict=True))
    ]
    duplicate_row = (10**12, generate_prose(rng, 80), "web")
    rows += [
        duplicate_row,
        duplicate_row,
        (10**12, generate_prose(rng, 70), "web"),
        (7000, "", "silent"),
    ]
    return rows + [
        (None, original, "web"),
        (None, generate_prose(rng, 60), None),
        (None, None, None),
    ]


def write_table(data_dir: Path, name: str, table: pa.Table) -> None:
    """Add the conflicting columns and write three Parquet files so that the table has multiple partitions."""
    Path(data_dir, f"{name}.parquet").mkdir(parents=True)
    for column in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    for partition in range(3):
        row_indices = pa.array(range(partition, len(table), 3), pa.int64())
        pq.write_table(
            table.take(row_indices),
            data_dir / f"{name}.parquet" / f"{partition}.parquet",
        )


def write_corpus(
    data_dir: Path, documents: list[tuple], embeddings: list[tuple] = ()
) -> str:
    """Write the corpus tables, labelling pipe-delimited word lists as low quality and prose as high quality."""

    def to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )

    rows = [
        (doc_id, text, "xx", source, text and len(text) or None)
        for doc_id, text, source in documents
    ]
    labels = [
        (doc_id, None if text is None else int(" | " not in text))
        for doc_id, text, _ in documents[::2]
    ]
    write_table(data_dir, "documents", to_arrow_table(rows, DOCUMENTS_SCHEMA))
    write_table(data_dir, "labels", to_arrow_table(labels, LABELS_SCHEMA))
    write_table(data_dir, "embeddings", to_arrow_table(embeddings, EMBEDDINGS_SCHEMA))
    return str(data_dir)


def read_rows(
    data_dir: str, name: str = "documents", columns: tuple = ("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
