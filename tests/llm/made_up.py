"""Synthetic documents and edge-case DataFrames for the tests."""

import random

from pyspark.sql import functions as F

from creditloom.operators.small import create_local_table

SYLLABLES = ["ka", "lo", "mi", "ren", "tho", "é", "ción", "ß", "Ul", "中"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "Two WORDS",
    "a\0b\0",
    "😀 ÀÉ K İ",
    "!!! ???",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "id",
        "count",
        "row",
        "rank",
        "block",
        "size",
        "score",
        "label",
        "shard",
        "slot",
        "words",
    ),
    *(
        "kept",
        "spans",
        "n_bytes",
        "n_removed",
        "n_hit",
        "component_id",
        "start",
        "length",
        "ids",
    ),
    "row.others",
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return "".join(word + rng.choice("      \n,.") for word in words(rng, n_words))


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def assign_random_ids(rng: random.Random, texts) -> dict[int, str | None]:
    """Key the texts by sparse random ids, including negative ids and ids beyond 32 bits."""
    ids = rng.sample(range(-20, 3 * len(texts) + 20), len(texts))
    return {n if n % 3 else n << 33: text for n, text in zip(ids, texts, strict=True)}


def make_documents(spark, texts: dict):
    return create_local_table(spark, texts.items(), "doc_id long, text string")


def make_dirty_documents(spark, texts: dict):
    """Build the documents with exact and truncated duplicates, null ids and extra columns."""
    rows = list(texts.items())
    truncated_duplicates = [(doc_id, text[:1]) for doc_id, text in rows[::5] if text]
    rows += [
        *rows[::7],
        *truncated_duplicates,
        (None, "a text without an id"),
        (None, None),
    ]
    df = create_local_table(spark, rows, "doc_id long, text string")
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def collect_by_id(df) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
