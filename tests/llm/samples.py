"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key_id",
    "key_hash",
    "document",
    "data",
    "digest",
    "kept",
    "cuts",
    "spans",
    "repeat",
    "length",
    "a.b",
]


def generate_text(seed, n_words: int) -> str:
    """Generate sentences of random synthetic words, determined by the seed."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ro",
        "mi",
        "sen",
        "lu",
        "ké",
        "or",
        "an",
        "dis",
        "ba",
        "vi",
        "no",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def replace_random_words(text: str, seed, n_replacements: int) -> str:
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


# Nulls, empty and very long texts, duplicate IDs and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, generate_text("shared", 90)),
    (None, generate_text("shared", 90)),
    (None, generate_text("nameless", 70)),
    (None, None),
    (5, generate_text("twice", 80)),
    (5, generate_text("twice", 80)),
    (6, generate_text("one of two", 60)),
    (6, generate_text("other of two", 60)),
    (-(2**63), "\n".join(generate_text(f"long {line}", 500) for line in range(400))),
    (2**63 - 1, "\x00 naïve café  é 漢字 🙂 it's 42,5%  <|endoftext|> İΣ.\r\n\n"),
    (7, "x" * 5_000),
]


def create_documents_df(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    df = create_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(partitions)
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def id_order(doc_id):
    return doc_id is None, doc_id or 0
