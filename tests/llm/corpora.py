"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from tests.support import records

LANGUAGES = {
    "en": "th er on an ing ly sh ea ou st nd wh".split(),
    "de": "sch ung keit ach ver ein pf tz ü ö ge lich".split(),
    "es": "ción ado que ll rr ez ñ os ja ue ía mi".split(),
}

# Nulls, empty and blank texts, a duplicate row, an ID shared by two texts and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row was delivered twice"),
    (9004, "the same row was delivered twice"),
    (9005, "one id on a first text"),
    (9005, "and on quite another one"),
    (-7, "nul\x00byte no\xa0break 日本語 😀 ÉCOLE İ"),
    (2**62, "x" * 5000),
]


def generate_words(
    rng: random.Random, num_words: int, language: str = "en"
) -> list[str]:
    syllables = LANGUAGES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(generate_words(rng, num_words, language))


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def create_documents_df(spark, rows, **extra_columns: pa.DataType):
    """Create a three-partition DataFrame from tuples of ID, text and ``extra_columns``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def collect_by_document(df, *columns: str) -> dict:
    """Collect ``columns`` keyed by (doc_id, text), asserting that duplicate rows agree."""
    values_by_doc = {}
    for row in records(df):
        values = tuple(row[name] for name in columns)
        assert values_by_doc.setdefault((row["doc_id"], row["text"]), values) == values
    return values_by_doc
