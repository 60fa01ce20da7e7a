"""Synthetic texts and helpers for the text operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Inputs that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "123 456 !!!",
    "\x00 nul\x00inside",
    "ÉCOLE école İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003wide\u0085next\x1cfile",
    "東京タワーは高い 🙂🙂 e\u0301 \u0301",
    "x" * 70_000,
]

_SYLLABLES = "ba ko li mun ter sa vo rin del pa".split()
_FUNCTION_WORDS = "the of and to in a is it".split()


def generate_words(num_words: int, seed: int = 0) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 6))) for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int = 0) -> str:
    """Generate about `num_words` words in sentences and lines, with prose-like statistics."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(num_words // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, numbered from 0 unless `ids` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output or temporary columns, and one that needs quoting."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*names, "fields", "a.b c")}
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
