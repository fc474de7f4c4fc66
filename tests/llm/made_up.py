"""Synthetic test corpora. All texts, addresses and credentials are fake."""

import random

from pyspark.sql import DataFrame, SparkSession

from cohortline.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "Ünï 😀 cödé\u00a0x\u2028y",
    "a\0b",
    "x" * 5000,
]

# Column names the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = """
    row _row key plan epoch found size score rank grade fingerprint root least _salt _block rule
    host shape label example _text _secrets target taken count weight a.b
""".split()


def words(
    rng: random.Random, num_words: int, syllables: str = "ba de fi go lu ma ne pi ro su"
) -> list:
    """Generate random words of one to four syllables. Shorter words repeat more often."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, *syllables: str) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, num_words, *syllables))


def with_edge_case_rows(texts: list) -> list[tuple]:
    """Assign ids and add edge-case texts, a duplicate row, and duplicate, null and negative ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[3]),
        (None, None),
        (-7, "negative id"),
    ]


def table(
    spark: SparkSession, rows: list, schema: str = DOCUMENTS_SCHEMA, parts: int = 3
) -> DataFrame:
    """Create a DataFrame of up to ``parts`` partitions, plus columns to expose name collisions."""
    df = create_local_df(spark, rows, schema).coalesce(parts)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``tests.comparison.collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
