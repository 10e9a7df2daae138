"""Synthetic texts and DataFrames for the text operator tests."""

import random
import re

from pyspark.sql import functions as F

from arpent.llm.tables import TABLE_SCHEMAS
from arpent.sources.tables import create_small_table

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "score fingerprint component_id group rank row key version words size start count n hash "
    "statistics label draw epoch epochs target weight block pseudonyms lang_pred ordered part"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, alphabet="abcdefghij"):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from auto-numbered texts or ``(doc_id, text, ...)`` tuples."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return create_small_table(spark, rows, TABLE_SCHEMAS["documents"])


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CLASHING_COLUMNS, "dotted.name"]}
    )


LONG_TEXT = random_text("long", 120_000)

# Covers nulls in every column, empty and very long texts, a duplicate row and a duplicate doc_id.
EDGE_CASE_ROWS = [
    (1, None, "xx", "web"),
    (2, "", None, None),
    (3, " \t\n", "xx", "web"),
    (4, LONG_TEXT, "xx", "books"),
    (5, random_text("repeated", 40), "xx", "web"),
    (5, random_text("repeated", 40), "xx", "web"),
    (6, "a " + random_text("first", 39), "xx", None),
    (6, "b " + random_text("second", 39), None, "web"),
    (None, random_text("nameless", 40), "xx", "web"),
]


def make_edge_case_documents(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
