"""Synthetic text data for the corpus operator tests."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "an",
    "be",
    "cor",
    "dis",
    "el",
    "for",
    "gen",
    "hal",
    "in",
    "lo",
    "mer",
    "no",
    "pra",
    "ri",
    "sta",
    "ter",
)


def words(seed: int, count: int) -> list[str]:
    """Generate random synthetic words. Texts with different seeds are not expected to share long n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


# Null and blank texts, null and duplicate IDs, duplicate rows, special characters, and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (None, generate_text(1)),
    (None, None),
    (4, generate_text(2)),
    (4, generate_text(2)),
    (5, generate_text(3)),
    (5, generate_text(4)),
    (-6, "x"),
    (7, "Grüße 😀\u00a0 中文\u2003\u2003 it's <|endoftext|>\x00 İK"),
    (8, generate_text(5, 30_000)),
    (2**62, "z" * 50_000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "words",
    "score",
    "label",
    "text_hash",
    "node",
    "draw",
    "level_0",
    "statistics",
    "edits",
    "count",
    "row",
    "hash",
    "item_id",
    "probability",
    "document",
    "n_tokens",
    "spans",
    "tree",
    "first",
    "doc",
    "finding",
    "a.b",
)
