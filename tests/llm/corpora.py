"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ten",
    "ur",
    "sha",
    "ve",
    "do",
    "ri",
    "pon",
    "é",
    "zu",
    "bra",
    "is",
    "ol",
    "ne",
)
# Names that could collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "data",
        "size",
        "row",
        "root",
        "kept",
        "spans",
        "shard",
        "slot",
        "level",
        "_cell",
        "N_WORDS",
    ),
    *(
        "identity",
        "position",
        "runs",
        "flag",
        "place",
        "vector",
        "content",
        "depth",
        "head",
    ),
    *("_rejected", "_mix_key", "_span_key", "_kept_key", "meta.url"),
)


def prose(seed: object, n_words: int, syllables: tuple[str, ...] = _SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts, **columns):
    """Create one row per text, with ids from 0. Keyword arguments override the doc_id, lang or source column."""
    defaults = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    ids, languages, sources = (
        columns.get(name, default) for name, default in defaults.items()
    )
    char_counts = [text and len(text) or 0 for text in texts]
    return spark.createDataFrame(
        list(zip(ids, texts, languages, sources, char_counts)), SCHEMA
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    (0, None, "en", "web", None),
    (1, "", None, None, 0),
    (2, " \t\n\r ", "en", "web", 5),
    (3, "word", "en", None, None),
    (None, prose("no id", 120), "en", "web", 1),
    (5, prose("repeated row", 120), "de", "books", 1),
    (5, prose("repeated row", 120), "de", "books", 1),
    (6, prose("reused id", 120), "en", "web", 1),
    (6, prose("another text", 120), "en", "web", 1),
    (7, prose("very long", 60_000), "en", "books", 1),
    (8, "a" * 5_000, "en", "web", 1),
    (9, "日本語 😀 ▁ \x00 " * 30, None, "web", 1),
]


def make_edge_case_documents(spark):
    """Create documents with nulls in every column, blank and long texts, duplicate rows and ids, and name conflicts."""
    return with_conflicting_columns(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA))


def make_empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_component_roots(n_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    roots = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots
