"""Small test corpora and pure-Python helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

TEXT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = """row Document rank place lines numbers root node count draw tokens block offset
    address guess counts task fingerprint number a.b""".split() + [
    "two words"
]


def words(seed: int, count: int) -> list[str]:
    """Generate random words, nearly all distinct."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate text from random words mixed with English stop words and periods."""
    stop_words = ["the", "of", "and", "to", "in"]
    return " ".join(
        stop_words[i % 5] if i % 3 == 0 else word + "." * (i % 11 == 10)
        for i, word in enumerate(words(seed, count))
    )


EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Two  WORDS"),
    (9006, "ÉCOLE\u00a0İstanbul 漢字 😀\x00 a\u2003b \x1c\x85 ."),
    (9007, "123 !!! ###"),
    (9008, generate_text(9008, 40_000)),
    (9009, generate_text(9009, 30)),
    (9009, generate_text(9009, 30)),
    (9009, generate_text(9010, 30)),
    (None, generate_text(9011, 30)),
    (None, None),
    (-(2**63), generate_text(9012, 30)),
]


def documents(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with all ``CONFLICTING_COLUMNS`` added."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return table(spark, schema, rows).repartition(3).select("*", *extra_columns)


def assert_extra_columns_preserved(rows: Iterable) -> None:
    """Assert that the conflicting columns still hold the values set by :func:`documents`."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parents[max_root] = min_root
    return {node: find(node) for node in parents}
