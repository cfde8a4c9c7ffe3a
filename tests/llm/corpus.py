"""Helpers for small test corpora. All words, insults and benchmark items are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lotwise.sources.tables import create_literal_df

Document = tuple[int | None, str | None]

# Names the operators use for intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "rows",
        "block",
        "kind",
        "node",
        "root",
        "group",
        "key",
        "size",
        "digest",
        "label",
    ),
    *(
        "start",
        "length",
        "kept",
        "position",
        "carried_2",
        "_id",
        "_range",
        "_key_hash",
        "a.b c",
    ),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed: Hashable, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and IDs, Unicode and very long text."""
    duplicate_text = make_random_text("twice", 40)
    shared_text = make_random_text("shared", 30)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, make_random_text("one text", 20)),
        (904, make_random_text("another text", 20)),
        (None, shared_text),
        (None, None),
        (-5, shared_text),
        (905, "ÉTÉ été \x00\x00 漢字😀 İ x\x1fy " * 6),
        (906, make_random_text("long", 30_000)),
        (907, "z" * 5000),
        (2**62, "Word"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with the given number of partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns of mixed types whose names may collide with an operator's or need quoting."""
    values = lit("extra"), lit(None).cast("int"), expr("map(1, timestamp_seconds(9))")
    return df.select(
        "*",
        *(values[i % 3].alias(name) for i, name in enumerate(CONFLICTING_COLUMN_NAMES)),
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def precedence(doc_id: int | None) -> float:
    """Return a sort key that orders IDs ascending with nulls last."""
    return float("inf") if doc_id is None else doc_id


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    node_components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if node_components[left] is not node_components[right]:
            merged = node_components[left] | node_components[right]
            for node in merged:
                node_components[node] = merged
    return node_components


def min_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest ID, ordering nulls last."""
    return min(ids, key=precedence)


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
