"""Small test corpora. All texts are synthetic."""

from collections.abc import Callable
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row document digest bytes copies rows count kept size start end score length piece offset fingerprint root "
    "lot label terms measures col taken target n_bytes spans a.b"
).split()


def generate_prose(seed: object, n_words: int, line_words: int = 40) -> str:
    """Generate sentences of random words, `line_words` words per line. Different seeds give almost no overlap."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuvéñ", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]
    punctuated_words = (
        word
        + (".\n" if position % line_words == 0 else ". " if position % 11 == 0 else " ")
        for position, word in enumerate(words, 1)
    )
    return "".join(punctuated_words).rstrip(". \n") + "."


def replace_words(text: str, *indices: int, word: str = "changed") -> str:
    """Replace the space-separated words at the given indices with `word`."""
    return " ".join(
        word if index in indices else original
        for index, original in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, ties, duplicate rows and a duplicate ID."""
    shared_text = generate_prose("common", 120)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "word", "b"),
        (5, "Two Words", "b"),
        (6, shared_text, "a"),
        (7, shared_text, "b"),
        (8, shared_text.replace(" ", "  "), None),
        (None, shared_text, "a"),
        (None, generate_prose("nameless", 80), "é"),
        (9, generate_prose("twice", 90), "B"),
        (9, generate_prose("twice", 90), "B"),
        (9, generate_prose("same id", 70), "B"),
        (-10, "nul\x00 no break  \U0001f600\U0001f600 é İ ẞ \x1c\x85 " * 30, ""),
        (11, generate_prose("long", 40_000), "a"),
        (12, "a" * 5_000, "b"),
        (2**62, "<|endoftext|> it's 12,345 | #$% &*<>\n" * 20, "b"),
        (None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples, adding a column for each of `CLASHING_NAMES`."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = (lit("extra").alias(name) for name in CLASHING_NAMES)
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )


def find_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[frozenset[int]]:
    """Find the connected components of nodes 0 to `n_nodes - 1` by checking every pair."""
    components = {node: frozenset([node]) for node in range(n_nodes)}
    for left, right in combinations(range(n_nodes), 2):
        if right not in components[left] and has_edge(left, right):
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return list(set(components.values()))


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]
