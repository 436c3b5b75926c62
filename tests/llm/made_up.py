"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabfit.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "one",
    "Two words",
    "a\x00b \x00 \x1c\x1f \x85   x  y 　",
    "İSTANBUL Straße ΣΊΣΥΦΟΣ é é 日本語のテキスト。 \U0001f697\U0001f697",
    "it's we'll I'M  two  spaces \n trailing  ",
    "1234567 3.14 #$%&*|<> ...",
]


def make_sentence(
    rng: Random, n_words: int, letters: str = "abcdefghilmnoprstu"
) -> str:
    """Generate a sentence of random words."""
    words = ("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words))
    return " ".join(words).capitalize() + "."


def replace_random_words(rng: Random, text: str, n_words: int) -> str:
    """Return the text with ``n_words`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_words):
        words[index] = make_sentence(rng, 1)[:-1]
    return " ".join(words)


def make_corpus(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions.

    Each of ``extra_columns`` is set to the literal "mine", for testing column name collisions.
    """
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(extra_columns, lit("mine")))


def max_text_by_id(
    rows: Iterable[tuple[int | None, str | None]],
) -> dict[int, str | None]:
    """Return the bytewise maximum text for each non-null ID, ordered by ID."""
    rows_with_id = [row for row in rows if row[0] is not None]
    return dict(
        sorted(
            rows_with_id,
            key=lambda row: (row[0], row[1] is not None, (row[1] or "").encode()),
        )
    )


def least_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
