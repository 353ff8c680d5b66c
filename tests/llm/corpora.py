"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally.sources.tables import create_small_df

Doc = tuple[int | None, str | None]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "_key",
    "_found",
    "_evidence",
    "digest",
    "variant",
    "start",
    "size",
    "words",
    "count",
    "item_id",
    "n_words",
    "n_tokens",
    "n_shingles",
    "component_id",
    "score",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  It's  a\n\n trap    　\n\u0085 here\x1c \x00 'll  ",
    "é é ́x ΟΔΟΣ İ 世界。 こんにちは 🙂🙂 \U0001f9ea\n",
    "a <|endoftext|> b<|endoftext|>\n<|startoftext|>  <|endoftext",
    "x" * 3000,
    " " * 700 + "end",
)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words. A smaller vocabulary produces more repetition."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, delete or insert words in a text."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"e{seed}x{i}"], [words[pos], "plus"]])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_docs(first_id: int = 9000) -> list[Doc]:
    """Return edge-case texts, a duplicate row, two texts sharing an id, and rows with null ids."""
    duplicate = (first_id - 1, random_text(-1, 40))
    shared_id_docs = [
        (first_id - 2, random_text(-2, 40, 900)),
        (first_id - 2, random_text(-3, 45, 800)),
    ]
    null_id_docs = [(None, random_text(-4, 30, 700)), (None, None)]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate,
        duplicate,
        *shared_id_docs,
        *null_id_docs,
    ]


def make_corpus(
    spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    """Build a ``doc_id`` and ``text`` DataFrame, with extra columns to test name collisions."""
    df = create_small_df(spark, list(docs), "doc_id bigint, text string")
    return with_conflicting_columns(df).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_extra_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that column names are unique and extra columns not in ``replaced`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert {
        value for row in result.select(*preserved_cols).collect() for value in row
    } == {"extra"}


def min_id_in_component(
    ids: Sequence[int | None], edges: Iterable[Sequence[int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row positions."""
    components = [{position} for position in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for position in merged:
                components[position] = merged
    return [
        min({ids[position] for position in component} - {None}, default=None)
        for component in components
    ]
