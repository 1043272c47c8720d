"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan

SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po".split(),
    "bb": "sch ung ür eit ver zu ich en".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "?!",
    "one",
    "ñandú 東京 🙂 x\r\n\x00y",
    "x" * 50_000,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with zero-based IDs, in reverse ID order across multiple partitions."""
    return make_documents_from_pairs(spark, list(enumerate(texts))[::-1])


def make_documents_from_pairs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus ones it must preserve."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "extra", "_", "odd.name")}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect the rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"new{rng.randrange(10**9)}"
    return edited_words


def random_text(rng: random.Random, lang: str, count: int) -> str:
    """Generate a text of ``count`` random words in a synthetic language from ``SYLLABLES``."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    )
    return " ".join(words)


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan has no Python, pandas or Arrow UDF operators."""
    assert not [
        marker
        for marker in ("Python", "Pandas", "Arrow")
        if marker in get_physical_plan(df)
    ]
