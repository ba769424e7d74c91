"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tests.support.tables import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "version doc row start end size words lines keep spans signals stratum fingerprint count order".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n",
    "one",
    "  two words  ",
    "It's what they'd've done: 1,024.5 times!!  Really?\r\n\r\n\tYes.",
    "no break   wide　space   next\u0085line \x1c file\x00nul",
    "ÉCOLE École école Straße İstanbul Ελλάδα 東京 タワー 👩‍👩‍👧 é",
    "<|endoftext|> is just text here",
    "a" * 5_000,
    "ha " * 3_000,
    " " * 1_000 + "x",
]


def make_random_text(seed: int, word_count: int, vocab_size: int = 5_000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(word_count))


def make_mixed_character_texts(count: int) -> list[str]:
    """Generate short texts that mix ASCII and non-ASCII letters, digits, punctuation and whitespace."""
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\x1c\u00a0\u0085\u1680\u2009\u3000'.-!09²asZéß«’東タ😀\u0301",
        "'s",
        "'ll",
        "the",
        " and",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with unusual and very long texts, null and extreme IDs, exact duplicates and non-unique IDs."""
    shared_text = make_random_text(1, 80)
    long_text = "\n".join(make_random_text(seed, 40) for seed in range(100, 1_600))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, shared_text),
        (None, shared_text),
        (100, shared_text),
        (100, shared_text),
        (101, f"{make_random_text(2, 30)}\n{shared_text}"),
        (101, f"{shared_text}\n{make_random_text(3, 30)}"),
        (102, f"{long_text}\n{shared_text}"),
        (-(2**63), make_random_text(4, 60)),
        (2**63 - 1, f"{shared_text}\n{make_random_text(4, 60)}"),
    ]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return table(
        spark, ", ".join(filter(None, ["doc_id long, text string", extra_schema])), rows
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit("own"), lit(name)) for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    values = (
        df.select(*(col(name)["own"] for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [list(row) for row in values] == [CONFLICTING_COLUMN_NAMES]
