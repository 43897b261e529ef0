"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = (
    "an ber cal do en fi gor hu il ja ko lem mi nor os pra qué ri sul tä".split()
)
FUNCTION_WORDS = "the of and to in".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 120) -> str:
    """Generate seeded random text with two twelve-word sentences per line."""
    rng, tokens = random.Random(seed), []
    for position in range(1, words + 1):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(FUNCTION_WORDS) if position % 4 == 2 else pseudoword
        tokens.append(
            word + (" " if position % 12 else ". " if position % 24 else ".\n")
        )
    return "".join(tokens).rstrip(" .\n") + "."


def replace_words(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


# Null, blank and duplicate texts, unusual whitespace, non-Latin scripts, and one text larger than 1 MB.
EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        "",
        " \t\r\n",
        "\n\n\n",
        "word",
        "word",
        "a b c d",
        "a\x0bb\x0cc\rd\te f\xa0g\u2003h\x1ci\x85j",
    ),
    *(
        "nul\0byte ▁marker",
        "😀 𝒵 日本語のテキスト。",
        "a b c d e a b c d e",
        "same\nsame\n \n \nsame \nsame",
        "x" * 5000,
    ),
    prose(0, 180_000),
]


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Append a literal column for each name, using the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
