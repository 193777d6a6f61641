"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowferry.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "Tab\tand\u00a0no-break\u2003SPACE \x00 nul",
    "ÉCOLE e\u0301cole ΣΟΦΟΣ İstanbul ß",
    "日本語のテキスト🙂" * 9,
    "a" * 300,
    "ab " * 120,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka to mi ra ne su lo vi pé an"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace randomly chosen words in `text` with words from a small vocabulary."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two", f"new{seed}"])
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows.

    Each name in `clashing` adds a column with the constant 7, for testing column name collisions.
    """
    padded_rows = [(*row, "xx", "web")[:4] for row in rows]
    docs_df = create_small_dataframe(
        spark, [(*row, len(row[1] or "")) for row in padded_rows], DOCUMENT_SCHEMA
    )
    return docs_df.select("*", *(F.lit(7).alias(name) for name in clashing))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def by_id(rows: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in rows.collect()}


def uses_python_worker(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
