"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünï cödé\u00a0no break 日本語 🙂 ΑΣ",
    "ünï cödé\u00a0no break 日本語 🙂 ΑΣ",
    "\n\nnul\x00byte and\x1cseparator\r\n\r\n",
    "x" * 70_000 + " tail",
    "again " * 40,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "block",
    "host",
    "line",
    "lines",
    "removed",
    "words",
    "score",
    "ids",
    "a.b",
)


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text, source)`` DataFrame with extra columns to expose name collisions."""
    return (
        make_df(spark, SCHEMA, *values)
        .repartition(3)
        .withColumns({name: lit(name) for name in CLASHING_COLUMNS})
    )


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def word_ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``tests.support.rows``."""
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


class TextGenerator(random.Random):
    """Generates random text from a fixed set of syllables."""

    def word(self) -> str:
        return "".join(
            self.choices(
                ["ka", "lo", "mi", "ren", "tu", "vas", "é", "zor", "pe"],
                k=self.randint(1, 4),
            )
        )

    def prose(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with random word substitutions, insertions and deletions."""
        words = text.split(" ")
        for _ in range(n_edits):
            position = self.randrange(len(words))
            words[position : position + self.randint(0, 1)] = [
                self.word()
            ] * self.randint(0, 1)
        return " ".join(words)
