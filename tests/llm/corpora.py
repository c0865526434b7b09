"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = [
    "shard",
    "address",
    "digest",
    "row",
    "others",
    "document",
    "kept",
    "spans",
    "words",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text with some frequent words and occasional punctuation."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "lo",
        "om",
        "é",
        "ña",
        "sch",
        "the",
        "ing",
        "ß",
        "qua",
        "ver",
    ]

    def generate_word():
        stem = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return rng.choices(
            [stem, stem.capitalize(), stem + ",", stem + ".\n"], [20, 2, 2, 1]
        )[0]

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_rows() -> Rows:
    """Return edge cases: null, blank, Unicode, repetitive and long texts, duplicate rows and ids."""
    duplicate_text = prose(901, 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "one"),
        (904, "ÉCOLE K İ ΟΔΟΣ 漢字 😀 a b \x00 \x1c  x é it's <|endoftext|>"),
        (905, "ab " * 900),
        (906, "z" * 3000),
        (907, duplicate_text),
        (907, duplicate_text),
        (908, prose(902, 60)),
        (908, prose(903, 60)),
        (None, prose(904, 60)),
        (None, None),
        (-5, prose(905, 30_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with operator column names."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def to_sorted_tuples(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
