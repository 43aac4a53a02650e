"""Small synthetic test corpora, including deliberately malformed documents."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "aa": "ta ri mo ka lu ne si po",
    "bb": "sch ung ge ver ä ich zt ö",
    "cc": "да ни ко ля ру ст ве мо",
}


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from tuples that may omit trailing columns."""
    return create_df(spark, SCHEMA, rows).repartition(3)


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


SHARED_TEXT = generate_text("shared", 90)
EDGE_CASE_ROWS = [
    (-5, None, None, None),
    (-4, "", "aa", ""),
    (-3, " \t\n\x0b\x0c\r", "aa", "web"),
    (-2, "12 345 !!", "bb", "web"),
    (-1, "nul\0byte no\u00a0break 😀 İ 漢字", None, "books"),
    (2**62, generate_text("long", 30_000), "aa", "books"),
    (9001, "a" * 70_000, "aa", "web"),
    (9002, "to and fro " * 3_000, "aa", None),
    # Duplicate rows, one ID with two different texts, and null IDs.
    *[(9003, generate_text("twice", 80), "aa", "web")] * 2,
    (9004, SHARED_TEXT, "aa", "web"),
    (9004, generate_text("other", 70, "bb"), "bb", "web"),
    (None, SHARED_TEXT.replace(" ", "\n", 3), "aa", "books"),
    (None, generate_text("nameless", 75, "cc"), "cc", None),
]
