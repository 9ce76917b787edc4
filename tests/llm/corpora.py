"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "digest",
    "key",
    "score",
    "size",
    "spans",
    "count",
    "a.b",
)

_SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "ble", "wh", "st"),
    "fr": ("é", "eau", "que", "oi", "ment", "è", "aux", "ç"),
    "el": ("κα", "το", "ση", "με", "ου", "πι", "λο", "νι"),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words of one to four syllables, so that short words recur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, "Word", "en", "b"),
    (5, "12 345 !?", "fr", "b"),
    (6, "no\xa0break wide\x1fspaces 😀 ÉTÉ\x00nul \n\n  end ", "fr", "É"),
    (None, generate_text(1, 40), "en", "a"),
    (None, None, None, None),
    (7, generate_text(2, 50, "fr"), "fr", "b"),
    (7, generate_text(2, 50, "fr"), "fr", "b"),
    (8, generate_text(3, 45), "en", "a"),
    (8, generate_text(4, 45, "el"), "el", None),
    (-9, generate_text(5, 60), "en", "c"),
    (2**63 - 1, generate_text(5, 60), "en", "c"),
    (10, "\n".join([generate_text(6, 3_000)] * 8), "en", "a"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a documents DataFrame with three partitions. Rows may omit trailing columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)
