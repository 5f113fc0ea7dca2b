"""Small synthetic corpora with many edge cases."""

import random
import re
import string
import struct
import zlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.sources.tables import create_literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def crc_of_ids(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def generate_text(seed: object, n_words: int) -> str:
    """Generate text with heavily skewed word frequencies and about twelve words per line."""
    rng = random.Random(str(seed))
    syllables = ["ka", "lo", "mi", "ren", "sto", "ü", "the", "qua", "ne", "Vi"]
    ranks = (int(5000 ** rng.random()) for _ in range(n_words))
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words).strip()


EDGE_CASE_DOCS = [
    Doc(-(2**62), "The id is very small"),
    Doc(2**62 + 1, "The id is very large\nThe id is very small"),
    Doc(1000, None, None, None),
    Doc(1001, ""),
    Doc(1002, " \t\r\n\x0b\x0c"),
    Doc(1003, "one"),
    Doc(1004, "\n\nTwo  WORDS\n"),
    Doc(1005, "İÉ straße 😀 汉字\u00a0no\u2003blank\x1c\x85 \x00 end\uffff", "de", ""),
    Doc(
        1006,
        "a  b   c \n d\n \ne <|endoftext|> f  <|endoftext|>g it's 's \u2003 \u00a0 é è",
    ),
    Doc(1007, "x" * 20_000),
    Doc(1008, generate_text("very long", 30_000), source=None),
    Doc(1009, "again and again " * 400),
    Doc(1010, generate_text("tie", 60)),
    Doc(1011, generate_text("tie", 60)),
]
"""Edge-case documents with unique IDs, as in the stored tables."""

INVALID_KEY_DOCS = [
    Doc(None, generate_text("no id", 40)),
    Doc(None, None, None, None),
    Doc(2000, generate_text("repeated row", 50)),
    Doc(2000, generate_text("repeated row", 50)),
]


def generate_docs(n_docs: int, max_words: int = 300) -> list[Doc]:
    """Generate documents with skewed sources: one source accounts for a third of them."""
    rng = random.Random(n_docs)
    return [
        Doc(
            doc_id,
            generate_text(doc_id, rng.randint(25, max_words)),
            rng.choice(["en", "de", "fr"]),
            "hot" if doc_id % 3 == 0 else f"site{rng.randrange(7)}",
        )
        for doc_id in range(n_docs)
    ]


def table(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    records = [(*doc, None if doc.text is None else len(doc.text)) for doc in docs]
    return create_literal_table(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's output or temporary columns."""
    conflicting_names = [*names, *(f"_{name}" for name in names), "_FIELDS", "a.b"]
    return df.withColumns({name: F.lit("mine") for name in conflicting_names})
