"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "score row block bucket digest doc place stratum ids n_words n_tokens size tokens kept key toxic".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE  two\tÉÉ éé \u212a İ",
    "a\x00b \x00 \x1c \x85 \xa0 \u2003x \u3000",
    "it's they'll 'quoted' I'D  \n\n  end ",
    "東京は 晴れ 🙂🙂 e\u0301 １２３ 45.6",
    "<|endoftext|> [#*$%&|<>]",
    "x" * 20_000,
    prose(0, 40_000),
]
# Every edge-case text, plus a duplicate row, a duplicate id with different text, and two rows with a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "another text"),
    (None, "no id"),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows of id, text and optional language and source, adding conflicting column names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def split_into_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )
