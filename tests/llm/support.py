"""Small test corpora. All texts, addresses and labels in this directory are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm.corpus import WORD_TOKENIZER
from candlemill.llm.tokenization import resolve_tokenizer_path
from tests.support import make_df

SYLLABLES = {
    "north": ["kra", "stv", "ulf", "bjø", "rn", "skj", "eld"],
    "south": ["mi", "lla", "ño", "que", "ia", "zo", "ba"],
    "east": ["жи", "во", "ст", "ка", "щу", "ль", "ом"],
}
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "salt",
    "rank",
    "row",
    "bucket",
    "draw",
    "score",
    "others",
    "offset",
    "file",
    "dotted.name",
)


def generate_text(seed: int, words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, "two  words"),
    (7, "1234 -- 5,6"),
    (8, "İstanbul ΟΔΟΣ é it's 日本語 🙂 a b \x00 ▁ <|endoftext|>"),
    (9, generate_text(9)),
    (9, generate_text(9)),
    (9, generate_text(10)),
    (-3, generate_text(9)),
    (None, generate_text(11)),
    (None, generate_text(11)),
    (None, None),
    (2**62, generate_text(12, words=40_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return make_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@cache
def tokenizer(name: str = WORD_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = WORD_TOKENIZER
) -> tuple[int, ...]:
    return (*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id)


def unpack_token_ids(packed_ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())
