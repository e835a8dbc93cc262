"""Small test corpora. All texts are synthetic, with words built from random syllables."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi nu pe ra si to vu wa ze bri cho dé fü gan hel jor".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = "row given place id low score kept kind spans edits shard keyword text_hash group_id quality".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(words(seed, num_words))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> Rows:
    """Return edge cases: nulls, empty and very long texts, unusual whitespace and Unicode, duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (
            5,
            "no\u00a0break\u2003here \x1c \x00 İß😀 e\u0301 \u2028 <|endoftext|> it's  \n\n 12,5%",
        ),
        (6, generate_text(6, 30_000)),
        (7, "x" * 50_000),
        (8, "echo " * 3_000),
        (9, generate_text(9)),
        (9, generate_text(9)),
        (10, generate_text(10)),
        (10, generate_text(11)),
        (None, generate_text(9)),
        (None, None),
        (-(2**63), generate_text(12)),
        (2**63 - 1, generate_text(12)),
    ]


def table(spark: SparkSession, rows: Rows, id_column: str = "doc_id") -> DataFrame:
    """Build a DataFrame with a few partitions and extra columns whose names collide with internal ones."""
    df = spark.createDataFrame(rows, f"{id_column} long, text string").coalesce(3)
    return df.withColumns({name: lit("other") for name in CLASHING_COLUMNS})


def to_multiset(rows: Iterable) -> Counter:
    return Counter(map(tuple, rows))


@cache
def load_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [
        *load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]
