"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two  spaces,\ta tab\r\nand a break \n\n ",
    "It's John's; they'll've gone, I'M 'sure' ''s 12345 a1b2.",
    "naïve café é ÄÖÜ ß İstanbul ΟΔΟΣ ﬁne Ａ 한국어 日本語のテキスト 🙂👩‍👩‍👧",
    "no break   thin space 　wide \u0085next \x1c  line",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>c<|startoftext|> <s> </s> <unk> <0x41>",
    "mark▁ ▁ ▁▁inside▁words ▁",
    "nul\x00byte \x00 � ﻿",
    "x" * 700 + " " + "=" * 300 + " " * 70 + "ab" * 200,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    band candidate class_id content count doc_key fingerprint group held_out host ids keeps_one kept
    length n_bytes n_tokens node part piece place predicted rank row score start term word
""".split()

_SYLLABLES = "ka lo mi ren tu sa vel or in ne dha pré zü qu st ë ba ion".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 3, 4])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0]
        parts += [word.capitalize() if is_sentence_start else word, separator]
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and very long texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_text, range(12)),
        generate_text(99, 40_000),
    ]
    extra_rows = [
        (50, generate_text(50)),
        (50, generate_text(50)),
        (50, generate_text(51)),
        (None, generate_text(52)),
        (None, None),
    ]
    return [*enumerate(texts, start=-2), *extra_rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that an operator must neither read nor fail on."""
    names = [*CONFLICTING_COLUMN_NAMES, "a.b c"]
    return df.select("*", *(lit("clash").alias(name) for name in names))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
