"""Small corpora. All texts here are made up for the tests."""

import random
import string
import zlib

import duckdb
import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from advertmart.llm.corpus import CORPUS_SCHEMAS
from tests.support.tables import frame

CLASHING_NAMES = """
    row id variant size node class_id shard slot ids counts kept spans n_words n_tokens
    n_entities start _block _place""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "It's  5 o'clock, they'll\n\nsay:   \"WE'RE 1234 late!\"  ",
    "a<|endoftext|>b <|endoftext|> \n<|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "caf\xe9, cafe\N{COMBINING ACUTE ACCENT}! İstanbul ΟΔΟΣ. Straße ½ ٣ 東京は晴れ。 🙂🙂",
    "no\xa0break \xa0 x\N{LINE SEPARATOR}y\x85z\x1cw\x0bv\x0c\0u \N{IDEOGRAPHIC SPACE}",
    "new letters a\U0001e4d0b \U00011f04's \U0001faf6x",
    "same line\nsame line\n \n \nsame line \nsame line",
    "a" * 700,
    "to and fro " * 80,
]


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words that is distinct for each seed."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    words = ("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words))
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build edge cases: unusual or very long text, duplicate rows, duplicate/null/negative IDs."""
    rows = [
        (9000 + i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(-1, 200_000)])
    ]
    same_id_rows = [
        (9100, random_text(-2, 60)),
        (9100, random_text(-2, 60)),
        (9100, random_text(-3, 70)),
    ]
    return [
        *rows,
        *same_id_rows,
        (None, random_text(-4, 55)),
        (None, None),
        (-7, random_text(-5, 52)),
    ]


def make_documents(spark, rows):
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    extra_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return (
        frame(spark, "doc_id bigint, text string", rows)
        .withColumns(extra_columns)
        .repartition(3)
    )


def max_rows_per_task(df) -> int:
    """Return the row count of the largest partition of ``df``."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def reference_token_ids(tokenizer_path: str, rows) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def checksum(token_ids) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def run_corpus_sql(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()
