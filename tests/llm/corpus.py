"""Builders for small test corpora. All text, including the noise and unusual characters, is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.builders import make_df
from tests.compare import assert_same_tables

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É\u00a0é \U0001f600 e\u0301\x00",
    "a\x1cb\x85c d",
    "x" * 3000,
]


def table(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, [dict(zip(schema.names, record)) for record in records], schema
    ).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def make_prose(seed: object, word_count: int) -> str:
    """Generate random text that includes stop words and is unique to the seed."""
    rng = random.Random(str(seed))

    def make_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "is", "that"])
        return "".join(
            rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9))
        ) + rng.choice([""] * 9 + ["."])

    return " ".join(make_word() for _ in range(word_count))


def replace_random_words(text: str, seed: object, edit_count: int) -> str:
    """Return the text with ``edit_count`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_matches_sql(actual: DataFrame, sql: str, **tables: DataFrame) -> None:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    assert_same_tables(actual.toArrow(), pa.table(connection.sql(sql)))
