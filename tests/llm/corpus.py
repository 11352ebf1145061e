"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fitrate.sources.small_tables import create_literal_table

_SYLLABLES = (
    "an",
    "ber",
    "ço",
    "di",
    "el",
    "fu",
    "gor",
    "hä",
    "is",
    "ka",
    "lo",
    "men",
    "st",
    "tu",
)
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators also use internally. Operators must preserve or replace these columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "label",
    "loss",
    "quota",
    "verdict",
    "shard",
    "place",
    "a.`b",
)

INVALID_VECTORS = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words mixed with a few common stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        is_stop_word = rng.random() < 0.4
        parts = (
            [rng.choice(("the", "of", "a"))]
            if is_stop_word
            else rng.choices(_SYLLABLES, k=3)
        )
        return "".join(parts) + rng.choices(("", ",", ".", ".\n"), (40, 3, 3, 1))[0]

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\v\f "),
    (903, "Ünïcode SPACE stays 😀 é ́x \x1c\x00 İ"),
    (904, "x" * 5_000),
    (905, generate_text(905, 30_000)),
    (906, "A row that comes twice"),
    (906, "A row that comes twice"),
    (907, "One id with this text"),
    (907, "One id with another text"),
    (None, "A row without any id"),
]


def words_of(text: str | None, lower_case: bool = True) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", lowered(text or "") if lower_case else text or ""
    )


def lowered(text: str) -> str:
    """Lowercase only the ASCII letters A-Z in ``text``."""
    return text.translate(_ASCII_LOWERCASE_MAP)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    return create_literal_table(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, plus the ``CONFLICTING_COLUMNS``."""
    df = create_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "embeddings", "labels", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_sample_documents(data_dir: str) -> list[tuple[int, str]]:
    """Read the documents in ``data_dir`` as (doc_id, text) tuples."""
    table = run_sql("SELECT doc_id, text FROM documents", data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def read_sample_embeddings(data_dir: str) -> list[tuple[int, list[float], int]]:
    """Read the embeddings in ``data_dir`` as (vec_id, embedding, label) tuples."""
    table = run_sql("SELECT vec_id, embedding, label FROM embeddings", data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def write_embeddings_folder(
    spark: SparkSession, path: Path, rows: Iterable[tuple]
) -> str:
    """Write (vec_id, embedding, label) rows as the embeddings table under ``path``; return it."""
    df = create_df(spark, rows, "vec_id long, embedding array<float>, label int")
    df.repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def isotonic_knots(
    points: Iterable[tuple[float, float]],
) -> tuple[list[float], np.ndarray]:
    """Return the mean score and label of each isotonic regression block (min-max formula)."""
    scores, labels = np.array(sorted(points)).T
    size = len(scores)
    means = [
        [labels[a : b + 1].mean() if a <= b else 0 for b in range(size)]
        for a in range(size)
    ]
    fitted = np.round(
        [max(min(means[a][i:]) for a in range(i + 1)) for i in range(size)], 12
    )
    return [scores[fitted == level].mean() for level in np.unique(fitted)], np.unique(
        fitted
    )
