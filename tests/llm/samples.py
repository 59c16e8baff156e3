"""Synthetic texts, helpers and reference implementations shared across test modules."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "\x00",
    "İ ſ K ǅ é́ 😀 漢字",
    "x" * 20_000,
    "same",
    "same",
]

PROSE = {
    "en": "the quick brown fox jumps over the lazy dog and then it runs into the woods with all of"
    " the other animals that were waiting there for their friend to come back home",
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft dann mit allen anderen"
    " tieren in den wald die dort auf ihren freund gewartet haben bis er zurück kommt",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et court ensuite dans la forêt"
    " avec tous les autres animaux qui attendaient là que leur ami revienne à la maison",
}


def prose(lang: str, n_words: int, rng: random.Random) -> str:
    """Generate text by randomly sampling words of the given language."""
    return " ".join(rng.choices(PROSE[lang].split(), k=n_words))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row["doc_id"])]


def write_tables(data_dir, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def sha256(text: str) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def label_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the smallest ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def assert_matches_corpus_sql(
    result_df: DataFrame, statement: str, **tables: DataFrame
) -> None:
    """Assert that the DataFrame has the same columns and rows as a DuckDB query over ``tables``."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
