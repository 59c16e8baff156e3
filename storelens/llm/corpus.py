"""Corpus table reader and holdout splits for the corpus classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    """Return whether ``doc_id`` is in the 20% of the corpus held out from toxicity training."""
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    """Return whether ``doc_id`` is in the 25% of the corpus held out from language ID training."""
    return _in_fold(2, 4)
