"""Fuzzy name matching within edit distance 1, without an all-pairs comparison.

Each name is expanded into join keys that two names share only if they are within that distance.
Reference names are deduplicated to the minimum name per key before the join, so large groups of
near-duplicates add no join fan-out, and no match is missed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.skew import lookup_join

# Sentinel position for a key built from the full name, with no character deleted.
_NO_DELETION = 0


def _fold_case(name_col: str) -> Column:
    return F.translate(name_col, string.ascii_uppercase, string.ascii_lowercase).alias(
        "folded"
    )


def _deletion_key(position: Column | int, text: Column) -> Column:
    """Hash a deletion position and the remaining text into a 128-bit join key."""
    position = F.lit(position)
    return F.struct(
        F.xxhash64(position, text).alias("a"), F.xxhash64(text, position).alias("b")
    )


def _blocking_keys(length: Column) -> list[Column]:
    """Build blocking keys from a name's prefix and suffix, each covering half of ``length``."""
    prefix_length = F.floor(length / 2).cast("int")
    return [
        F.xxhash64(length, F.lit("head"), F.left("folded", prefix_length)),
        F.xxhash64(length, F.lit("tail"), F.right("folded", length - prefix_length)),
    ]


def _filter_candidates(reference_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Keep reference names sharing a blocking key with a query; one edit leaves one half intact."""
    length = F.length("folded")
    probe_keys = [key for delta in (-1, 0, 1) for key in _blocking_keys(length + delta)]
    query_keys = query_df.select(
        F.explode(F.array(*probe_keys)).alias("half")
    ).distinct()
    keyed_df = reference_df.withColumn(
        "half", F.explode(F.array(*_blocking_keys(length)))
    )
    return (
        lookup_join(keyed_df, query_keys, ["half"], "left_semi").drop("half").distinct()
    )


def _explode_deletions(names: DataFrame) -> DataFrame:
    """Explode names into one row per deletion ``position``, with the remaining text in ``rest``."""
    folded = F.col("folded")
    position = F.col("position")
    variant = F.when(position == _NO_DELETION, folded).otherwise(
        F.overlay(folded, F.lit(""), position, 1)
    )
    positions = F.explode(F.sequence(F.lit(_NO_DELETION), F.length(folded)))
    return names.withColumn("position", positions).withColumn("rest", variant)


def match_closest_names(
    query_df: DataFrame, reference_df: DataFrame, name_col: str
) -> DataFrame:
    """Return each query name's closest reference ``match`` at edit ``distance`` 0 or 1, if any.

    Both inputs must hold distinct names in ``name_col``. The Levenshtein distance is computed over
    code points and ignores ASCII case. Ties go to the lexicographically smallest name.
    """
    query_df = query_df.select(name_col, _fold_case(name_col))
    reference_df = reference_df.select(
        F.col(name_col).alias("match"), _fold_case(name_col)
    )
    folded = F.col("folded")
    position = F.col("position")
    variant = F.col("rest")
    deletion_index = (
        _explode_deletions(_filter_candidates(reference_df, query_df))
        .withColumn("key", _deletion_key(position, variant))
        .groupBy("key.a", "key.b")
        .agg(F.min("match").alias("match"))
    )
    exact_or_substitution_key = _deletion_key(position, variant)
    deletion_key = _deletion_key(_NO_DELETION, variant)
    insertion_key = _deletion_key(position + 1, folded)
    join_keys = F.inline(
        F.array(exact_or_substitution_key, deletion_key, insertion_key)
    )
    probes = _explode_deletions(query_df).select(name_col, join_keys)
    distance = F.levenshtein(_fold_case(name_col), _fold_case("match"), 1).alias(
        "distance"
    )
    return (
        lookup_join(probes, deletion_index, ["a", "b"])
        .select(name_col, "match")
        .distinct()
        .select(name_col, "match", distance)
        .filter(F.col("distance") >= 0)
        .groupBy(name_col)
        .agg(F.min(F.struct("distance", "match")).alias("best"))
        .select(name_col, "best.match", "best.distance")
    )
