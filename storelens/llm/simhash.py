"""Near-duplicate detection using SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints within Hamming distance ``k`` share at least ``8 - k`` of their eight bytes,
so distinct fingerprints are indexed by (position, byte). Within a posting list, the distance is
computed only for pairs that share that many bytes. No match is missed, and candidate pairs exist
only in a task's arrays, never as DataFrame rows.

A large group of near duplicates skews a few posting lists. One linear pass connects most of such a
group, and members already known to be connected are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm import arrays
from storelens.llm.batches import KeepColumns, annotate, named, unique_column_name
from storelens.llm.linking import UnionFind, with_component_leader
from storelens.operators.components import connected_components
from storelens.operators.skew import lookup_join
from storelens.workspace import materialize, materialize_with_metrics

_BYTES = 8
_SEED = 42
# Skew threshold as a multiple of list_size. Above it, finding a list's core component can pay off.
_CROWDING = 4
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle length (``shingle_words``) and Hamming distance threshold (``max_distance``).

    ``list_size`` is the approximate maximum number of fingerprints compared in one bucket. It does
    not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    list_size: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _BYTES:
            raise ValueError(
                "max_distance must be from 0 to 7, or a link need not share a byte"
            )

    @property
    def min_shared(self) -> int:
        """The minimum number of bytes that matching fingerprints share."""
        return _BYTES - self.max_distance


def _hash_shingles(text: bytes | None, size: int) -> np.ndarray:
    words = (text or b"").lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(size, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    return np.fromiter(hashes, "<u8")


def _compute_fingerprints(size: int, texts: pa.Array) -> pa.Array:
    hashes = [_hash_shingles(text, size) for text in texts.to_pylist()]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = arrays.lengths_to_sequence_ids(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, _BYTES).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def with_fingerprint(
    docs: DataFrame,
    rules: SimHashConfig = SimHashConfig(),
    *,
    text_col: str = "text",
    output_col: str = "fingerprint",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add each full text's SimHash as a long: the bits set in over half its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle length
    forms a single shingle. A null text or one with no words has fingerprint zero.
    """
    text = named(text_col).cast("string").cast("binary")
    fingerprint_batch = partial(_compute_fingerprints, rules.shingle_words)
    return annotate(docs, [text], fingerprint_batch, output_col, "bigint", keep)


def _build_postings(nodes: DataFrame, n_nodes: int, rules: SimHashConfig) -> DataFrame:
    """Build the inverted index, with one row per fingerprint (``node``) and posting ``list``.

    A matching pair shares one of the first ``k + 1`` bytes, so later positions are not indexed. It
    also shares ``d`` of the first ``k + d``. If single-byte posting lists would be too long, the
    index uses composite keys of ``d`` bytes; each extra byte makes the lists 256 times shorter.
    """
    n_key_bytes = 1
    while (
        n_key_bytes < rules.min_shared and n_nodes > rules.list_size * 256**n_key_bytes
    ):
        n_key_bytes += 1
    index_keys = []
    for positions in combinations(range(rules.max_distance + n_key_bytes), n_key_bytes):
        mask_bytes = bytes(0xFF * (position in positions) for position in range(_BYTES))
        mask = F.lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("bigint")
        index_keys.append(F.xxhash64(mask, F.col("node").bitwiseAND(mask)))
    return nodes.select("node", F.explode(F.array(index_keys)).alias("list"))


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("list", "node"), n_chunks)


def _assign_buckets(postings: DataFrame, list_size: int) -> DataFrame:
    """Assign postings to buckets (``cell``): one per list, or one per chunk pair for a long list.

    A list has ``size`` members, of which ``core_size`` are flagged ``in_core`` and already
    connected. These go in the last chunks, which are paired only with non-core chunks.
    """
    size = F.col("size")
    core_size = F.col("core_size")
    in_core = F.col("in_core")
    n_noncore_chunks = F.when(
        size > list_size, F.ceil(2 * (size - core_size) / list_size)
    ).otherwise(1)
    n_core_chunks = F.ceil(2 * core_size / list_size)
    chunk_id = F.when(in_core, n_noncore_chunks + _chunk_id(n_core_chunks)).otherwise(
        _chunk_id(n_noncore_chunks)
    )
    n_paired_chunks = F.when(in_core, n_noncore_chunks).otherwise(
        n_noncore_chunks + n_core_chunks
    )
    paired_chunk_ids = F.when(
        n_paired_chunks > 0, F.sequence(F.lit(0), n_paired_chunks - 1)
    )
    paired_df = postings.select(
        "node",
        "list",
        chunk_id.alias("own"),
        F.explode(paired_chunk_ids).alias("partner"),
    )
    bucket_id = F.xxhash64(
        "list", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return paired_df.select(bucket_id.alias("cell"), "node")


def _link_buckets(
    cells: np.ndarray, nodes: np.ndarray, rules: SimHashConfig
) -> pa.RecordBatch:
    """Return spanning forest edges for the matches in complete, contiguously stored buckets.

    Sorting the largest buckets first lets two array slices cover all pairs ``gap`` positions apart.
    """
    bucket_sizes = np.unique(cells, return_counts=True)[1]
    posting_bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    nodes = nodes[np.argsort(-posting_bucket_sizes, kind="stable")]
    end_by_gap = len(nodes) - np.cumsum(np.bincount(posting_bucket_sizes))
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    union_find = UnionFind(len(unique_nodes))
    bits = nodes.view(np.uint64)
    for gap, end in enumerate(end_by_gap[1:-1].tolist(), 1):
        left, right = bits[: end - gap], bits[gap:end]
        n_shared_bytes = np.bitwise_count(
            (left.view(np.uint8) == right.view(np.uint8)).view(np.uint64)
        )
        candidates = np.flatnonzero(n_shared_bytes >= rules.min_shared)
        if len(candidates):
            distances = np.bitwise_count(left[candidates] ^ right[candidates])
            matches = candidates[distances <= rules.max_distance]
            union_find.link(node_indices[matches], node_indices[matches + gap])
    roots = unique_nodes[union_find.roots]
    return pa.record_batch(
        {
            "node": unique_nodes[roots != unique_nodes],
            "other": roots[roots != unique_nodes],
        }
    )


def _link_partition(
    rules: SimHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from postings sorted by bucket, buffering buckets that may span batches."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        postings = np.hstack(
            [buffered, [column.to_numpy() for column in batch.columns]]
        )
        last_bucket_start = np.searchsorted(postings[0], postings[0, -1])
        yield _link_buckets(*postings[:, :last_bucket_start], rules)
        buffered = postings[:, last_bucket_start:]
    yield _link_buckets(*buffered, rules)


def _links_within(cells: DataFrame, rules: SimHashConfig) -> DataFrame:
    sorted_df = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_df.mapInArrow(
        partial(_link_partition, rules), "node bigint, other bigint"
    )


def _mark_core_components(
    postings: DataFrame, rules: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Flag each posting list's core: its largest connected component using within-chunk edges.

    Return the flagged postings and edges that span the components.
    """
    bucket_id = F.xxhash64("list", _chunk_id(F.ceil(F.col("size") / rules.list_size)))
    edges = _links_within(postings.select(bucket_id.alias("cell"), "node"), rules)
    components = materialize(connected_components(edges))
    joined_df = postings.join(components, "node", "left")
    component_sizes = (
        joined_df.filter("component IS NOT NULL").groupBy("list", "component").count()
    )
    core_components = component_sizes.groupBy("list").agg(
        F.max(F.struct("count", "component")).alias("core")
    )
    flagged_df = lookup_join(
        joined_df, materialize(core_components), ["list"], "left"
    ).select(
        *postings.columns,
        F.zeroifnull("core.count").alias("core_size"),
        (F.col("component") == F.col("core.component"))
        .eqNullSafe(True)
        .alias("in_core"),
    )
    return flagged_df, components.toDF("node", "other")


def _links(nodes: DataFrame, n_nodes: int, rules: SimHashConfig) -> DataFrame:
    """Return (``node``, ``other``) edges with the same components as the full similarity graph."""
    postings = _build_postings(nodes, n_nodes, rules)
    list_sizes = postings.groupBy("list").agg(F.count("*").alias("size"))
    is_skewed = F.zeroifnull("size") > _CROWDING * rules.list_size
    oversized_lists, (n_skewed,) = materialize_with_metrics(
        list_sizes.filter(F.col("size") > rules.list_size), F.count_if(is_skewed)
    )
    joined_df = lookup_join(postings, oversized_lists, ["list"], "left")
    non_skewed_df = joined_df.filter(~is_skewed).withColumns(
        {"core_size": F.lit(0), "in_core": F.lit(False)}
    )
    if not n_skewed:
        return _links_within(_assign_buckets(non_skewed_df, rules.list_size), rules)
    skewed_df, known_edges = _mark_core_components(joined_df.filter(is_skewed), rules)
    return _links_within(
        _assign_buckets(non_skewed_df.unionByName(skewed_df), rules.list_size), rules
    ).union(known_edges)


def find_fingerprint_representatives(
    rows: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each distinct bigint ``fingerprint`` to ``leader``, its component's minimum ``key``."""
    distinct_df = rows.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("key").alias("key")
    )
    nodes, (n_nodes,) = materialize_with_metrics(distinct_df, F.count("*"))
    representatives = with_component_leader(nodes, _links(nodes, n_nodes, rules), "key")
    return representatives.select(F.col("node").alias("fingerprint"), "leader")


def assign_simhash_groups(
    docs: DataFrame,
    rules: SimHashConfig = SimHashConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` as 16 hex digits, and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, or null if all its ids are
    null. Texts with no words and rows with a null id are matched like any other. Duplicate rows
    are preserved, and other columns are ignored.
    """
    keyed_df = docs.select(named(id_col).alias("key"), named(text_col).alias("text"))
    fingerprints = materialize(with_fingerprint(keyed_df, rules, keep=["key"]))
    return lookup_join(
        fingerprints,
        find_fingerprint_representatives(fingerprints, rules),
        ["fingerprint"],
    ).select(
        F.col("key").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rules: SimHashConfig = SimHashConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`assign_simhash_groups` group, keeping all columns.

    The row with the minimum id is kept. Null ids sort last, and the text hash breaks ties.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    key = F.struct(
        named(id_col).isNull().alias("nameless"),
        named(id_col).alias("id"),
        F.xxhash64(named(text_col)).alias("text_hash"),
    )
    keyed_df = docs.select(key.alias("key"), named(text_col).alias("text"))
    representatives = find_fingerprint_representatives(
        with_fingerprint(keyed_df, rules, keep=["key"]), rules
    )
    representative_keys = representatives.select(
        F.col("leader").alias(key_col)
    ).distinct()
    # Match the materialized key type exactly so the window and join share one shuffle of the texts.
    key = key.cast(representative_keys.schema[key_col].dataType)
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduplicated_df = (
        docs.withColumn(key_col, key)
        .withColumn(row_number_col, row_number)
        .filter(named(row_number_col) == 1)
    )
    return deduplicated_df.join(representative_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )
