"""Near-duplicate clustering using 64-bit SimHash fingerprints and bit-sliced Hamming distances.

By the pigeonhole principle, two fingerprints within Hamming distance r match on at least one of any r + 1 disjoint
bit masks. Distinct fingerprints are bucketed by these masks, and oversized buckets are split recursively on their
unmasked bits. This bounds bucket size regardless of skew without missing any near-duplicate pair.

Within buckets, fingerprints are stored as 64 bit planes. Each machine word holds the same bit of 64 fingerprints,
so bitwise adders can compute 64 distances in parallel.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from riskloom.llm import blocks
from riskloom.operators.graph import with_cluster_totals
from riskloom.operators.skew import salted_join
from riskloom.storage.scratch import materialize
from riskloom.storage.shipping import ship_library

HASH_SEED = 42
_ALL_LANES = ~np.uint64(0)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
# Comparisons per vectorized step. Each compares one fingerprint against a block of 64.
_COMPARISONS_PER_STEP = 1 << 15


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in each near-duplicate cluster.

    Returns one row per input row, including duplicates, so empty input gives empty output. Extra columns are ignored.
    Null and blank texts have fingerprint zero and are clustered normally. Null ids are skipped when choosing
    ``component_id``, which is null only if every id in the cluster is null. Texts are never truncated.
    """
    return link_fingerprints(
        fingerprints(docs_df, shingle_words), max_distance, max_bucket
    )


def fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise strict majority of the text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined with spaces. Every
    occurrence of a shingle is counted. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_block(_: int, block: pa.Table) -> pa.Table:
        shingles, offsets = _build_shingles(
            pc.ascii_lower(blocks.get_texts(block)), shingle_words
        )
        simhashes = _majority_bits(blocks.hash_strings(shingles, HASH_SEED), offsets)
        return pa.table({"doc_id": block["doc_id"], "fingerprint": simhashes})

    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    return blocks.map_blocks(
        texts_df,
        fingerprint_block,
        "doc_id long, fingerprint long",
        block_bytes=1 << 20,
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, max_bucket: int = 4096
) -> DataFrame:
    """Add ``component_id`` to ``doc_id`` and ``fingerprint`` rows. Fingerprints are deduplicated before comparison.

    Args:
        max_distance: Maximum Hamming distance between directly linked fingerprints.
        max_bucket: Size above which a bucket is split. Does not affect the result.
    """
    if max_distance < 0 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance"
        )
    ship_library(fingerprints_df.sparkSession)
    fingerprints_df = materialize(
        fingerprints_df.selectExpr("doc_id", "fingerprint AS node"), "fingerprints"
    )
    nodes_df = fingerprints_df.groupBy("node").agg(
        expr("min(doc_id) AS first_id"), expr("count(*) AS copies")
    )
    nodes_df = materialize(nodes_df, "distinct-fingerprints")
    edges_df = (
        _assign_buckets(nodes_df.select("node"), max_distance + 1, max_bucket)
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(partial(_link_buckets, radius=max_distance), "a long, b long")
    )
    components_df = with_cluster_totals(
        nodes_df, edges_df.distinct(), expr("min(first_id) AS component_id")
    )
    components_df = materialize(
        components_df.select("node", "copies", "component_id"), "groups"
    )
    members_df = salted_join(
        fingerprints_df, components_df, "node", size="copies", spread_by="doc_id"
    )
    return members_df.selectExpr("doc_id", "node AS fingerprint", "component_id")


def _build_shingles(
    texts: pa.StringArray, length: int
) -> tuple[pa.StringArray, np.ndarray]:
    words, word_offsets = blocks.split_words(texts)
    word_counts = np.diff(word_offsets)
    offsets = blocks.lengths_to_offsets(
        np.maximum(word_counts - length + 1, word_counts > 0)
    )
    doc_idx = blocks.offsets_to_run_ids(offsets)
    starts = np.arange(len(doc_idx)) + (word_offsets - offsets)[doc_idx]
    doc_ends = word_offsets[doc_idx + 1]
    parts = [
        words.take(pa.array(starts + step, mask=starts + step >= doc_ends))
        for step in range(length)
    ]
    return pc.binary_join_element_wise(*parts, " ", null_handling="skip"), offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    bin_offsets = blocks.offsets_to_run_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > sizes[:, None], axis=1, bitorder="little"
        )
        .view(np.int64)
        .ravel()
    )


def _assign_buckets(nodes_df: DataFrame, num_bands: int, max_bucket: int) -> DataFrame:
    """Return ``node``, ``mask`` and ``key`` rows such that every near-duplicate pair shares a bucket of bounded size.

    Splitting terminates because a bucket with f unmasked bits holds at most 2 ** f nodes.
    """
    # Assign a bucket's unmasked bits round-robin to the masks of its child buckets.
    free_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    band_bits = f"filter({free_bits}, (bit, turn) -> turn % {num_bands} = part)"
    child_masks = f"transform(sequence(0, {num_bands - 1}), part -> aggregate({band_bits}, mask, (m, bit) -> m | 1L << bit))"

    def explode_masks(df: DataFrame) -> DataFrame:
        return df.selectExpr("node", "explode(masks) AS mask").selectExpr(
            "node", "mask", "node & mask AS key"
        )

    initial_masks = nodes_df.sparkSession.sql(
        f"SELECT {child_masks} FROM VALUES (0L) AS whole(mask)"
    ).first()[0]
    finished_dfs = []
    pending_df = explode_masks(
        nodes_df.withColumn("masks", lit(initial_masks).cast("array<long>"))
    )
    while True:
        sizes_df = pending_df.groupBy("mask", "key").agg(expr("count(*) AS size"))
        sizes_df = materialize(
            sizes_df.selectExpr(
                "*", f"IF(size > {max_bucket}, {child_masks}, NULL) AS masks"
            ),
            "sizes",
        )
        if sizes_df.filter(f"size > {max_bucket}").isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, pending_df)
        buckets_df = materialize(
            salted_join(
                pending_df, sizes_df, ["mask", "key"], size="size", spread_by="node"
            ),
            "buckets",
        )
        finished_dfs.append(
            buckets_df.filter("masks IS NULL").select("node", "mask", "key")
        )
        pending_df = explode_masks(buckets_df).distinct()


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket. Each batch's last bucket is buffered, as it may span batches."""
    buffered = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch[name].to_numpy() for name in ("node", "mask", "key")]]
        )
        offsets = np.flatnonzero(blocks.run_start_mask(rows[1], rows[2]))
        buffered = rows[:, offsets[-1] :]
        yield _spanning_links(rows[0, : offsets[-1]], offsets, radius)
    yield _spanning_links(buffered[0], np.array([0, buffered.shape[1]]), radius)


def _spanning_links(
    nodes: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each node to the smallest node in its local component using union-find, with at most one edge per node."""
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    for left, right in find_near_pairs(nodes, bucket_offsets, radius):
        left = roots[node_idx[left]]
        right = roots[node_idx[right]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            left, right = roots[left], roots[right]
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": unique_nodes[roots[has_parent]], "b": unique_nodes[has_parent]}
    )


def find_near_pairs(
    simhashes: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within Hamming distance ``radius``: all same-bucket pairs, and possibly cross-bucket ones."""
    planes = _bit_planes(simhashes)
    first_block = np.arange(len(simhashes)) // 64
    last_block = (
        bucket_offsets[1:][blocks.offsets_to_run_ids(bucket_offsets)] - 1
    ) // 64
    offsets = blocks.lengths_to_offsets(last_block - first_block + 1)
    for start in range(0, offsets[-1], _COMPARISONS_PER_STEP):
        comparisons = np.arange(start, min(start + _COMPARISONS_PER_STEP, offsets[-1]))
        probes = np.searchsorted(offsets, comparisons, side="right") - 1
        yield _compare_hamming_distances(
            simhashes,
            planes,
            probes,
            first_block[probes] + comparisons - offsets[probes],
            radius,
        )


def _bit_planes(simhashes: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: ``planes[bit, block]`` holds that bit of the block's 64 fingerprints, one per lane."""
    padded = np.pad(simhashes, (0, -len(simhashes) % 64))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _compare_hamming_distances(
    simhashes: np.ndarray,
    planes: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe against its target block and return the index pairs within ``radius``.

    The counters are also bit-sliced: ``counters[d]`` holds bit d of all 64 distances. They are biased to overflow
    exactly when a distance exceeds the radius, and a block is pruned once all of its lanes have overflowed.
    """
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counters = np.zeros((width, len(probes)), np.uint64)
    counters[[bool(bias >> digit & 1) for digit in range(width)]] = _ALL_LANES
    overflow = np.zeros(len(probes), np.uint64)
    for byte_start in range(0, 64, 8):
        values = simhashes[probes]
        for bit in range(byte_start, byte_start + 8, 2):
            low_diff, high_diff = (
                planes[b][targets] ^ (-(values >> b & 1)).view(np.uint64)
                for b in (bit, bit + 1)
            )
            # Carry-save adder: add two planes to the least significant counter bit, producing a single carry.
            partial_sum = low_diff ^ high_diff
            carry = (low_diff & high_diff) | (partial_sum & counters[0])
            counters[0] ^= partial_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            overflow |= carry
        active = overflow != _ALL_LANES
        probes, targets, counters, overflow = (
            probes[active],
            targets[active],
            counters[:, active],
            overflow[active],
        )
    match_idx, lanes = np.divmod(
        np.flatnonzero(np.unpackbits((~overflow).view(np.uint8), bitorder="little")), 64
    )
    probes = probes[match_idx]
    neighbours = targets[match_idx] * 64 + lanes
    is_valid = (probes < neighbours) & (neighbours < len(simhashes))
    return probes[is_valid], neighbours[is_valid]
