"""Batched shuffle records ("parcels") for jobs with one key per word of the corpus.

One Spark row per key would be several times the size of the text. Instead, each block of text sends each shard one
parcel of its distinct keys, and the shard replies with a parcel of values in the same order, so neither positions nor
duplicates are shuffled. Even a hot key reaches its shard only once per block.

Parcels get smaller as the shard count grows. Large parcels are compressed individually. Small ones are encoded and
decoded in bulk without compression, so in the worst case a key costs as much as a plain Spark row.
"""

import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from riskloom.llm.blocks import (
    to_byte_buffer,
    split_bytes,
    lengths_to_offsets,
    run_start_mask,
)

PARCEL_SCHEMA = "block long, shard long, size long, payload binary"
_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "size": pa.int64(),
        "payload": pa.binary(),
    }
)
NO_PARCELS = _ARROW_SCHEMA.empty_table()
_COMPRESS_FROM = 200
_HEADER = struct.Struct("<IB")


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns. Each byte plane is encoded separately, so small values compress well."""
    columns = [np.ascontiguousarray(column, "<u8") for column in columns]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(columns[0]) * sum(widths)
    )
    parts = [_HEADER.pack(len(columns[0]), len(columns)), bytes(widths)]
    for column, width in zip(columns, widths, strict=True):
        for byte_index in range(width):
            plane = np.ascontiguousarray(column.view(np.uint8)[byte_index::8])
            parts += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack(payload: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into an int64 matrix with one row per packed column."""
    length, num_columns = _HEADER.unpack_from(payload)
    widths = payload[_HEADER.size : _HEADER.size + num_columns]
    data = np.frombuffer(
        zstandard.decompress(payload[_HEADER.size + num_columns :]), np.uint8
    )
    planes = iter(data.reshape(sum(widths), length))
    columns = np.zeros((num_columns, length), "<i8")
    for column, width in zip(columns, widths, strict=True):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(planes)
    return columns


def pack_words(words: pa.Array, counts: np.ndarray) -> bytes:
    """Compress words and their counts."""
    data, offsets = to_byte_buffer(words)
    lengths_and_counts = pack(np.diff(offsets), counts)
    return (
        len(lengths_and_counts).to_bytes(4)
        + lengths_and_counts
        + zstandard.compress(data, 1)
    )


def unpack_words(payload: bytes) -> tuple[pa.BinaryArray, np.ndarray]:
    """Decompress the output of ``pack_words`` into words and counts."""
    words_start = 4 + int.from_bytes(payload[:4])
    lengths, counts = unpack(payload[4:words_start])
    return (
        split_bytes(
            np.frombuffer(zstandard.decompress(payload[words_start:]), np.uint8),
            lengths_to_offsets(lengths),
        ),
        counts,
    )


def encode_parcels(
    block: int, shards: np.ndarray, sorted_keys: np.ndarray, *other_columns: np.ndarray
) -> pa.Table:
    """Partition rows of integer columns into one parcel per shard. The first column is delta-encoded."""
    order, headers = _partition_by_shard(block, shards)
    starts = lengths_to_offsets(headers["size"].to_numpy())[:-1]
    sorted_keys = sorted_keys[order]
    deltas = np.diff(sorted_keys, prepend=0)
    deltas[starts] = sorted_keys[starts]
    return encode_payloads(
        headers, [deltas, *[column[order] for column in other_columns]]
    )


def decode_parcels(parcels: pa.Table, columns: int) -> np.ndarray:
    """Decode the integer columns sent to a shard, concatenated in parcel order."""
    matrix = _decode_payloads(parcels, columns)
    sizes = parcels["size"].to_numpy()
    prefix_sums = lengths_to_offsets(matrix[0])
    matrix[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    return matrix


def encode_word_parcels(
    block: int, shards: np.ndarray, words: pa.BinaryArray, counts: np.ndarray
) -> pa.Table:
    """Partition words and their counts into one parcel per shard. Words must not contain spaces."""
    order, headers = _partition_by_shard(block, shards)
    count_strings = pa.array(counts[order]).cast(pa.string()).cast(pa.binary())
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.take(order), count_strings, b"", b" ")
    )
    raw_payloads = split_bytes(
        data, offsets[lengths_to_offsets(headers["size"].to_numpy())]
    )
    return headers.append_column(
        "payload",
        _transcode_large_payloads(
            raw_payloads, headers, lambda raw: zstandard.compress(raw, 1)
        ),
    )


def decode_word_parcels(parcels: pa.Table) -> tuple[pa.BinaryArray, np.ndarray]:
    """Decode the words and counts sent to a shard, concatenated in parcel order."""
    data, _ = to_byte_buffer(
        _transcode_large_payloads(
            parcels["payload"].combine_chunks(), parcels, zstandard.decompress
        )
    )
    parts = pc.split_pattern(split_bytes(data, np.array([0, len(data)])), " ").flatten()
    word_indices = np.arange(0, len(parts) - 1, 2)
    return (
        parts.take(word_indices),
        parts.take(word_indices + 1).cast(pa.int64()).to_numpy(),
    )


def encode_payloads(parcels: pa.Table, columns: Sequence[np.ndarray]) -> pa.Table:
    """Encode the next ``size`` rows of ``columns`` as each parcel's payload. Shards use this to build replies."""
    sizes = parcels["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    is_large = sizes >= _COMPRESS_FROM
    raw_indices = np.flatnonzero(np.repeat(~is_large, sizes))
    raw_rows = np.stack([column[raw_indices] for column in columns], axis=1).astype(
        "<i8"
    )
    raw_payloads = split_bytes(
        raw_rows.ravel().view(np.uint8),
        lengths_to_offsets(sizes * ~is_large) * 8 * len(columns),
    )
    spans = zip(offsets[:-1][is_large], offsets[1:][is_large], strict=True)
    compressed = pa.array(
        [pack(*[column[start:stop] for column in columns]) for start, stop in spans],
        pa.binary(),
    )
    payloads = pc.replace_with_mask(raw_payloads, is_large, compressed)
    return parcels.select(["block", "shard", "size"]).append_column("payload", payloads)


def decode_replies(replies: pa.Table, shards: np.ndarray, columns: int) -> np.ndarray:
    """Decode a block's replies and restore the original row order, given the shard each row was sent to."""
    values = np.empty((columns, len(shards)), np.int64)
    values[:, np.argsort(shards, kind="stable")] = _decode_payloads(
        replies.sort_by("shard"), columns
    )
    return values


def _partition_by_shard(block: int, shards: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """Return the indices that sort rows by shard, and one parcel header (no payload) per distinct shard."""
    order = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(run_start_mask(shards[order]))
    sizes = np.diff(starts, append=len(order))
    return order, pa.table(
        {
            "block": np.full(len(starts), block),
            "shard": shards[order[starts]],
            "size": sizes,
        }
    )


def _decode_payloads(parcels: pa.Table, columns: int) -> np.ndarray:
    sizes = parcels["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    is_large = sizes >= _COMPRESS_FROM
    matrix = np.empty((columns, offsets[-1]), np.int64)
    raw_bytes, _ = to_byte_buffer(parcels["payload"].filter(~is_large).combine_chunks())
    matrix[:, np.flatnonzero(np.repeat(~is_large, sizes))] = (
        raw_bytes.view("<i8").reshape(-1, columns).T
    )
    for index in np.flatnonzero(is_large):
        matrix[:, offsets[index] : offsets[index + 1]] = unpack(
            parcels["payload"][index].as_py()
        )
    return matrix


def _transcode_large_payloads(
    payloads: pa.BinaryArray, parcels: pa.Table, transcode: Callable[[bytes], bytes]
) -> pa.BinaryArray:
    is_large = parcels["size"].to_numpy() >= _COMPRESS_FROM
    return pc.replace_with_mask(
        payloads,
        is_large,
        pa.array(map(transcode, payloads.filter(is_large).to_pylist()), pa.binary()),
    )
