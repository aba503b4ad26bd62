"""Arrow and NumPy utilities for processing a partition's texts in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.storage.shipping import ship_library

BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def map_blocks(
    df: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call ``func`` with a unique block ID and the rows of each block of about ``block_bytes`` of ``text``.

    Texts are never split: a block ends with the row that reaches the size limit.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            _rebatch(batches, block_bytes), first_block_id
        ):
            yield from func(block_id, block).to_batches()

    ship_library(df.sparkSession)
    return df.withColumn("text", df["text"].cast("string")).mapInArrow(
        process_partition, schema
    )


def get_texts(block: pa.Table) -> pa.StringArray:
    """Return the ``text`` column as a contiguous array, with nulls replaced by empty strings."""
    return block["text"].fill_null("").combine_chunks().cast(pa.string())


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` into the slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the offsets that delimit each text's words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers, using the SplitMix64 constants."""
    hashes = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes += right.view(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the runs delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def _rebatch(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], block_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)
