"""Cross-document substring deduplication by iteratively doubling the window length.

A window can only be a duplicate if all of its sub-windows are. Short windows are matched first using truncated
hashes, and only those shared with another document are extended to twice the length. This repeats until the target
length is reached or no candidates remain. A hash collision in an early pass only adds a false-positive candidate;
the final pass compares 128-bit hashes to determine what is removed.

Texts are materialized once, bucketed by block, and never shuffled. In each pass, a block emits its distinct hashes
and receives a one-bit duplicate flag for each.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.llm import blocks, parcels
from riskloom.session import get_shuffle_partitions
from riskloom.storage.scratch import materialize, materialize_bucketed

_ADDED_COLUMNS = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
)
_LAST_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window: int = 13,
    first_window: int = 4,
    block_bytes: int = 8 << 20,
    shard_windows: int = 2_000_000,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, so the earliest document keeps the passage, and repeats within a single document are retained. Each span is
    removed along with its trailing whitespace; all other text is unchanged.

    Returns every input row, including duplicates, with ``n_words``, ``n_removed`` and ``removed_spans`` (word index
    ranges), overwriting any existing columns with those names. Null and empty texts have no words and are returned
    unchanged. Rows with the same id are not deduplicated against each other, and null ids sort last. Texts are never
    truncated. Empty input gives empty output.

    Args:
        first_window: Window length for the first pass. Does not affect the result.
        block_bytes: Bytes of text a task holds at once. Does not affect the result.
        shard_windows: Number of hashes a task compares at once. Does not affect the result.
    """
    if window < 1 or first_window < 1:
        raise ValueError("window and first_window must be at least 1")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS)
    docs_df = docs_df.drop(*added_schema.names).withColumn(
        "text", docs_df["text"].cast("string")
    )
    input_cols = docs_df.columns
    docs_df = docs_df.toDF(
        *[
            name if name in ("doc_id", "text") else f"_carried{i}"
            for i, name in enumerate(input_cols)
        ]
    )
    schema = StructType(
        [*docs_df.schema, *StructType.fromDDL("n_words long, _block long, _row long")]
    )
    bucketed_df = materialize_bucketed(
        blocks.map_blocks(docs_df, _add_row_index, schema, block_bytes),
        "_block",
        "texts",
    )
    texts_df = bucketed_df.select("_block", "_row", "doc_id", "text")

    num_candidates = bucketed_df.selectExpr("sum(n_words)").first()[0] or 0
    level, replies_df = None, docs_df.sparkSession.createDataFrame(
        parcels.NO_PARCELS, parcels.PARCEL_SCHEMA
    )
    while num_candidates and not (level and level.decides):
        length = min(2 * level.length if level else first_window, window)
        num_shards = max(
            get_shuffle_partitions(docs_df.sparkSession),
            math.ceil(num_candidates / shard_windows),
        )
        prev_level, level = level, _DedupPass(
            length, num_shards, decides=length == window
        )
        replies_df = materialize(
            _look_up(texts_df, replies_df, prev_level, level), "repeats"
        )
        num_candidates = (
            replies_df.selectExpr("sum(size) FILTER (WHERE shard < 0)").first()[0] or 0
        )

    cogrouped = bucketed_df.groupBy("_block").cogroup(replies_df.groupBy("block"))
    result_schema = StructType(
        [*bucketed_df.drop("n_words", "_block", "_row").schema, *added_schema]
    )
    deduped_df = cogrouped.applyInArrow(
        lambda rows, replies: _remove_duplicate_spans(_Block(rows), replies, level),
        result_schema,
    )
    return deduped_df.toDF(*input_cols, *added_schema.names)


@dataclass(frozen=True)
class _DedupPass:
    length: int
    shards: int
    decides: bool

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).view(np.int64)

    def short_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to enough leading bits to distinguish about a billion values per shard."""
        return (hashes >> np.uint64(34 - self.shards.bit_length())).view(np.int64)


@dataclass
class _Windows:
    """A block's windows sorted by hash. ``heads`` holds the start index of each run of equal hashes."""

    starts: np.ndarray
    doc_ids: np.ndarray
    heads: np.ndarray
    hashes: list[np.ndarray]

    def first_doc_ids(self) -> np.ndarray:
        return np.minimum.reduceat(self.doc_ids, self.heads)

    def spread(self, run_values: np.ndarray) -> np.ndarray:
        return np.repeat(run_values, np.diff(self.heads, append=len(self.starts)))


class _Block:
    """A block of documents, with words indexed consecutively across the block."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by("_row")
        self.number = rows["_block"][0].as_py()
        self.words, self.offsets = blocks.split_words(blocks.get_texts(self.rows))
        self.owners = blocks.offsets_to_run_ids(self.offsets)

    def all_starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(
            np.arange(len(self.words)) + length <= self.offsets[1:][self.owners]
        )

    def extend(self, starts: np.ndarray, extra_words: int) -> np.ndarray:
        """Return the starts of windows ``extra_words`` longer whose sub-windows are all in the sorted ``starts``."""
        first = starts[:-extra_words]
        last = starts[extra_words:]
        return first[
            (last - first == extra_words) & (self.owners[first] == self.owners[last])
        ]

    def windows(self, starts: np.ndarray, level: _DedupPass) -> _Windows:
        hashes = [
            self._hash_windows(starts, level.length, seed)
            for seed in range(1 + level.decides)
        ]
        order = _argsort_hashes(hashes)
        starts, hashes = starts[order], [lane[order] for lane in hashes]
        run_starts = np.flatnonzero(blocks.run_start_mask(*hashes))
        doc_ids = self.rows["doc_id"].cast(pa.int64()).fill_null(_LAST_ID).to_numpy()
        return _Windows(
            starts,
            doc_ids[self.owners[starts]],
            run_starts,
            [lane[run_starts] for lane in hashes],
        )

    def repeated(self, replies: pa.Table, level: _DedupPass) -> np.ndarray:
        """Return the sorted starts of candidates found in another document (an earlier one, in the final pass)."""
        candidate_parcel = replies.filter(pc.field("shard") < 0)
        windows = self.windows(parcels.decode_parcels(candidate_parcel, 1)[0], level)
        flags = parcels.decode_replies(
            replies.filter(pc.field("shard") >= 0), level.shard_of(windows.hashes[0]), 1
        )
        in_other_block = flags[0].astype(bool)
        min_ids = windows.first_doc_ids()
        if level.decides:
            is_duplicate = windows.spread(in_other_block) | (
                windows.doc_ids > windows.spread(min_ids)
            )
        else:
            is_duplicate = windows.spread(
                in_other_block
                | (np.maximum.reduceat(windows.doc_ids, windows.heads) > min_ids)
            )
        return np.sort(windows.starts[is_duplicate])

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the windows."""
        deltas = np.zeros(len(self.words) + 1, np.int32)
        deltas[starts] = 1
        deltas[starts + length] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    @cached_property
    def _coded_words(self) -> pa.DictionaryArray:
        return self.words.dictionary_encode()

    def _hash_windows(self, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
        is_covered = self.covered(starts, length)
        codes = self._coded_words.indices.to_numpy()[is_covered]
        vocabulary = self._coded_words.dictionary
        used_codes = np.flatnonzero(np.bincount(codes))
        word_hashes = np.zeros(len(vocabulary), np.uint64)
        word_hashes[used_codes] = blocks.hash_strings(vocabulary.take(used_codes), seed)
        hashes, span = word_hashes[codes], 1
        while span < length:
            step = min(span, length - span)
            hashes = blocks.hash_pairs(hashes[:-step], hashes[step:])
            span = span + step
        return hashes[np.cumsum(is_covered, dtype=np.int32)[starts] - 1]


def _add_row_index(number: int, rows: pa.Table) -> pa.Table:
    _, offsets = blocks.split_words(blocks.get_texts(rows))
    rows = rows.append_column("n_words", pa.array(np.diff(offsets)))
    rows = rows.append_column("_block", pa.array(np.full(len(rows), number)))
    return rows.append_column("_row", pa.array(np.arange(len(rows))))


def _argsort_hashes(lanes: list[np.ndarray]) -> np.ndarray:
    """Argsort by the first 64-bit lane as a fast path, falling back to all lanes if distinct hashes tie on it."""
    order = np.argsort(lanes[0])
    if (
        lanes[1:]
        and (
            blocks.run_start_mask(lanes[1][order])
            > blocks.run_start_mask(lanes[0][order])
        ).any()
    ):
        return np.lexsort(lanes[::-1])
    return order


def _look_up(
    texts: DataFrame, replies: DataFrame, shorter: _DedupPass | None, level: _DedupPass
) -> DataFrame:
    """Run one pass and return each block's duplicate flags, plus its candidate starts under a negative shard id."""

    def build_requests(rows: pa.Table, prev_replies: pa.Table) -> pa.Table:
        if shorter and not len(prev_replies):
            return parcels.NO_PARCELS
        block = _Block(rows)
        if shorter:
            starts = block.extend(
                block.repeated(prev_replies, shorter), level.length - shorter.length
            )
        else:
            starts = block.all_starts(level.length)
        if not len(starts):
            return parcels.NO_PARCELS
        windows = block.windows(starts, level)
        if level.decides:
            keys = [
                *(lane.view(np.int64) for lane in windows.hashes),
                windows.first_doc_ids(),
            ]
        else:
            keys = [level.short_hashes(windows.hashes[0])]
        candidate_parcel = parcels.encode_parcels(
            block.number, np.full(len(starts), ~block.number), starts
        )
        return pa.concat_tables(
            [
                candidate_parcel,
                parcels.encode_parcels(
                    block.number, level.shard_of(windows.hashes[0]), *keys
                ),
            ]
        )

    def flag_duplicates(requests: pa.Table) -> pa.Table:
        if requests["shard"][0].as_py() < 0:
            return requests
        keys = parcels.decode_parcels(requests, 3 if level.decides else 1)
        order = _argsort_hashes(list(keys[:2]))
        keys = keys[:, order]
        run_starts = np.flatnonzero(blocks.run_start_mask(*keys[:2]))
        run_lengths = np.diff(run_starts, append=len(order))
        is_duplicate = np.empty(len(order), bool)
        if level.decides:
            is_duplicate[order] = keys[2] > np.repeat(
                np.minimum.reduceat(keys[2], run_starts), run_lengths
            )
        else:
            is_duplicate[order] = np.repeat(run_lengths > 1, run_lengths)
        return parcels.encode_payloads(requests, [is_duplicate])

    requests_df = (
        texts.groupBy("_block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(build_requests, parcels.PARCEL_SCHEMA)
    )
    return requests_df.groupBy("shard").applyInArrow(
        flag_duplicates, parcels.PARCEL_SCHEMA
    )


def _remove_duplicate_spans(
    block: _Block, replies: pa.Table, level: _DedupPass | None
) -> pa.Table:
    removed_idx = np.zeros(0, np.int64)
    if len(replies):
        removed_idx = np.flatnonzero(
            block.covered(block.repeated(replies, level), level.length)
        )
    doc_idx = block.owners[removed_idx]
    run_starts = np.flatnonzero(
        blocks.run_start_mask(doc_idx, removed_idx - np.arange(len(removed_idx)))
    )
    starts = removed_idx[run_starts]
    span_doc_idx = doc_idx[run_starts]
    stops = starts + np.diff(run_starts, append=len(removed_idx))
    doc_starts = block.offsets[span_doc_idx]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    span_offsets = np.searchsorted(span_doc_idx, np.arange(len(block.offsets)))

    rows = block.rows.drop_columns(["_block", "_row"])
    texts = _remove_word_ranges(blocks.get_texts(rows), span_doc_idx, starts, stops)
    rows = rows.set_column(
        rows.column_names.index("text"),
        "text",
        pc.if_else(rows["text"].is_valid(), texts, None),
    )
    rows = rows.append_column(
        "n_removed", pa.array(np.bincount(doc_idx, minlength=len(rows)))
    )
    return rows.append_column(
        "removed_spans", pa.ListArray.from_arrays(span_offsets, spans)
    )


def _remove_word_ranges(
    texts: pa.StringArray, doc_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.StringArray:
    """Remove word ranges, indexed across all texts, along with their trailing whitespace."""
    data, offsets = blocks.to_byte_buffer(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.concatenate([[True], is_whitespace])
    is_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(is_boundary[:-1] & ~is_whitespace), len(data)
    )
    byte_starts = word_starts[starts]
    byte_stops = np.minimum(word_starts[stops], offsets[doc_idx + 1])
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    offset_shifts = blocks.lengths_to_offsets(byte_stops - byte_starts)[
        np.searchsorted(doc_idx, np.arange(len(offsets)))
    ]
    return blocks.split_bytes(data[keep_mask], offsets - offset_shifts).view(
        pa.string()
    )
