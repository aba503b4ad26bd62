"""Score documents with an unpruned n-gram language model.

The model grows with the corpus, so no task loads all of it. The vocabulary is sharded by word, and the Elias-Fano
tries by an n-gram's first word. To limit skew, hot first words are salted with the second word, and hot bigrams with
the third. Texts are materialized once as blocks of token ids and are not shuffled again: each block sends its distinct
words and n-grams as lookup requests to their shards, whose tasks memory-map the shard file and respond.

Counts are smoothed with a Dirichlet prior on the next lower order, down to add-0.1 unigram frequencies. The prior's
strength grows with a context's count as its number of distinct successors would (Heaps' law). This is a variant of
Witten-Bell smoothing that depends only on totals, so a context can span shards without changing any probability.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, xxhash64

from riskloom.llm import blocks, parcels
from riskloom.llm.mapped_files import memory_map_table, write_and_map
from riskloom.llm.ngram_trie import NO_WORD, PROBABILITIES, NgramTrie, distinct_columns
from riskloom.session import get_shuffle_partitions
from riskloom.storage import files
from riskloom.storage.scratch import (
    materialize,
    materialize_bucketed,
    new_scratch_path,
    temporary_tables,
)

WORD_PSEUDO_COUNT = 0.1
# A bigram outside the top 100,000 prefixes less than 1/100,000 of the n-grams, so it is not salted.
MAX_HOT_BIGRAMS = 100_000
_BEGIN, _END, _FIRST_WORD = 1, 2, 3
# Sentinel block id for the empty requests that ensure every shard is built.
_NO_BLOCK = -1
_MANIFEST = "model.json"
_BLOCKS_SCHEMA = """
    block long, doc_ids array<long>, texts binary, tokens binary, words binary,
    n_words long, n_tokens long, train_tokens long, train_docs long
"""
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""


@dataclass(frozen=True)
class NgramSettings:
    """N-gram model settings. ``block_bytes`` and ``shard_size`` bound task memory and don't affect scores.

    Attributes:
        order: The maximum n-gram length.
        prior_scale: A context seen c times gives ``prior_scale * c ** prior_exponent`` counts to the next lower order.
        block_bytes: The amount of text held in memory at once.
        shard_size: The approximate number of words or n-grams sent to each shard.
    """

    order: int = 3
    prior_scale: float = 8.0
    prior_exponent: float = 0.75
    block_bytes: int = 8 << 20
    shard_size: int = 1_000_000

    def __post_init__(self) -> None:
        if self.order < 2 or self.prior_scale <= 0:
            raise ValueError("order must be at least 2, and prior_scale positive")

    def prior_strength(self, counts: np.ndarray) -> np.ndarray:
        """Return the prior pseudo-counts for the given context counts."""
        return self.prior_scale * np.maximum(counts, 1) ** self.prior_exponent


def train_and_score(
    docs: DataFrame, is_train: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Train on the documents matching ``is_train`` and score all documents in one exchange, without saving the model.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The output columns are
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (unigram log10 probability) and ``score`` (log10 probability under the full model).

    A null text is treated as empty and has only the end token. Texts are never truncated. Duplicate rows are each
    counted and scored, ids may be null, and rows where ``is_train`` is null are held out. Other columns are ignored.
    Empty input gives an empty result, and all scores are zero if there is no training data.
    """
    model, encoded = _prepare_training(
        docs,
        is_train,
        settings,
        new_scratch_path(docs.sparkSession, "model"),
        keep=False,
    )
    return _score_blocks(encoded, _query_tries(encoded, model, learning=True), model)


def train_model(
    docs: DataFrame, model_dir: str, settings: NgramSettings = NgramSettings()
) -> None:
    """Train on all documents and save the model to a shared directory, which must not already contain one."""
    spark = docs.sparkSession
    if files.exists(spark, f"{model_dir}/{_MANIFEST}"):
        raise FileExistsError(f"{model_dir} already holds a model")
    with temporary_tables(spark):
        model, encoded = _prepare_training(
            docs, lit(True), settings, model_dir, keep=True
        )
        _query_tries(encoded, model, learning=True).write.format("noop").mode(
            "overwrite"
        ).save()
    files.write_text_atomic(
        spark, f"{model_dir}/{_MANIFEST}", json.dumps(asdict(model))
    )


def score_documents(docs: DataFrame, model_dir: str) -> DataFrame:
    """Score documents with a saved model. The output matches ``train_and_score`` for held-out rows."""
    spark = docs.sparkSession
    manifest = json.loads(files.read_text(spark, f"{model_dir}/{_MANIFEST}"))
    manifest |= {
        "settings": NgramSettings(**manifest["settings"]),
        "folder": files.qualify_path(spark, model_dir),
    }
    model = _ModelMetadata(**manifest)
    token_blocks = _materialize_blocks(docs, lit(False), model.settings)
    num_tokens = token_blocks.selectExpr("sum(n_tokens)").first()[0] or 1
    model = replace(
        model,
        readers_per_shard=math.ceil(
            num_tokens / model.trie_shards / model.settings.shard_size
        ),
    )
    encoded = _with_word_ids(
        token_blocks, _query_vocabulary(token_blocks, model, learning=False), model
    )
    return _score_blocks(encoded, _query_tries(encoded, model, learning=False), model)


@dataclass(frozen=True)
class _ModelMetadata:
    """A model's storage location, sharding scheme and training totals.

    Attributes:
        spread_pairs: For each hot bigram, its two word ids, the first word's count and the bigram's count.
        readers_per_shard: The number of tasks serving each saved shard, so that a small model can score a large corpus.
    """

    settings: NgramSettings
    folder: str
    keep: bool
    word_shards: int
    trie_shards: int
    train_tokens: int
    train_docs: int
    distinct_tokens: int = 0
    spread_pairs: list[list[int]] = field(default_factory=list)
    readers_per_shard: int = 1

    @property
    def spread_above(self) -> int:
        return max(1, self.settings.shard_size // 16)

    def word_shard_of(self, words: pa.Array) -> np.ndarray:
        return (blocks.hash_strings(words) % np.uint64(self.word_shards)).view(np.int64)

    def trie_shard_of(self, ngrams: np.ndarray, first_counts: np.ndarray) -> np.ndarray:
        hashes = blocks.hash_pairs(
            ngrams[0], ngrams[1] % (first_counts // self.spread_above + 1)
        )
        rows, bigram_indexes = self._find_pairs(ngrams)
        if len(rows):
            salts = ngrams[2][rows] % (
                self._pairs[3][bigram_indexes] // self.spread_above + 1
            )
            hashes[rows] = blocks.hash_pairs(
                blocks.hash_pairs(ngrams[0][rows], ngrams[1][rows]), salts
            )
        return (hashes % np.uint64(self.trie_shards)).view(np.int64)

    def pairs_elsewhere(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one correction entry per hot bigram that raises its shard-local count to its global count."""
        rows, bigram_indexes = self._find_pairs(ngrams)
        corrections = np.full((len(ngrams) + 2, len(self.spread_pairs)), NO_WORD)
        corrections[:2], corrections[-1], corrections[-2] = (
            self._pairs[:2],
            self._pairs[2],
            self._pairs[3],
        )
        np.subtract.at(corrections[-2], bigram_indexes, counts[rows])
        return corrections

    @cached_property
    def _pairs(self) -> np.ndarray:
        bigrams = np.array(self.spread_pairs, np.int64).reshape(-1, 4).T.copy()
        return np.ascontiguousarray(
            bigrams[:, np.argsort(blocks.hash_pairs(bigrams[0], bigrams[1]))]
        )

    def _find_pairs(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of the n-grams that start with a hot bigram, and the indexes of those bigrams."""
        rows = np.flatnonzero(np.isin(ngrams[0], self._pairs[0]))
        first, second = ngrams[0][rows], ngrams[1][rows]
        hot_hashes = blocks.hash_pairs(self._pairs[0], self._pairs[1])
        bigram_indexes = np.minimum(
            np.searchsorted(hot_hashes, blocks.hash_pairs(first, second)),
            len(hot_hashes) - 1,
        )
        is_match = (self._pairs[0][bigram_indexes] == first) & (
            self._pairs[1][bigram_indexes] == second
        )
        return rows[is_match], bigram_indexes[is_match]


class _Block:
    """A deserialized block's tokens, and the distinct n-grams that start one position before each token."""

    def __init__(self, row: dict, model: _ModelMetadata) -> None:
        self.number = row["block"]
        self.doc_ids = row["doc_ids"]
        self.model = model
        lengths, train_mask = parcels.unpack(row["texts"])
        self.offsets = blocks.lengths_to_offsets(lengths + 1)
        self.trains = train_mask.astype(bool)
        ids, counts = parcels.unpack(row["lexicon"])
        self.ids = np.concatenate([[NO_WORD, _BEGIN, _END], ids])
        self.counts = np.concatenate([[0, model.train_docs, model.train_docs], counts])
        # Encode tokens as the rank of their id within the block, which preserves sort order and takes fewer bits.
        order = np.argsort(self.ids, kind="stable")
        ranks = np.where(self.ids == NO_WORD, NO_WORD, np.argsort(order)).astype(
            np.int32
        )
        self.ids, self.counts, self.end = (
            self.ids[order],
            self.counts[order],
            ranks[_END],
        )
        words = ranks[parcels.unpack(row["tokens"])[0] + _FIRST_WORD]
        self.tokens = np.insert(words, np.cumsum(lengths), self.end)
        self.previous = np.roll(self.tokens, 1)
        self.previous[self.offsets[:-1]] = ranks[_BEGIN]

    def training(self) -> np.ndarray:
        return np.repeat(self.trains, np.diff(self.offsets))

    def ngrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, their first-word counts, and the index of the one starting before each token."""
        rows = [self.previous, self.tokens]
        while len(rows) < self.model.settings.order:
            rows.append(np.where(rows[-1] == self.end, NO_WORD, np.roll(rows[-1], -1)))
        windows = np.stack(rows)
        windows[0][windows[1] == NO_WORD] = NO_WORD
        for prev_row, next_row in zip(windows, windows[1:], strict=False):
            next_row[prev_row == NO_WORD] = NO_WORD
        unique_indexes, inverse = distinct_columns(windows)
        windows = windows.take(unique_indexes, axis=1)
        return self.ids[windows], self.counts[windows[0]], inverse


def _prepare_training(
    docs: DataFrame,
    is_train: Column,
    settings: NgramSettings,
    model_dir: str,
    keep: bool,
) -> tuple[_ModelMetadata, DataFrame]:
    """Count words and hot bigrams, and return the model metadata and the blocks with their word ids."""
    spark = docs.sparkSession
    token_blocks = _materialize_blocks(docs, is_train, settings)
    sum_exprs = [
        f"coalesce(sum({name}), 0)"
        for name in ("n_words", "n_tokens", "train_tokens", "train_docs")
    ]
    num_words, num_tokens, train_tokens, train_docs = token_blocks.selectExpr(
        *sum_exprs
    ).first()
    shard_counts = [
        max(get_shuffle_partitions(spark), math.ceil(size / settings.shard_size))
        for size in (num_words, num_tokens)
    ]
    model = _ModelMetadata(
        settings,
        files.qualify_path(spark, model_dir),
        keep,
        *shard_counts,
        train_tokens,
        train_docs,
    )

    responses = materialize(
        _query_vocabulary(token_blocks, model, learning=True), "word-ids"
    )
    vocab_size = (
        responses.filter(f"block = {_NO_BLOCK}").selectExpr("sum(size)").first()[0]
    )
    model = replace(model, distinct_tokens=vocab_size + (train_docs > 0))
    encoded = _with_word_ids(
        token_blocks, responses.filter(f"block != {_NO_BLOCK}"), model
    )
    return (
        replace(
            model,
            spread_pairs=(
                _find_frequent_bigrams(encoded, model) if settings.order > 2 else []
            ),
        ),
        encoded,
    )


def _materialize_blocks(
    docs: DataFrame, is_train: Column, settings: NgramSettings
) -> DataFrame:
    def encode_block(block_id: int, rows: pa.Table) -> pa.Table:
        words, offsets = blocks.split_words(pc.ascii_lower(blocks.get_texts(rows)))
        encoded_words = words.dictionary_encode()
        lengths = np.diff(offsets)
        train_mask = rows["trains"].to_numpy()
        tokens = encoded_words.indices.to_numpy()
        # Assign block-local ids by descending frequency so that most token ids are small.
        order = np.argsort(-np.bincount(tokens), kind="stable")
        counts = np.bincount(
            tokens[np.repeat(train_mask, lengths)], minlength=len(order)
        )
        row = {
            "block": [block_id],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(rows)], rows["doc_id"].combine_chunks()
            ),
            "texts": [parcels.pack(lengths, train_mask)],
            "tokens": [parcels.pack(np.argsort(order)[tokens])],
            "words": [
                parcels.pack_words(encoded_words.dictionary.take(order), counts[order])
            ],
            "n_words": [len(order)],
            "n_tokens": [len(tokens) + len(rows)],
            "train_tokens": [int(counts.sum() + train_mask.sum())],
            "train_docs": [int(train_mask.sum())],
        }
        return pa.table(row)

    rows = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(is_train, lit(False)).alias("trains"),
    )
    return materialize_bucketed(
        blocks.map_blocks(rows, encode_block, _BLOCKS_SCHEMA, settings.block_bytes),
        "block",
        "tokens",
    )


def _query_vocabulary(
    token_blocks: DataFrame, model: _ModelMetadata, learning: bool
) -> DataFrame:
    """Look up each block's word ids and counts. In training, a shard's ``_NO_BLOCK`` response holds the shard size."""

    def build_requests(row: dict) -> pa.Table:
        words, counts = parcels.unpack_words(row["words"])
        return parcels.encode_word_parcels(
            row["block"], model.word_shard_of(words), words, counts
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        shard = requests["shard"][0].as_py()
        uri = f"{model.folder}/words/{shard}.arrow"
        words, counts = parcels.decode_word_parcels(requests)
        requested = words.dictionary_encode()
        if learning:
            totals = np.zeros(len(requested.dictionary), np.int64)
            np.add.at(totals, requested.indices.to_numpy(), counts)
            word_counts = pa.table(
                {"word": requested.dictionary, "count": totals}
            ).filter(totals > 0)
            shard_context = write_and_map(
                word_counts.sort_by([("count", "descending"), ("word", "ascending")]),
                uri,
                model.keep,
            )
        else:
            shard_context = nullcontext(memory_map_table(uri))
        with shard_context as vocab:
            ranks = (
                pc.index_in(requested.dictionary, vocab["word"])
                .fill_null(-1)
                .take(requested.indices)
                .to_numpy()
            )
            ids = np.where(
                ranks < 0,
                NO_WORD,
                _FIRST_WORD + ranks.astype(np.int64) * model.word_shards + shard,
            )
            responses = parcels.encode_payloads(
                requests, [ids, np.append(vocab["count"].to_numpy(), 0)[ranks]]
            )
            sizes = pc.if_else(
                pc.equal(responses["block"], _NO_BLOCK), len(vocab), responses["size"]
            )
        return responses.set_column(2, "size", sizes)

    requests = _map_stored_blocks(
        token_blocks.select("block", "words"), build_requests, parcels.PARCEL_SCHEMA
    )
    if learning:
        requests = _ensure_all_shards(requests, model.word_shards)
    return _process_shard_requests(requests, handle_requests, model.readers_per_shard)


def _with_word_ids(
    token_blocks: DataFrame, responses: DataFrame, model: _ModelMetadata
) -> DataFrame:
    def build_lexicon(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        words, _ = parcels.unpack_words(rows["words"][0].as_py())
        lexicon = parcels.pack(
            *parcels.decode_replies(block_responses, model.word_shard_of(words), 2)
        )
        return pa.table({"block": rows["block"], "lexicon": [lexicon]})

    cogrouped = (
        token_blocks.select("block", "words")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    lexicons = materialize_bucketed(
        cogrouped.applyInArrow(build_lexicon, "block long, lexicon binary"),
        "block",
        "lexicons",
    )
    return token_blocks.select("block", "doc_ids", "texts", "tokens").join(
        lexicons, "block"
    )


def _find_frequent_bigrams(
    encoded: DataFrame, model: _ModelMetadata
) -> list[list[int]]:
    """Return the hot bigrams. A bigram can only be frequent if both its words are, so no others are counted."""

    def count_bigrams(row: dict) -> pa.Table:
        block = _Block(row, model)
        is_frequent = block.counts > model.spread_above
        is_candidate = (
            block.training() & is_frequent[block.previous] & is_frequent[block.tokens]
        )
        bigrams = np.stack([block.previous[is_candidate], block.tokens[is_candidate]])
        unique_indexes, inverse = distinct_columns(bigrams)
        first, second = bigrams[:, unique_indexes]
        columns = [
            block.ids[first],
            block.ids[second],
            block.counts[first],
            np.bincount(inverse),
        ]
        return pa.table(columns, names=["first", "second", "first_count", "n"])

    counts = _map_stored_blocks(
        encoded, count_bigrams, "first long, second long, first_count long, n long"
    )
    totals = counts.groupBy("first", "second", "first_count").agg(F.sum("n").alias("n"))
    hot_bigrams = totals.filter(f"n > {model.spread_above}").orderBy(
        desc("n"), "first", "second"
    )
    return [list(row) for row in hot_bigrams.limit(MAX_HOT_BIGRAMS).collect()]


def _query_tries(
    encoded: DataFrame, model: _ModelMetadata, learning: bool
) -> DataFrame:
    """Look up each block's n-gram probability masses and back-off weights. In training, requests supply the counts."""

    def build_requests(row: dict) -> pa.Table:
        block = _Block(row, model)
        ngrams, first_counts, inverse = block.ngrams()
        counts = np.bincount(inverse[block.training()], minlength=len(first_counts))
        return parcels.encode_parcels(
            block.number,
            model.trie_shard_of(ngrams, first_counts),
            *ngrams,
            counts,
            first_counts,
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        uri = f"{model.folder}/tries/{requests['shard'][0].as_py()}.arrow"
        requested = parcels.decode_parcels(requests, model.settings.order + 2)
        if learning:
            requested = np.hstack(
                [requested, model.pairs_elsewhere(requested[:-2], requested[-2])]
            )
        unique_indexes, inverse = distinct_columns(requested[:-2])
        ngrams = requested[:-2].take(unique_indexes, axis=1)
        first_counts = requested[-1][unique_indexes]
        counts = np.bincount(inverse, requested[-2])
        del requested
        if learning:
            observed = np.flatnonzero(counts)
            prior_strength = model.settings.prior_strength
            trie = NgramTrie.build(
                ngrams.take(observed, axis=1),
                counts[observed],
                first_counts[observed],
                prior_strength,
            )
            shard_context = write_and_map(trie.to_table(), uri, model.keep)
        else:
            shard_context = nullcontext(memory_map_table(uri))
        with shard_context as levels:
            return parcels.encode_payloads(
                requests,
                NgramTrie.from_table(levels).look_up(ngrams).take(inverse, axis=1),
            )

    requests = _map_stored_blocks(encoded, build_requests, parcels.PARCEL_SCHEMA)
    if learning:
        requests = _ensure_all_shards(requests, model.trie_shards)
    return _process_shard_requests(
        requests, handle_requests, model.readers_per_shard
    ).filter(f"block != {_NO_BLOCK}")


def _score_blocks(
    encoded: DataFrame, responses: DataFrame, model: _ModelMetadata
) -> DataFrame:
    def score_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _Block(rows.to_pylist()[0], model)
        ngrams, first_counts, inverse = block.ngrams()
        codes = parcels.decode_replies(
            block_responses,
            model.trie_shard_of(ngrams, first_counts),
            2 * len(ngrams) - 3,
        )
        codes = codes.astype(np.uint8)
        del ngrams, first_counts

        smoothed_total = model.train_tokens + WORD_PSEUDO_COUNT * (
            model.distinct_tokens + 1
        )
        unigram_probs = ((block.counts + WORD_PSEUDO_COUNT) / smoothed_total)[
            block.tokens
        ]
        word_backoffs = 1 / (
            1 + block.counts / model.settings.prior_strength(block.counts)
        )
        probs = (
            PROBABILITIES[codes[0][inverse]]
            + word_backoffs[block.previous] * unigram_probs
        )
        doc_starts = block.offsets[:-1]
        token_positions = np.arange(len(probs)) - np.repeat(
            doc_starts, np.diff(block.offsets)
        )
        for lag, (backoffs, masses) in enumerate(
            zip(codes[1::2], codes[2::2], strict=True), 1
        ):
            ngram_indexes = np.roll(inverse, lag)
            higher_order_probs = (
                PROBABILITIES[masses[ngram_indexes]]
                + PROBABILITIES[backoffs[ngram_indexes]] * probs
            )
            probs = np.where(token_positions >= lag, higher_order_probs, probs)

        scores = {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "held_out": ~block.trains,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(
                (block.counts > 0)[block.tokens], doc_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(doc_starts), model.train_tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), doc_starts),
        }
        return pa.table(scores)

    return (
        encoded.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _map_stored_blocks(
    token_blocks: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from func(batch.slice(index, 1).to_pylist()[0]).to_batches()

    return token_blocks.mapInArrow(map_batches, schema)


def _ensure_all_shards(requests: DataFrame, num_shards: int) -> DataFrame:
    empty_requests = requests.sparkSession.range(num_shards).select(
        lit(_NO_BLOCK), "id", lit(0), lit(b"")
    )
    return requests.union(empty_requests)


def _process_shard_requests(
    requests: DataFrame, handler: Callable[[pa.Table], pa.Table], num_readers: int
) -> DataFrame:
    salted = requests.withColumn("reader", pmod(xxhash64("block"), lit(num_readers)))
    return salted.groupBy("shard", "reader").applyInArrow(
        handler, parcels.PARCEL_SCHEMA
    )
