"""One shard of an n-gram model as a compressed trie (Pibiri and Venturini, "Handling massive n-gram datasets").

Level k holds the k-grams, sorted by context. Each word id is stored as an offset from the last value of the previous
context. As a result, a level's word ids and its pointers to each context's words both form monotonic sequences, and
both are Elias-Fano encoded. Probabilities are quantized to one byte.

The model is interpolated: P(w | context) = mass(context, w) + backoff(context) * P(w | shorter context).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from riskloom.llm.blocks import run_start_mask
from riskloom.llm.elias_fano import EliasFano

# Sentinel id for an out-of-vocabulary word or a position past the end of a text.
NO_WORD = 0
# Codebook from byte code to probability. Resolution is finest near one, where back-off weights lie; the last is zero.
PROBABILITIES = np.append(10.0 ** (-14 * (np.arange(255) / 254) ** 2), 0.0)
_CERTAIN, _IMPOSSIBLE = 0, 255
_LOOKUPS_PER_STEP = 1 << 15


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to the byte code of the nearest positive entry in ``PROBABILITIES``."""
    return np.rint(254 * np.sqrt(np.clip(np.log10(probabilities) / -14, 0, 1))).astype(
        np.uint8
    )


@dataclass(frozen=True)
class _TrieLevel:
    pointers: EliasFano
    words: EliasFano
    masses: np.ndarray
    backoffs: np.ndarray

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's node index under its context (a node of the parent level), or -1 if not found."""
        is_run_start = run_start_mask(contexts)
        run_contexts = contexts[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        bases = self.words[self.pointers[run_contexts]]
        ends = self.pointers[run_contexts + 1]
        positions, is_match = self.words.successor(bases[run_ids] + words)
        return np.where(is_match & (positions <= ends[run_ids]), positions - 1, -1)


@dataclass(frozen=True)
class NgramTrie:
    """A trie with one level per n-gram order, starting with unigrams."""

    levels: Sequence[_TrieLevel]

    @classmethod
    def build(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        first_word_counts: np.ndarray,
        prior_strength: Callable[[np.ndarray], np.ndarray],
    ) -> "NgramTrie":
        """Build a trie of smoothed probabilities from n-gram counts.

        Args:
            ngrams: Distinct n-grams as matrix columns, in lexicographic order. Short ones are padded with ``NO_WORD``.
            counts: The count of each n-gram; must be at least 1.
            first_word_counts: The count of each n-gram's first word across all shards.
            prior_strength: Maps a context's count to the pseudo-count assigned to the lower-order context.
        """
        levels = []
        contexts = np.zeros(len(counts), np.int64)
        context_counts = np.ones(1)
        for depth, words in enumerate(ngrams):
            rows = np.flatnonzero(words != NO_WORD)
            is_start = run_start_mask(contexts[rows], words[rows])
            run_starts = rows[is_start]
            parents = contexts[run_starts]
            children = words[run_starts]
            totals = (
                np.add.reduceat(counts[rows], np.flatnonzero(is_start))
                if depth
                else first_word_counts[run_starts]
            )

            deltas = np.where(
                run_start_mask(parents), children, np.diff(children, prepend=0)
            )
            masses = backoffs = np.zeros(0, np.uint8)
            if depth:
                masses = quantize(
                    totals / (context_counts + prior_strength(context_counts))[parents]
                )
            if 0 < depth < len(ngrams) - 1:
                backoffs = quantize(1 / (1 + totals / prior_strength(totals)))
            pointers = np.append(
                0, np.cumsum(np.bincount(parents, minlength=len(context_counts)))
            )
            sequences = EliasFano.encode(pointers), EliasFano.encode(
                np.append(0, np.cumsum(deltas))
            )
            levels.append(_TrieLevel(*sequences, masses, backoffs))
            contexts[rows], context_counts = np.cumsum(is_start) - 1, totals
        return cls(levels)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the quantized byte codes for each column of ``ngrams``. Fastest on sorted input.

        The output rows are the bigram prefix's mass, its back-off weight, the trigram prefix's mass, and so on up to
        the full n-gram's mass. Prefixes missing from the trie get zero mass and a back-off weight of one.
        """
        codes = np.full((2 * len(self.levels) - 3, ngrams.shape[1]), _CERTAIN, np.uint8)
        codes[::2] = _IMPOSSIBLE
        for start in range(0, ngrams.shape[1], _LOOKUPS_PER_STEP):
            rows = np.arange(start, min(start + _LOOKUPS_PER_STEP, ngrams.shape[1]))
            nodes = np.zeros(len(rows), np.int64)
            for depth, level in enumerate(self.levels):
                words = ngrams[depth][rows]
                is_run_start = run_start_mask(nodes, words)
                nodes = level.find(nodes[is_run_start], words[is_run_start])[
                    np.cumsum(is_run_start) - 1
                ]
                found = np.flatnonzero((nodes >= 0) & (words != NO_WORD))
                rows, nodes = rows[found], nodes[found]
                if depth:
                    codes[2 * depth - 2][rows] = level.masses[nodes]
                if 0 < depth < len(self.levels) - 1:
                    codes[2 * depth - 1][rows] = level.backoffs[nodes]
        return codes

    def to_table(self) -> pa.Table:
        """Serialize the trie to an Arrow table with one row per level."""
        columns = {
            name: [getattr(level, name) for level in self.levels]
            for name in ("masses", "backoffs")
        }
        for name in ("pointers", "words"):
            for field in fields(EliasFano):
                columns[f"{name}_{field.name}"] = [
                    getattr(getattr(level, name), field.name) for level in self.levels
                ]
        return pa.table(columns)

    @classmethod
    def from_table(cls, table: pa.Table) -> "NgramTrie":
        """Load a trie as a zero-copy view of an Arrow table."""

        def load_level(depth: int) -> _TrieLevel:
            arrays = {
                name: table[name][depth].values.to_numpy(zero_copy_only=True)
                for name in table.column_names
            }
            pointers, words = (
                EliasFano(
                    *[arrays[f"{name}_{field.name}"] for field in fields(EliasFano)]
                )
                for name in ("pointers", "words")
            )
            return _TrieLevel(pointers, words, arrays["masses"], arrays["backoffs"])

        return cls([load_level(depth) for depth in range(len(table))])


def distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the columns of a non-negative integer matrix.

    Returns one index per distinct column, in lexicographic order, and the dense rank of every column.
    """
    keys = np.zeros(matrix.shape[1], np.int64)
    for row in matrix:
        radix = int(row.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = _dense_rank(keys)[1]
        keys = keys * radix + row
    return _dense_rank(keys)


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks
